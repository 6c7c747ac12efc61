SELECT *, false AS is_new FROM stored_bronze
UNION ALL
SELECT *, true FROM (SELECT * EXCLUDE (delivery_no) FROM landing EXCEPT SELECT * FROM stored_bronze)
