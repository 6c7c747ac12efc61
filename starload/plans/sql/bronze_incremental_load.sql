SELECT *, greatest({{mark}}, (SELECT max(date_id) FROM landing)) AS last_load
FROM (
    SELECT *, false AS is_new FROM stored_bronze
    UNION ALL
    SELECT * EXCLUDE (delivery_no), true FROM landing WHERE date_id > {{mark}}
)
