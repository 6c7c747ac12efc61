SELECT * EXCLUDE (delivery_no), count(*) AS copies,
       min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
FROM landing
GROUP BY ALL
