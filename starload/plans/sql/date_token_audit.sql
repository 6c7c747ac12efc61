SELECT date_id, count(*) AS sale_rows, min(delivery_no) AS first_delivery,
       CASE WHEN date_id <= {{mark}} THEN 'skipped'
            WHEN date_id > 'DT99999' THEN 'blocks_mark'
            ELSE 'loaded' END AS effect
FROM landing
WHERE NOT regexp_full_match(date_id, 'DT[0-9]{5}')
GROUP BY date_id
