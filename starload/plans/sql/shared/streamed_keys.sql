-- The keys of new members when the deliveries arrive in three waves: by wave, then by id.
WITH waves AS (
    SELECT delivery_no,
           (row_number() OVER (ORDER BY delivery_no) - 1) // ceil(count(*) OVER () / 3)::INT AS wave
    FROM (SELECT DISTINCT delivery_no FROM landing)
), arrivals AS (
    SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
           unnest([branch_id, dealer_id, model_id, date_id]) AS member_id, wave
    FROM landing JOIN waves USING (delivery_no)
)
SELECT dimension, member_id,
       min(new_key) OVER (PARTITION BY dimension) - 1
           + row_number() OVER (PARTITION BY dimension ORDER BY min(wave), member_id) AS added_key
FROM {{new_keys}} JOIN arrivals USING (dimension, member_id)
GROUP BY dimension, member_id, new_key
