WITH tally AS (
    SELECT fields[list_position(names, 'model_id')] AS model_id,
           fields[list_position(names, 'product_name')] AS product_name, count(*) AS votes
    FROM {{csv_fields}}
    WHERE NOT is_header AND len(fields) = len(names)
    GROUP BY ALL
), winners AS (
    SELECT * FROM tally
    WHERE model_id <> '' AND product_name <> ''
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY votes DESC, product_name) = 1
)
SELECT dim_model_key, model_id, model_category, product_name, coalesce(votes, 0) AS votes
FROM stored_models LEFT JOIN winners USING (model_id)
