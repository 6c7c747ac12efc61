WITH bronze AS (
    FROM stored_bronze
    UNION ALL
    (SELECT * EXCLUDE (delivery_no) FROM landing EXCEPT FROM stored_bronze)
), sales AS (
    -- Bronze takes the place of landing in the shared part.
    WITH landing AS (FROM bronze)
    SELECT *, count(*) AS copies FROM {{validated_sales}} WHERE reasons = '' GROUP BY ALL
)
SELECT branch_id, dealer_id, model_id, date_id, branch_name, dealer_name, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS total_revenue, sum(units_sold)::BIGINT AS total_units,
       sum(copies)::BIGINT AS bronze_rows
FROM {{currently_named}}
GROUP BY ALL
