WITH landed AS (
    SELECT * FROM {{csv_records}} WHERE reason IS NULL
), runs AS (
    SELECT delivery_no,
           (SELECT greatest('DT00000', max(date_id)) FROM landed l
            WHERE l.delivery_no < d.delivery_no) AS mark_before,
           (SELECT count(*) FROM landed l WHERE l.delivery_no <= d.delivery_no) AS landing_rows
    FROM (SELECT DISTINCT delivery_no FROM csv_lines) d
), bronze AS (
    SELECT landed.* FROM landed JOIN runs USING (delivery_no) WHERE date_id > mark_before
)
SELECT runs.delivery_no, greatest('DT00000', max(date_id)) AS last_load, landing_rows,
       count(date_id) AS bronze_rows, count(date_id) AS silver_rows,
       count(DISTINCT branch_id) AS branch_rows, count(DISTINCT dealer_id) AS dealer_rows,
       count(DISTINCT model_id) AS model_rows, count(DISTINCT date_id) AS date_rows,
       count(date_id) AS fact_rows, coalesce(sum(revenue), 0)::BIGINT AS fact_revenue,
       coalesce(sum(units_sold), 0)::BIGINT AS fact_units
FROM runs LEFT JOIN bronze ON bronze.delivery_no <= runs.delivery_no
GROUP BY runs.delivery_no, landing_rows
