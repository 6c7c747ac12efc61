WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY dealer_id ORDER BY sale_date) AS gap
    FROM {{dated_sales}}
    WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY dealer_id ORDER BY sale_date) AS spell
    FROM gaps
)
SELECT dealer_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units
FROM numbered
GROUP BY dealer_id, spell
