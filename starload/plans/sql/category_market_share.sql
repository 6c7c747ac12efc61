WITH totals AS (
    SELECT sale_year, model_category,
           sum(units_sold)::BIGINT AS total_units, sum(revenue)::BIGINT AS total_revenue
    FROM {{refined_sales}}
    WHERE units_sold > 0 AND revenue > 0
    GROUP BY ALL
)
SELECT *, total_revenue / total_units AS rev_per_unit,
       total_units / sum(total_units) OVER (PARTITION BY sale_year) AS unit_share,
       (rank() OVER (PARTITION BY sale_year ORDER BY total_units DESC))::INT AS units_rank
FROM totals
