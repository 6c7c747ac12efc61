WITH totals AS (
    SELECT date_id,
           count(*) FILTER (in_bronze) AS bronze_rows,
           count(*) FILTER (NOT in_bronze) AS fact_rows,
           coalesce(sum(units_sold) FILTER (in_bronze), 0)::BIGINT AS bronze_units,
           coalesce(sum(units_sold) FILTER (NOT in_bronze), 0)::BIGINT AS fact_units,
           coalesce(sum(revenue) FILTER (in_bronze), 0)::BIGINT AS bronze_revenue,
           coalesce(sum(revenue) FILTER (NOT in_bronze), 0)::BIGINT AS fact_revenue
    FROM (SELECT date_id, units_sold, revenue, true AS in_bronze FROM stored_bronze
          UNION ALL
          SELECT date_id, units_sold, revenue, false FROM {{described_facts}})
    GROUP BY date_id
)
SELECT *,
       CASE WHEN fact_rows = 0 THEN 'bronze_only'
            WHEN bronze_rows = 0 THEN 'fact_only'
            WHEN (bronze_rows, bronze_units, bronze_revenue) = (fact_rows, fact_units, fact_revenue)
            THEN 'equal'
            ELSE 'different' END AS verdict
FROM totals
