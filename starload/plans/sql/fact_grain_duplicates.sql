SELECT dim_branch_key, dim_model_key, dim_dealer_key, dim_date_key, count(*) AS fact_rows,
       count(DISTINCT [revenue, units_sold]) AS distinct_measures,
       sum(revenue)::BIGINT AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM stored_facts
GROUP BY ALL
HAVING count(*) > 1
