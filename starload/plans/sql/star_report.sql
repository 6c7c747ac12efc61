SELECT branch_name, model_category, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS total_revenue, sum(units_sold)::BIGINT AS total_units,
       total_revenue / nullif(total_units, 0) AS rev_per_unit
FROM {{described_facts}}
GROUP BY branch_name, model_category
