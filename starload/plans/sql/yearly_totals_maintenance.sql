SELECT sale_year, branch_name, count(*) AS sale_rows,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM {{latest_delivered}}
GROUP BY sale_year, branch_name
