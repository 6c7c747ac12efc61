SELECT sale_year, branch_name, count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units
FROM landing
GROUP BY ALL
