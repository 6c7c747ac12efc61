SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units FROM landing GROUP BY ALL
