WITH yearly AS {{yearly_units}}
SELECT y.branch_name, y.sale_year, y.total_units, p.total_units AS prior_units,
       y.total_units - p.total_units AS units_change,
       CASE WHEN prior_units > 0 THEN units_change / prior_units END AS growth
FROM yearly y
LEFT JOIN yearly p
    ON p.branch_name IS NOT DISTINCT FROM y.branch_name AND p.sale_year = y.sale_year::BIGINT - 1
WHERE y.sale_year IS NOT NULL
