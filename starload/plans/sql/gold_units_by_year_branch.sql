WITH years AS (
    SELECT date_id, sale_year
    FROM stored_bronze
    WHERE sale_year IS NOT NULL
    GROUP BY date_id, sale_year
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, sale_year) = 1
)
SELECT sale_year, branch_name, count(*) AS fact_rows, sum(units_sold)::BIGINT AS total_units
FROM {{described_facts}} LEFT JOIN years USING (date_id)
GROUP BY ALL
