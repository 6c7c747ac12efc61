SELECT branch_name,
       coalesce(sum(units_sold) FILTER (sale_year = 2020), 0)::BIGINT AS units_2020,
       coalesce(sum(units_sold) FILTER (sale_year = 2021), 0)::BIGINT AS units_2021,
       coalesce(sum(units_sold) FILTER (sale_year = 2022), 0)::BIGINT AS units_2022,
       coalesce(sum(units_sold) FILTER (sale_year = 2023), 0)::BIGINT AS units_2023,
       coalesce(sum(units_sold) FILTER (sale_year = 2024), 0)::BIGINT AS units_2024,
       coalesce(sum(units_sold) FILTER (sale_year = 2025), 0)::BIGINT AS units_2025,
       coalesce(sum(units_sold) FILTER (coalesce(sale_year, 0) NOT BETWEEN 2020 AND 2025), 0)
           ::BIGINT AS units_other,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM landing
GROUP BY branch_name
