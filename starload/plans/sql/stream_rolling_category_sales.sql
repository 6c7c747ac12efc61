SELECT date_trunc('week', sale_date)::DATE - days_back AS window_start,
       string_split(model_id, '-')[1] AS model_category, count(*) AS sale_rows,
       sum(units_sold)::BIGINT AS total_units, sum(revenue)::BIGINT AS total_revenue
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {{dated_sales}})
WHERE sale_date IS NOT NULL
GROUP BY ALL
