SELECT dim_date_key, bool_or(is_newest) AS touched,
       count(*) FILTER (NOT is_newest) AS rows_before, count(*) AS rows_after,
       sum(revenue)::BIGINT AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM (SELECT *, delivery_no = max(delivery_no) OVER () AS is_newest FROM {{source_facts}})
GROUP BY ALL
