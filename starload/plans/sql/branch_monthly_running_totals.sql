WITH monthly AS (
    SELECT branch_id, sale_year, sale_month, coalesce(sum(revenue), 0)::BIGINT AS month_revenue
    FROM landing
    WHERE branch_id IS NOT NULL AND sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12
    GROUP BY branch_id, sale_year, sale_month
)
SELECT m.*,
       (sum(e.month_revenue) FILTER (e.sale_year = m.sale_year))::BIGINT AS ytd_revenue,
       sum(e.month_revenue)::BIGINT AS trailing_revenue
FROM monthly m
JOIN monthly e
    ON e.branch_id = m.branch_id
       AND (m.sale_year - e.sale_year) * 12 + m.sale_month - e.sale_month BETWEEN 0 AND 11
GROUP BY ALL
