WITH dealers AS (
    SELECT dealer_id, sum(revenue)::BIGINT AS total_revenue
    FROM landing
    WHERE dealer_id IS NOT NULL AND revenue > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place,
       (sum(total_revenue) OVER ranking)::BIGINT AS running_revenue,
       sum(total_revenue) OVER ranking / sum(total_revenue) OVER () AS running_share
FROM dealers
WINDOW ranking AS (ORDER BY total_revenue DESC, dealer_id)
