WITH cells AS (
    SELECT delivery_no,
           unnest(['branch_id', 'dealer_id', 'model_id', 'units_sold', 'rev_per_unit']) AS feature,
           unnest([branch_id, dealer_id, model_id, NULL, NULL]) AS id,
           unnest([NULL, NULL, NULL, units_sold, revenue / nullif(units_sold, 0)]) AS number
    FROM landing
), sides AS (
    SELECT d.delivery_no, feature, id, number,
           count(*) FILTER (is_known AND c.delivery_no = d.delivery_no) AS own,
           count(*) FILTER (is_known AND c.delivery_no < d.delivery_no) AS earlier
    FROM (SELECT DISTINCT delivery_no FROM landing) d,
         (SELECT *, id IS NOT NULL OR number IS NOT NULL AS is_known FROM cells) c
    WHERE d.delivery_no > (SELECT min(delivery_no) FROM landing)
    GROUP BY ALL
), gaps AS (
    SELECT *, own / sum(own) OVER whole - earlier / sum(earlier) OVER whole AS gap,
           sum(own) OVER below / sum(own) OVER whole
               - sum(earlier) OVER below / sum(earlier) OVER whole AS running_gap
    FROM sides
    WINDOW whole AS (PARTITION BY delivery_no, feature),
           below AS (PARTITION BY delivery_no, feature ORDER BY number)
)
SELECT delivery_no, feature, sum(own)::BIGINT AS value_rows, sum(earlier)::BIGINT AS baseline_rows,
       CASE WHEN value_rows = 0 OR baseline_rows = 0 THEN NULL
            WHEN ends_with(feature, '_id') THEN sum(abs(gap)) / 2
            ELSE max(abs(running_gap))
       END AS distance
FROM gaps
GROUP BY delivery_no, feature
