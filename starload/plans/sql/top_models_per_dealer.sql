SELECT dealer_id,
       (row_number() OVER (PARTITION BY dealer_id ORDER BY sum(revenue) DESC, model_id))::INT
           AS place,
       model_id, sum(revenue)::BIGINT AS total_revenue, count(*) AS fact_rows
FROM {{described_facts}}
WHERE revenue IS NOT NULL AND dealer_id IS NOT NULL AND model_id IS NOT NULL
GROUP BY dealer_id, model_id
QUALIFY place <= 3
