WITH roles AS (
    SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
           unnest([branch_id, dealer_id, model_id, date_id]) AS member_id,
           unnest([branch_name, dealer_name, NULL, NULL]) AS name,
           date_id, revenue, delivery_no <> 4 AS stays
    FROM landing
)
SELECT dimension, member_id,
       row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS key_before,
       if(bool_or(stays), key_before, NULL) AS key_after,
       first(name ORDER BY date_id DESC NULLS LAST, name DESC NULLS LAST) AS name_before,
       first(name ORDER BY date_id DESC NULLS LAST, name DESC NULLS LAST) FILTER (stays)
           AS name_after,
       count(*) AS facts_before, count(*) FILTER (stays) AS facts_after,
       coalesce(sum(revenue) FILTER (stays), 0)::BIGINT AS revenue_after
FROM roles
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
