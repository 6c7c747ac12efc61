SELECT * FROM {{latest_delivered}}
UNION ALL
SELECT *, NULL
FROM stored_bronze b
ANTI JOIN landing l
    ON (b.branch_id, b.dealer_id, b.model_id, b.date_id)
       IS NOT DISTINCT FROM (l.branch_id, l.dealer_id, l.model_id, l.date_id)
