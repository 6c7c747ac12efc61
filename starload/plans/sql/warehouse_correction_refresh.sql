WITH merged AS (FROM {{latest_delivered}}), bronze AS (
    SELECT * EXCLUDE (delivery_no), true AS is_new FROM merged
    UNION ALL
    SELECT *, false
    FROM stored_bronze b
    ANTI JOIN landing l
        ON (b.branch_id, b.dealer_id, b.model_id, b.date_id)
           IS NOT DISTINCT FROM (l.branch_id, l.dealer_id, l.model_id, l.date_id)
), renamed AS (FROM {{latest_names}} WHERE has_new_row)
FROM {{merged_facts}}
