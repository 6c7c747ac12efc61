WITH both_sides AS (
    SELECT * EXCLUDE (delivery_no), true AS is_source FROM {{source_facts}}
    UNION ALL BY NAME
    SELECT *, false AS is_source FROM stored_facts
)
SELECT * EXCLUDE (is_source),
       CASE WHEN NOT is_source THEN 'kept'
            WHEN bool_and(is_source) OVER combination THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM both_sides
WINDOW combination AS (PARTITION BY dim_branch_key, dim_model_key, dim_dealer_key, dim_date_key)
QUALIFY is_source OR NOT bool_or(is_source) OVER combination
