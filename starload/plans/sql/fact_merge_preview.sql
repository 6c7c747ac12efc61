WITH both_sides AS (
    SELECT *, true AS is_source FROM {{source_facts}}
    UNION ALL BY NAME
    SELECT *, false AS is_source FROM stored_facts
), combinations AS (
    SELECT dim_date_key,
           list_sort(list([revenue, units_sold]) FILTER (is_source)) AS source,
           list_sort(list([revenue, units_sold]) FILTER (NOT is_source)) AS held
    FROM both_sides
    GROUP BY dim_branch_key, dim_model_key, dim_dealer_key, dim_date_key
)
SELECT dim_date_key,
       count(*) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (held IS NOT NULL AND source IS NOT NULL AND source IS DISTINCT FROM held)
           AS changed,
       count(*) FILTER (source IS NOT DISTINCT FROM held) AS unchanged,
       count(*) FILTER (source IS NULL) AS kept,
       count(*) FILTER (held IS NOT NULL AND len(source) > 1) AS ambiguous
FROM combinations
GROUP BY ALL
