-- The stored star after a merge, with ids and names. The statement around it defines `merged`, the
-- sales that become facts, and `renamed` (dimension, member_id, name).
WITH replaceable AS (
    -- A new fact can only replace a stored one whose keys are all null or their id's smallest.
    SELECT *,
           (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key) IS NOT DISTINCT FROM (
               (SELECT min(dim_branch_key) FROM stored_branches d WHERE d.branch_id = f.branch_id),
               (SELECT min(dim_dealer_key) FROM stored_dealers d WHERE d.dealer_id = f.dealer_id),
               (SELECT min(dim_model_key) FROM stored_models d WHERE d.model_id = f.model_id),
               (SELECT min(dim_date_key) FROM stored_dates d WHERE d.date_id = f.date_id)
           ) AS has_current_keys
    FROM {{described_facts}} f
), facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold,
           (SELECT first(branch_name ORDER BY dim_branch_key) FROM stored_branches d
            WHERE d.branch_id = m.branch_id) AS branch_name,
           (SELECT first(dealer_name ORDER BY dim_dealer_key) FROM stored_dealers d
            WHERE d.dealer_id = m.dealer_id) AS dealer_name
    FROM merged m
    UNION ALL BY NAME
    SELECT *
    FROM replaceable f
    ANTI JOIN merged m
        ON (f.has_current_keys, f.branch_id, f.dealer_id, f.model_id, f.date_id)
           IS NOT DISTINCT FROM (true, m.branch_id, m.dealer_id, m.model_id, m.date_id)
)
SELECT branch_id, if(b.member_id IS NULL, branch_name, b.name) AS branch_name,
       dealer_id, if(d.member_id IS NULL, dealer_name, d.name) AS dealer_name,
       model_id, f.date_id, revenue, units_sold
FROM facts f
LEFT JOIN renamed b ON b.dimension = 'branch' AND b.member_id = branch_id
LEFT JOIN renamed d ON d.dimension = 'dealer' AND d.member_id = dealer_id
