WITH repaired AS (
    SELECT *,
           (SELECT min(dim_branch_key) FROM stored_branches d WHERE d.branch_id = f.branch_id) AS b,
           (SELECT min(dim_model_key) FROM stored_models d WHERE d.model_id = f.model_id) AS m,
           (SELECT min(dim_dealer_key) FROM stored_dealers d WHERE d.dealer_id = f.dealer_id) AS r,
           (SELECT min(dim_date_key) FROM stored_dates d WHERE d.date_id = f.date_id) AS t
    FROM {{described_facts}} f
)
SELECT revenue, units_sold, rev_per_unit,
       b AS dim_branch_key, m AS dim_model_key, r AS dim_dealer_key, t AS dim_date_key,
       (b IS DISTINCT FROM f.dim_branch_key)::INT + (m IS DISTINCT FROM f.dim_model_key)::INT
           + (r IS DISTINCT FROM f.dim_dealer_key)::INT + (t IS DISTINCT FROM f.dim_date_key)::INT
           AS changed_keys
FROM repaired f
