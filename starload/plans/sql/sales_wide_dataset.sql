SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, date_id,
       revenue, units_sold, rev_per_unit
FROM {{described_facts}}
