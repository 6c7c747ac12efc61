SELECT DISTINCT *
FROM (SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
             unnest([branch_id, dealer_id, model_id, date_id]) AS member_id
      FROM landing)
WHERE member_id IS NOT NULL
