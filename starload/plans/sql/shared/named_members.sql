SELECT 'branch' AS dimension, branch_id AS member_id, branch_name AS member_name,
       date_id, delivery_no
FROM landing WHERE branch_id IS NOT NULL
UNION ALL
SELECT 'dealer', dealer_id, dealer_name, date_id, delivery_no
FROM landing WHERE dealer_id IS NOT NULL
