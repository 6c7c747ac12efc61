-- Each branch and dealer in `bronze`, which the statement around it defines with the flag `is_new`:
-- its latest name, whether only a new row gives that, and whether it has a new row at all.
SELECT dimension, member_id, name, is_new AS is_renamed,
       bool_or(is_new) OVER (PARTITION BY dimension, member_id) AS has_new_row
FROM (SELECT unnest(['branch', 'dealer']) AS dimension, unnest([branch_id, dealer_id]) AS member_id,
             unnest([branch_name, dealer_name]) AS name, date_id, is_new
      FROM bronze)
QUALIFY row_number() OVER (PARTITION BY dimension, member_id
                           ORDER BY date_id DESC NULLS LAST, name DESC NULLS LAST, is_new) = 1
