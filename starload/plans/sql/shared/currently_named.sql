-- The rows of `sales`, which the statement around it defines, under their members' latest names.
SELECT * REPLACE (
    CASE WHEN branch_id IS NOT NULL THEN first_value(branch_name) OVER (
        PARTITION BY branch_id ORDER BY date_id DESC NULLS LAST, branch_name DESC NULLS LAST)
    END AS branch_name,
    CASE WHEN dealer_id IS NOT NULL THEN first_value(dealer_name) OVER (
        PARTITION BY dealer_id ORDER BY date_id DESC NULLS LAST, dealer_name DESC NULLS LAST)
    END AS dealer_name)
FROM sales
