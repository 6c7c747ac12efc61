SELECT branch_id, dealer_id, model_id, date_id, delivery_no, revenue, units_sold,
       count(*) OVER sale AS versions
FROM landing
WINDOW sale AS (PARTITION BY branch_id, dealer_id, model_id, date_id)
QUALIFY row_number() OVER (
    sale ORDER BY delivery_no DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1
