WITH named AS (
    SELECT dealer_id, date_id, max(dealer_name) AS dealer_name
    FROM landing
    WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM named
    QUALIFY dealer_name IS DISTINCT FROM
            lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY date_id)
)
SELECT dealer_id, (row_number() OVER in_order)::INT AS version_no, dealer_name,
       date_id AS valid_from, lead(date_id) OVER in_order AS valid_to,
       lead(date_id) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY dealer_id ORDER BY date_id)
