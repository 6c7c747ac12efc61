WITH named AS {{named_members}}, after_delivery AS (
    SELECT d.dimension, d.member_id, d.delivery_no,
           first(n.member_name ORDER BY n.date_id DESC NULLS LAST, n.member_name DESC NULLS LAST)
               AS new_name
    FROM (SELECT DISTINCT dimension, member_id, delivery_no FROM named) d
    JOIN named n
        ON n.dimension = d.dimension AND n.member_id = d.member_id
           AND n.delivery_no <= d.delivery_no
    GROUP BY ALL
)
SELECT dimension, member_id, delivery_no,
       CASE WHEN row_number() OVER in_order = 1 THEN 'inserted' ELSE 'updated' END AS outcome,
       lag(new_name) OVER in_order AS old_name, new_name
FROM after_delivery
WINDOW in_order AS (PARTITION BY dimension, member_id ORDER BY delivery_no)
QUALIFY outcome = 'inserted' OR old_name IS DISTINCT FROM new_name
