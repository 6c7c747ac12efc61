SELECT dimension, member_id, member_name,
       count(*) OVER (PARTITION BY dimension, member_id) AS name_count,
       count(*) AS sale_rows, min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM {{named_members}}
GROUP BY dimension, member_id, member_name
QUALIFY name_count > 1
