SELECT delivery_no, rule_name, count(*) AS total_rows,
       count(*) FILTER (contains(reasons, rule_name)) AS failed_rows,
       failed_rows / total_rows AS failed_share
FROM (SELECT delivery_no, reasons,
             unnest(['missing_id', 'too_long', 'bad_units', 'bad_revenue', 'bad_date']) AS rule_name
      FROM {{validated_sales}})
GROUP BY delivery_no, rule_name
