WITH bronze AS (
    SELECT *, false AS is_new FROM stored_bronze
    UNION ALL
    SELECT * EXCLUDE (delivery_no), true FROM landing WHERE date_id > {{mark}}
), merged AS (FROM bronze), renamed AS (FROM {{latest_names}})
FROM {{merged_facts}}
