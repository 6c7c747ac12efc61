WITH recovered AS (
    SELECT * EXCLUDE (delivery_no) FROM landing WHERE date_id IS NULL OR date_id <= {{mark}}
    EXCEPT ALL
    SELECT * FROM stored_bronze
), bronze AS (
    SELECT *, false AS is_new FROM stored_bronze UNION ALL SELECT *, true FROM recovered
), merged AS (
    FROM bronze b SEMI JOIN recovered r ON b.date_id IS NOT DISTINCT FROM r.date_id
), renamed AS (
    FROM {{latest_names}} n
    WHERE is_renamed OR NOT EXISTS (
        FROM {{stored_members}} s WHERE s.dimension = n.dimension AND s.member_id = n.member_id)
)
FROM {{merged_facts}}
