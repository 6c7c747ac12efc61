WITH profiles AS (
    SELECT {null_rows: count(*) - count(COLUMNS(*)),
            distinct_values: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR,
            max_value: max(COLUMNS(*))::VARCHAR,
            max_length: max(length(COLUMNS(*)::VARCHAR))::INT}
    FROM (SELECT * EXCLUDE (delivery_no) FROM landing)
)
SELECT column_name, profile.*
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
