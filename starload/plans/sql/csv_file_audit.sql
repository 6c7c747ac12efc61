WITH files AS (
    SELECT delivery_no, file_id, header, names,
           ['Branch_ID', 'Dealer_ID', 'Model_ID', 'Revenue', 'Units_Sold', 'Date_ID',
            'Day', 'Month', 'Year', 'BranchName', 'DealerName'] AS expected,
           count(*) FILTER (NOT is_header AND trim(line_text, ' ') <> '') AS data_lines
    FROM {{csv_fields}}
    GROUP BY ALL
), compared AS (
    SELECT *,
           [lower(name) FOR name IN expected] AS known,
           [name FOR name IN expected IF NOT list_contains(names, lower(name))] AS missing,
           [list_position(names, lower(name))
            FOR name IN expected IF list_contains(names, lower(name))] AS positions
    FROM files
)
SELECT delivery_no, file_id,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(known, lower(n))], ','), '')
           AS extra_columns,
       positions <> list_sort(positions) AS reordered,
       len(missing) = 0 AS loadable,
       data_lines
FROM compared
