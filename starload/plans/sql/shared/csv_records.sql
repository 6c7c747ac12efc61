-- Every filled line below a header, as a typed sale, with the reason to refuse it if there is one.
WITH placed AS (
    SELECT *,
           [list_position(names, wanted)
            FOR wanted IN ['branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id',
                           'day', 'month', 'year', 'branchname', 'dealername']] AS positions
    FROM {{csv_fields}}
    WHERE NOT is_header AND trim(line_text, ' ') <> ''
), picked AS (
    SELECT *, [nullif(fields[p], '') FOR p IN positions] AS v FROM placed
)
SELECT v[1] AS branch_id, v[2] AS dealer_id, v[3] AS model_id,
       TRY_CAST(v[4] AS BIGINT) AS revenue, TRY_CAST(v[5] AS INT) AS units_sold, v[6] AS date_id,
       TRY_CAST(v[7] AS INT) AS sale_day, TRY_CAST(v[8] AS INT) AS sale_month,
       TRY_CAST(v[9] AS INT) AS sale_year, v[10] AS branch_name, v[11] AS dealer_name,
       delivery_no, file_id, line_no, line_text,
       CASE WHEN list_count(positions) < 11 THEN 'missing_column'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN list_bool_or([NOT regexp_full_match(v[i], '[+-]?[0-9]+') FOR i IN [4, 5, 7, 8, 9]])
                 OR list_count([v[i] FOR i IN [4, 5, 7, 8, 9]])
                    > list_count([revenue, units_sold, sale_day, sale_month, sale_year])
            THEN 'bad_number'
       END AS reason
FROM picked
