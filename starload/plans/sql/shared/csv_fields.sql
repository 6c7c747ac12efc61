-- Every delivered line split into unquoted fields (null if a quote stays open), with its header.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+') THEN
               [CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"')
                     ELSE field[:-2] END
                FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),')]
           END AS fields
    FROM csv_lines
), headed AS (
    SELECT *,
           row_number() OVER in_file = 1 AS is_header,
           coalesce(first_value(fields) OVER in_file, []) AS header
    FROM split
    WINDOW in_file AS (PARTITION BY delivery_no, file_id ORDER BY line_no)
)
SELECT *, [lower(name) FOR name IN header] AS names FROM headed
