WITH marks AS (
    SELECT delivery_no,
           (SELECT greatest('DT00000', max(date_id)) FROM landing l
            WHERE l.delivery_no < d.delivery_no) AS low_mark
    FROM (SELECT DISTINCT delivery_no FROM landing) d
), loads AS (
    SELECT delivery_no, low_mark, greatest(low_mark, max(date_id)) AS high_mark,
           count(*) FILTER (date_id > low_mark) AS copied_rows,
           count(*) FILTER (date_id <= low_mark) AS late_rows,
           count(*) FILTER (date_id IS NULL) AS undated_rows
    FROM landing JOIN marks USING (delivery_no)
    GROUP BY delivery_no, low_mark
)
SELECT *, (sum(copied_rows) OVER (ORDER BY delivery_no))::BIGINT AS bronze_rows FROM loads
