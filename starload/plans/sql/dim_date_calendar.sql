WITH votes AS (
    SELECT date_id, TRY(make_date(sale_year, sale_month, sale_day)) AS voted, count(*) AS n
    FROM (FROM landing UNION ALL BY NAME FROM stored_bronze)
    WHERE sale_year BETWEEN 1 AND 9999
    GROUP BY ALL
), winners AS (
    SELECT date_id, first(voted ORDER BY n DESC, voted) AS calendar_date, count(*) AS dates
    FROM votes
    WHERE voted IS NOT NULL
    GROUP BY ALL
)
SELECT dim_date_key, date_id, calendar_date, year(calendar_date)::INT AS calendar_year,
       quarter(calendar_date)::INT AS calendar_quarter, month(calendar_date)::INT AS calendar_month,
       coalesce(dates, 0) AS distinct_dates
FROM stored_dates LEFT JOIN winners USING (date_id)
