SELECT *, CASE WHEN sale_year BETWEEN 1 AND 9999
               THEN TRY(make_date(sale_year, sale_month, sale_day)) END AS sale_date
FROM landing
