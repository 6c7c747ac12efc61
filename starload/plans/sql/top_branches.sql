SELECT sale_year,
       (row_number() OVER (PARTITION BY sale_year
                           ORDER BY total_units DESC NULLS LAST, branch_name NULLS FIRST))::INT
           AS place,
       branch_name, total_units
FROM {{yearly_units}}
QUALIFY place <= 10
