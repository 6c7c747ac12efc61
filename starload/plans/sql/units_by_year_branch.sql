SELECT * FROM {{yearly_units}} ORDER BY sale_year NULLS FIRST, total_units DESC NULLS LAST
