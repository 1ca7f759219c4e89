-- Founding year, revenue and growth with NULL and NaN replaced by 0.
SELECT company_id, rank,
  COALESCE(founded, 0) AS founded,
  CASE WHEN revenue_musd IS NULL OR isnan(revenue_musd) THEN 0.0 ELSE revenue_musd END AS revenue_musd,
  CASE WHEN growth_pct IS NULL OR isnan(growth_pct) THEN 0.0 ELSE growth_pct END AS growth_pct
FROM companies
