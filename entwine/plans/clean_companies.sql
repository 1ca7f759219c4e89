-- The company list with head counts parsed and filled with their maximum,
-- and metros that are NULL, '' or 'nan' set to 'Unknown'.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(trim(workers, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(workers, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS workers_int
  FROM companies
),
stats AS (SELECT max(workers_int) AS max_workers FROM parsed)
SELECT company_id, rank, name, industry,
  CASE WHEN (metro IS NULL OR metro = '' OR lower(trim(metro, ' ')) = 'nan') THEN 'Unknown' ELSE metro END AS metro,
  city, state, founded,
  COALESCE(workers_int, (SELECT max_workers FROM stats)) AS workers,
  revenue_musd, growth_pct, yrs_on_list, description
FROM parsed
