-- Missing cells per company column: raw under the space rule, cleaned under the blank rule.
WITH cleaned AS (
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
)
SELECT 'company_id' AS column_name,
  (SELECT count(*) FROM companies WHERE (company_id IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (company_id IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'rank' AS column_name,
  (SELECT count(*) FROM companies WHERE (rank IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (rank IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'name' AS column_name,
  (SELECT count(*) FROM companies WHERE (name IS NULL OR name = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (name IS NULL OR trim(name, ' ') = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'industry' AS column_name,
  (SELECT count(*) FROM companies WHERE (industry IS NULL OR industry = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (industry IS NULL OR trim(industry, ' ') = '' OR lower(trim(industry, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'metro' AS column_name,
  (SELECT count(*) FROM companies WHERE (metro IS NULL OR metro = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (metro IS NULL OR trim(metro, ' ') = '' OR lower(trim(metro, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'city' AS column_name,
  (SELECT count(*) FROM companies WHERE (city IS NULL OR city = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (city IS NULL OR trim(city, ' ') = '' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'state' AS column_name,
  (SELECT count(*) FROM companies WHERE (state IS NULL OR state = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (state IS NULL OR trim(state, ' ') = '' OR lower(trim(state, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'founded' AS column_name,
  (SELECT count(*) FROM companies WHERE (founded IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (founded IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'workers' AS column_name,
  (SELECT count(*) FROM companies WHERE (workers IS NULL OR workers = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (workers IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'revenue_musd' AS column_name,
  (SELECT count(*) FROM companies WHERE (revenue_musd IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (revenue_musd IS NULL OR isnan(revenue_musd)))::BIGINT AS n_after
UNION ALL
SELECT 'growth_pct' AS column_name,
  (SELECT count(*) FROM companies WHERE (growth_pct IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (growth_pct IS NULL OR isnan(growth_pct)))::BIGINT AS n_after
UNION ALL
SELECT 'yrs_on_list' AS column_name,
  (SELECT count(*) FROM companies WHERE (yrs_on_list IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (yrs_on_list IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'description' AS column_name,
  (SELECT count(*) FROM companies WHERE (description IS NULL OR description = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (description IS NULL OR trim(description, ' ') = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_after
