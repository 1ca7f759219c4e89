-- Per filled column of both cleaning jobs: cells filled and the value written.
WITH cparsed AS (SELECT CASE WHEN regexp_matches(trim(workers, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(workers, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS workers_int FROM companies),
parsed AS (
  SELECT CASE WHEN regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(start_year, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS start_year, CASE WHEN regexp_matches(trim(years_experience, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(years_experience, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS years_experience
  FROM faculty
),
stats AS (SELECT max(start_year) AS max_start FROM parsed)
SELECT 'companies' AS table_name, 'workers' AS column_name,
  (SELECT count(*) FROM cparsed WHERE workers_int IS NULL AND (SELECT max(workers_int) FROM cparsed) IS NOT NULL)::BIGINT AS n_filled,
  (SELECT CAST(max(workers_int) AS VARCHAR) FROM cparsed) AS fill_value
UNION ALL
SELECT 'companies', 'metro',
  (SELECT count(*) FROM companies WHERE (metro IS NULL OR metro = '' OR lower(trim(metro, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'department',
  (SELECT count(*) FROM faculty WHERE (department IS NULL OR department = '' OR lower(trim(department, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'location',
  (SELECT count(*) FROM faculty WHERE (location IS NULL OR location = '' OR lower(trim(location, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'expertise',
  (SELECT count(*) FROM faculty WHERE (expertise IS NULL OR expertise = '' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'experience',
  (SELECT count(*) FROM faculty WHERE (experience IS NULL OR experience = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'qualification',
  (SELECT count(*) FROM faculty WHERE (qualification IS NULL OR qualification = '' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'honours_awards',
  (SELECT count(*) FROM faculty WHERE (honours_awards IS NULL OR honours_awards = '' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT, 'Unknown'
UNION ALL
SELECT 'faculty', 'start_year',
  (SELECT count(*) FROM parsed WHERE start_year IS NULL AND (SELECT max_start FROM stats) IS NOT NULL)::BIGINT,
  (SELECT CAST(max_start AS VARCHAR) FROM stats)
UNION ALL
SELECT 'faculty', 'years_experience',
  (SELECT count(*) FROM parsed p WHERE p.years_experience IS NULL
     AND COALESCE(p.start_year, (SELECT max_start FROM stats)) IS NOT NULL)::BIGINT,
  CAST(NULL AS VARCHAR)
