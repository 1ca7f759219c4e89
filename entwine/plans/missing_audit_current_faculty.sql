-- Missing cells per current-profile column: raw current rows under the space rule, cleaned under the blank rule.
WITH cur AS (
  SELECT researcher_id, record_id, name, position, department, location, expertise, experience, qualification, highest_qualification, honours_awards, research_area, description, start_year, years_experience, updated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY researcher_id ORDER BY updated_at DESC, record_id DESC) AS rn
    FROM faculty
  ) WHERE rn = 1
),
parsed AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(start_year, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS start_year, CASE WHEN regexp_matches(trim(years_experience, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(years_experience, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS years_experience)
  FROM cur
),
stats AS (SELECT max(start_year) AS max_start FROM parsed),
filled AS (
  SELECT researcher_id,
  record_id,
  name,
  position,
  CASE WHEN (department IS NULL OR department = '' OR lower(trim(department, ' ')) = 'nan') THEN 'Unknown' ELSE department END AS department,
  CASE WHEN (location IS NULL OR location = '' OR lower(trim(location, ' ')) = 'nan') THEN 'Unknown' ELSE location END AS location,
  CASE WHEN (expertise IS NULL OR expertise = '' OR lower(trim(expertise, ' ')) = 'nan') THEN 'Unknown' ELSE expertise END AS expertise,
  CASE WHEN (experience IS NULL OR experience = '' OR lower(trim(experience, ' ')) = 'nan') THEN 'Unknown' ELSE experience END AS experience,
  CASE WHEN (qualification IS NULL OR qualification = '' OR lower(trim(qualification, ' ')) = 'nan') THEN 'Unknown' ELSE qualification END AS qualification,
  highest_qualification,
  CASE WHEN (honours_awards IS NULL OR honours_awards = '' OR lower(trim(honours_awards, ' ')) = 'nan') THEN 'Unknown' ELSE honours_awards END AS honours_awards,
  research_area,
  description,
  COALESCE(start_year, (SELECT max_start FROM stats)) AS start_year,
  years_experience,
  updated_at,
  received_at
  FROM parsed
),
cleaned AS (
SELECT * REPLACE (COALESCE(years_experience, 2025 - start_year) AS years_experience) FROM filled
)
SELECT 'researcher_id' AS column_name,
  (SELECT count(*) FROM cur WHERE (researcher_id IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (researcher_id IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'record_id' AS column_name,
  (SELECT count(*) FROM cur WHERE (record_id IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (record_id IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'name' AS column_name,
  (SELECT count(*) FROM cur WHERE (name IS NULL OR name = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (name IS NULL OR trim(name, ' ') = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'position' AS column_name,
  (SELECT count(*) FROM cur WHERE (position IS NULL OR position = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (position IS NULL OR trim(position, ' ') = '' OR lower(trim(position, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'department' AS column_name,
  (SELECT count(*) FROM cur WHERE (department IS NULL OR department = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (department IS NULL OR trim(department, ' ') = '' OR lower(trim(department, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'location' AS column_name,
  (SELECT count(*) FROM cur WHERE (location IS NULL OR location = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (location IS NULL OR trim(location, ' ') = '' OR lower(trim(location, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'expertise' AS column_name,
  (SELECT count(*) FROM cur WHERE (expertise IS NULL OR expertise = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (expertise IS NULL OR trim(expertise, ' ') = '' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'experience' AS column_name,
  (SELECT count(*) FROM cur WHERE (experience IS NULL OR experience = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (experience IS NULL OR trim(experience, ' ') = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'qualification' AS column_name,
  (SELECT count(*) FROM cur WHERE (qualification IS NULL OR qualification = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (qualification IS NULL OR trim(qualification, ' ') = '' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'highest_qualification' AS column_name,
  (SELECT count(*) FROM cur WHERE (highest_qualification IS NULL OR highest_qualification = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (highest_qualification IS NULL OR trim(highest_qualification, ' ') = '' OR lower(trim(highest_qualification, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'honours_awards' AS column_name,
  (SELECT count(*) FROM cur WHERE (honours_awards IS NULL OR honours_awards = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (honours_awards IS NULL OR trim(honours_awards, ' ') = '' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'research_area' AS column_name,
  (SELECT count(*) FROM cur WHERE (research_area IS NULL OR research_area = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (research_area IS NULL OR trim(research_area, ' ') = '' OR lower(trim(research_area, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'description' AS column_name,
  (SELECT count(*) FROM cur WHERE (description IS NULL OR description = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (description IS NULL OR trim(description, ' ') = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_after
UNION ALL
SELECT 'start_year' AS column_name,
  (SELECT count(*) FROM cur WHERE (start_year IS NULL OR start_year = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (start_year IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'years_experience' AS column_name,
  (SELECT count(*) FROM cur WHERE (years_experience IS NULL OR years_experience = ' '))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (years_experience IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'updated_at' AS column_name,
  (SELECT count(*) FROM cur WHERE (updated_at IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (updated_at IS NULL))::BIGINT AS n_after
UNION ALL
SELECT 'received_at' AS column_name,
  (SELECT count(*) FROM cur WHERE (received_at IS NULL))::BIGINT AS n_before,
  (SELECT count(*) FROM cleaned WHERE (received_at IS NULL))::BIGINT AS n_after
