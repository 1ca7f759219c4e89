-- The researcher feed cleaned after an exchange in which empty cells and cells of exactly NA are missing.
WITH faculty AS (
  SELECT * REPLACE (
    nullif(nullif(name, ''), 'NA') AS name,
    nullif(nullif(position, ''), 'NA') AS position,
    nullif(nullif(department, ''), 'NA') AS department,
    nullif(nullif(location, ''), 'NA') AS location,
    nullif(nullif(expertise, ''), 'NA') AS expertise,
    nullif(nullif(experience, ''), 'NA') AS experience,
    nullif(nullif(qualification, ''), 'NA') AS qualification,
    nullif(nullif(highest_qualification, ''), 'NA') AS highest_qualification,
    nullif(nullif(honours_awards, ''), 'NA') AS honours_awards,
    nullif(nullif(research_area, ''), 'NA') AS research_area,
    nullif(nullif(description, ''), 'NA') AS description,
    nullif(nullif(start_year, ''), 'NA') AS start_year,
    nullif(nullif(years_experience, ''), 'NA') AS years_experience
  ) FROM main.faculty
),
parsed AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(start_year, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS start_year, CASE WHEN regexp_matches(trim(years_experience, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(years_experience, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END AS years_experience)
  FROM faculty
),
stats AS (SELECT max(start_year) AS max_start FROM parsed),
filled AS (
  SELECT record_id,
  researcher_id,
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
)
SELECT * REPLACE (COALESCE(years_experience, 2025 - start_year) AS years_experience)
FROM filled
