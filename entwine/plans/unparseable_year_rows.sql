-- Records whose year text is present but not a finite decimal number.
SELECT DISTINCT ON (record_id) record_id, researcher_id, start_year, years_experience,
  CASE WHEN (NOT (start_year IS NULL OR trim(start_year, ' ') = '' OR lower(trim(start_year, ' ')) = 'nan') AND NOT regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$')) AND (NOT (years_experience IS NULL OR trim(years_experience, ' ') = '' OR lower(trim(years_experience, ' ')) = 'nan') AND NOT regexp_matches(trim(years_experience, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$')) THEN 'both'
       WHEN (NOT (start_year IS NULL OR trim(start_year, ' ') = '' OR lower(trim(start_year, ' ')) = 'nan') AND NOT regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$')) THEN 'start_year' ELSE 'years_experience' END AS bad_column
FROM faculty
WHERE (NOT (start_year IS NULL OR trim(start_year, ' ') = '' OR lower(trim(start_year, ' ')) = 'nan') AND NOT regexp_matches(trim(start_year, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$')) OR (NOT (years_experience IS NULL OR trim(years_experience, ' ') = '' OR lower(trim(years_experience, ' ')) = 'nan') AND NOT regexp_matches(trim(years_experience, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$'))
