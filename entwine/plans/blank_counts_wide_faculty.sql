-- Blank-rule missing counts of every raw faculty column, as one wide row.
SELECT
  count(*) FILTER (WHERE (record_id IS NULL))::BIGINT AS record_id,
  count(*) FILTER (WHERE (researcher_id IS NULL))::BIGINT AS researcher_id,
  count(*) FILTER (WHERE (name IS NULL OR trim(name, ' ') = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS name,
  count(*) FILTER (WHERE (position IS NULL OR trim(position, ' ') = '' OR lower(trim(position, ' ')) = 'nan'))::BIGINT AS position,
  count(*) FILTER (WHERE (department IS NULL OR trim(department, ' ') = '' OR lower(trim(department, ' ')) = 'nan'))::BIGINT AS department,
  count(*) FILTER (WHERE (location IS NULL OR trim(location, ' ') = '' OR lower(trim(location, ' ')) = 'nan'))::BIGINT AS location,
  count(*) FILTER (WHERE (expertise IS NULL OR trim(expertise, ' ') = '' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT AS expertise,
  count(*) FILTER (WHERE (experience IS NULL OR trim(experience, ' ') = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS experience,
  count(*) FILTER (WHERE (qualification IS NULL OR trim(qualification, ' ') = '' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT AS qualification,
  count(*) FILTER (WHERE (highest_qualification IS NULL OR trim(highest_qualification, ' ') = '' OR lower(trim(highest_qualification, ' ')) = 'nan'))::BIGINT AS highest_qualification,
  count(*) FILTER (WHERE (honours_awards IS NULL OR trim(honours_awards, ' ') = '' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT AS honours_awards,
  count(*) FILTER (WHERE (research_area IS NULL OR trim(research_area, ' ') = '' OR lower(trim(research_area, ' ')) = 'nan'))::BIGINT AS research_area,
  count(*) FILTER (WHERE (description IS NULL OR trim(description, ' ') = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS description,
  count(*) FILTER (WHERE (start_year IS NULL OR trim(start_year, ' ') = '' OR lower(trim(start_year, ' ')) = 'nan'))::BIGINT AS start_year,
  count(*) FILTER (WHERE (years_experience IS NULL OR trim(years_experience, ' ') = '' OR lower(trim(years_experience, ' ')) = 'nan'))::BIGINT AS years_experience,
  count(*) FILTER (WHERE (updated_at IS NULL))::BIGINT AS updated_at,
  count(*) FILTER (WHERE (received_at IS NULL))::BIGINT AS received_at
FROM faculty
