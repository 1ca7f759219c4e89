-- One row per researcher: the version with the greatest updated_at, ties to the greatest record_id.
SELECT researcher_id, record_id, name, position, department, location, expertise, experience, qualification, highest_qualification, honours_awards, research_area, description, start_year, years_experience, updated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY researcher_id ORDER BY updated_at DESC, record_id DESC) AS rn
    FROM faculty
  ) WHERE rn = 1
