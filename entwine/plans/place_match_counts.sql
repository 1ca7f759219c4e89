-- For each company, the number of current researchers in its normalised place.
WITH researchers AS (
  SELECT researcher_id, CASE WHEN NOT (location IS NULL OR trim(location, ' ') = '' OR lower(trim(location, ' ')) = 'nan') THEN lower(trim(location, ' ')) END AS place FROM (
    SELECT researcher_id, record_id, name, position, department, location, expertise, experience, qualification, highest_qualification, honours_awards, research_area, description, start_year, years_experience, updated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY researcher_id ORDER BY updated_at DESC, record_id DESC) AS rn
    FROM faculty
  ) WHERE rn = 1
  )
),
companies_once AS (
  SELECT DISTINCT company_id, CASE WHEN NOT (metro IS NULL OR trim(metro, ' ') = '' OR lower(trim(metro, ' ')) = 'nan') THEN lower(trim(metro, ' ')) END AS place FROM companies
)
SELECT c.company_id, c.place, (SELECT count(*) FROM researchers r WHERE r.place = c.place)::BIGINT AS n_researchers
FROM companies_once c
