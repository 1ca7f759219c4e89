-- Job-seeker features divided by their sample standard deviations, not centred.
WITH scaled AS (
  SELECT enrollee_id AS id,
    CASE WHEN coalesce(stddev_samp(enrollee_id) OVER (), 0) = 0 THEN 0.0 ELSE enrollee_id / stddev_samp(enrollee_id) OVER () END AS x0,
    CASE WHEN coalesce(stddev_samp(city_development_index) OVER (), 0) = 0 THEN 0.0 ELSE city_development_index / stddev_samp(city_development_index) OVER () END AS x1
  FROM enrollees
)
SELECT id AS enrollee_id, x0 AS f0, x1 AS f1 FROM scaled
