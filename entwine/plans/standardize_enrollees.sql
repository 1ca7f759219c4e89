-- Job-seeker features centred on the mean and divided by the population standard deviation.
SELECT enrollee_id,
  CASE WHEN coalesce(stddev_pop(enrollee_id) OVER (), 0) = 0 THEN 0.0 ELSE (enrollee_id - avg(enrollee_id) OVER ()) / stddev_pop(enrollee_id) OVER () END AS z0,
  CASE WHEN coalesce(stddev_pop(city_development_index) OVER (), 0) = 0 THEN 0.0 ELSE (city_development_index - avg(city_development_index) OVER ()) / stddev_pop(city_development_index) OVER () END AS z1
FROM enrollees
