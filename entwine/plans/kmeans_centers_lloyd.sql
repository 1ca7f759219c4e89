-- Final centres and sizes of the reproducible job-seeker clustering.
WITH scaled AS (
  SELECT enrollee_id AS id,
    CASE WHEN coalesce(stddev_samp(enrollee_id) OVER (), 0) = 0 THEN 0.0 ELSE enrollee_id / stddev_samp(enrollee_id) OVER () END AS x0,
    CASE WHEN coalesce(stddev_samp(city_development_index) OVER (), 0) = 0 THEN 0.0 ELSE city_development_index / stddev_samp(city_development_index) OVER () END AS x1
  FROM enrollees
),
Lc0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 3
),
La1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc0 c
  ) WHERE rn = 1
),
Lc1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc0 c LEFT JOIN La1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc1 c
  ) WHERE rn = 1
),
Lc2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc1 c LEFT JOIN La2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc2 c
  ) WHERE rn = 1
),
Lc3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc2 c LEFT JOIN La3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc3 c
  ) WHERE rn = 1
),
Lc4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc3 c LEFT JOIN La4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc4 c
  ) WHERE rn = 1
),
Lc5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc4 c LEFT JOIN La5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc5 c
  ) WHERE rn = 1
),
Lc6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc5 c LEFT JOIN La6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc6 c
  ) WHERE rn = 1
),
Lc7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc6 c LEFT JOIN La7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc7 c
  ) WHERE rn = 1
),
Lc8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc7 c LEFT JOIN La8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc8 c
  ) WHERE rn = 1
),
Lc9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc8 c LEFT JOIN La9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc9 c
  ) WHERE rn = 1
),
Lc10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc9 c LEFT JOIN La10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc10 c
  ) WHERE rn = 1
),
Lc11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc10 c LEFT JOIN La11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc11 c
  ) WHERE rn = 1
),
Lc12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc11 c LEFT JOIN La12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc12 c
  ) WHERE rn = 1
),
Lc13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc12 c LEFT JOIN La13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc13 c
  ) WHERE rn = 1
),
Lc14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc13 c LEFT JOIN La14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc14 c
  ) WHERE rn = 1
),
Lc15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc14 c LEFT JOIN La15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc15 c
  ) WHERE rn = 1
),
Lc16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc15 c LEFT JOIN La16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc16 c
  ) WHERE rn = 1
),
Lc17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc16 c LEFT JOIN La17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc17 c
  ) WHERE rn = 1
),
Lc18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc17 c LEFT JOIN La18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc18 c
  ) WHERE rn = 1
),
Lc19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc18 c LEFT JOIN La19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
La20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc19 c
  ) WHERE rn = 1
),
Lc20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM Lc19 c LEFT JOIN La20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
Lfin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc20 c
  ) WHERE rn = 1
)
SELECT c.cluster, d.dim, CASE WHEN d.dim = 0 THEN c.c0 ELSE c.c1 END AS value,
  (SELECT count(*) FROM Lfin f WHERE f.cluster = c.cluster)::BIGINT AS n_rows
FROM Lc20 c CROSS JOIN (SELECT 0 AS dim UNION ALL SELECT 1) d
