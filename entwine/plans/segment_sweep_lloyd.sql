-- Reproducible k-means for k = 2..7, each scored by silhouette and within-cluster squared error.
WITH scaled AS (
  SELECT enrollee_id AS id,
    CASE WHEN coalesce(stddev_samp(enrollee_id) OVER (), 0) = 0 THEN 0.0 ELSE enrollee_id / stddev_samp(enrollee_id) OVER () END AS x0,
    CASE WHEN coalesce(stddev_samp(city_development_index) OVER (), 0) = 0 THEN 0.0 ELSE city_development_index / stddev_samp(city_development_index) OVER () END AS x1
  FROM enrollees
),
L2c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 2
),
L2a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c0 c
  ) WHERE rn = 1
),
L2c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c0 c LEFT JOIN L2a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c1 c
  ) WHERE rn = 1
),
L2c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c1 c LEFT JOIN L2a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c2 c
  ) WHERE rn = 1
),
L2c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c2 c LEFT JOIN L2a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c3 c
  ) WHERE rn = 1
),
L2c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c3 c LEFT JOIN L2a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c4 c
  ) WHERE rn = 1
),
L2c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c4 c LEFT JOIN L2a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c5 c
  ) WHERE rn = 1
),
L2c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c5 c LEFT JOIN L2a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c6 c
  ) WHERE rn = 1
),
L2c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c6 c LEFT JOIN L2a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c7 c
  ) WHERE rn = 1
),
L2c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c7 c LEFT JOIN L2a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c8 c
  ) WHERE rn = 1
),
L2c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c8 c LEFT JOIN L2a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c9 c
  ) WHERE rn = 1
),
L2c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c9 c LEFT JOIN L2a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c10 c
  ) WHERE rn = 1
),
L2c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c10 c LEFT JOIN L2a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c11 c
  ) WHERE rn = 1
),
L2c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c11 c LEFT JOIN L2a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c12 c
  ) WHERE rn = 1
),
L2c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c12 c LEFT JOIN L2a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c13 c
  ) WHERE rn = 1
),
L2c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c13 c LEFT JOIN L2a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c14 c
  ) WHERE rn = 1
),
L2c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c14 c LEFT JOIN L2a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c15 c
  ) WHERE rn = 1
),
L2c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c15 c LEFT JOIN L2a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c16 c
  ) WHERE rn = 1
),
L2c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c16 c LEFT JOIN L2a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c17 c
  ) WHERE rn = 1
),
L2c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c17 c LEFT JOIN L2a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c18 c
  ) WHERE rn = 1
),
L2c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c18 c LEFT JOIN L2a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c19 c
  ) WHERE rn = 1
),
L2c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L2c19 c LEFT JOIN L2a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L2fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L2c20 c
  ) WHERE rn = 1
),
S2per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L2fin a JOIN L2fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S2pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S2per GROUP BY id
),
S2score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L2fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S2pt
),
L3c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 3
),
L3a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c0 c
  ) WHERE rn = 1
),
L3c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c0 c LEFT JOIN L3a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c1 c
  ) WHERE rn = 1
),
L3c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c1 c LEFT JOIN L3a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c2 c
  ) WHERE rn = 1
),
L3c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c2 c LEFT JOIN L3a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c3 c
  ) WHERE rn = 1
),
L3c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c3 c LEFT JOIN L3a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c4 c
  ) WHERE rn = 1
),
L3c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c4 c LEFT JOIN L3a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c5 c
  ) WHERE rn = 1
),
L3c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c5 c LEFT JOIN L3a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c6 c
  ) WHERE rn = 1
),
L3c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c6 c LEFT JOIN L3a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c7 c
  ) WHERE rn = 1
),
L3c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c7 c LEFT JOIN L3a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c8 c
  ) WHERE rn = 1
),
L3c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c8 c LEFT JOIN L3a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c9 c
  ) WHERE rn = 1
),
L3c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c9 c LEFT JOIN L3a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c10 c
  ) WHERE rn = 1
),
L3c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c10 c LEFT JOIN L3a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c11 c
  ) WHERE rn = 1
),
L3c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c11 c LEFT JOIN L3a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c12 c
  ) WHERE rn = 1
),
L3c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c12 c LEFT JOIN L3a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c13 c
  ) WHERE rn = 1
),
L3c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c13 c LEFT JOIN L3a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c14 c
  ) WHERE rn = 1
),
L3c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c14 c LEFT JOIN L3a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c15 c
  ) WHERE rn = 1
),
L3c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c15 c LEFT JOIN L3a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c16 c
  ) WHERE rn = 1
),
L3c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c16 c LEFT JOIN L3a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c17 c
  ) WHERE rn = 1
),
L3c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c17 c LEFT JOIN L3a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c18 c
  ) WHERE rn = 1
),
L3c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c18 c LEFT JOIN L3a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c19 c
  ) WHERE rn = 1
),
L3c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L3c19 c LEFT JOIN L3a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L3fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L3c20 c
  ) WHERE rn = 1
),
S3per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L3fin a JOIN L3fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S3pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S3per GROUP BY id
),
S3score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L3fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S3pt
),
L4c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 4
),
L4a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c0 c
  ) WHERE rn = 1
),
L4c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c0 c LEFT JOIN L4a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c1 c
  ) WHERE rn = 1
),
L4c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c1 c LEFT JOIN L4a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c2 c
  ) WHERE rn = 1
),
L4c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c2 c LEFT JOIN L4a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c3 c
  ) WHERE rn = 1
),
L4c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c3 c LEFT JOIN L4a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c4 c
  ) WHERE rn = 1
),
L4c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c4 c LEFT JOIN L4a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c5 c
  ) WHERE rn = 1
),
L4c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c5 c LEFT JOIN L4a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c6 c
  ) WHERE rn = 1
),
L4c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c6 c LEFT JOIN L4a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c7 c
  ) WHERE rn = 1
),
L4c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c7 c LEFT JOIN L4a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c8 c
  ) WHERE rn = 1
),
L4c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c8 c LEFT JOIN L4a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c9 c
  ) WHERE rn = 1
),
L4c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c9 c LEFT JOIN L4a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c10 c
  ) WHERE rn = 1
),
L4c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c10 c LEFT JOIN L4a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c11 c
  ) WHERE rn = 1
),
L4c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c11 c LEFT JOIN L4a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c12 c
  ) WHERE rn = 1
),
L4c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c12 c LEFT JOIN L4a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c13 c
  ) WHERE rn = 1
),
L4c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c13 c LEFT JOIN L4a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c14 c
  ) WHERE rn = 1
),
L4c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c14 c LEFT JOIN L4a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c15 c
  ) WHERE rn = 1
),
L4c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c15 c LEFT JOIN L4a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c16 c
  ) WHERE rn = 1
),
L4c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c16 c LEFT JOIN L4a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c17 c
  ) WHERE rn = 1
),
L4c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c17 c LEFT JOIN L4a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c18 c
  ) WHERE rn = 1
),
L4c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c18 c LEFT JOIN L4a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c19 c
  ) WHERE rn = 1
),
L4c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L4c19 c LEFT JOIN L4a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L4fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L4c20 c
  ) WHERE rn = 1
),
S4per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L4fin a JOIN L4fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S4pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S4per GROUP BY id
),
S4score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L4fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S4pt
),
L5c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 5
),
L5a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c0 c
  ) WHERE rn = 1
),
L5c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c0 c LEFT JOIN L5a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c1 c
  ) WHERE rn = 1
),
L5c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c1 c LEFT JOIN L5a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c2 c
  ) WHERE rn = 1
),
L5c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c2 c LEFT JOIN L5a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c3 c
  ) WHERE rn = 1
),
L5c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c3 c LEFT JOIN L5a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c4 c
  ) WHERE rn = 1
),
L5c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c4 c LEFT JOIN L5a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c5 c
  ) WHERE rn = 1
),
L5c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c5 c LEFT JOIN L5a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c6 c
  ) WHERE rn = 1
),
L5c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c6 c LEFT JOIN L5a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c7 c
  ) WHERE rn = 1
),
L5c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c7 c LEFT JOIN L5a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c8 c
  ) WHERE rn = 1
),
L5c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c8 c LEFT JOIN L5a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c9 c
  ) WHERE rn = 1
),
L5c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c9 c LEFT JOIN L5a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c10 c
  ) WHERE rn = 1
),
L5c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c10 c LEFT JOIN L5a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c11 c
  ) WHERE rn = 1
),
L5c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c11 c LEFT JOIN L5a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c12 c
  ) WHERE rn = 1
),
L5c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c12 c LEFT JOIN L5a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c13 c
  ) WHERE rn = 1
),
L5c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c13 c LEFT JOIN L5a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c14 c
  ) WHERE rn = 1
),
L5c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c14 c LEFT JOIN L5a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c15 c
  ) WHERE rn = 1
),
L5c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c15 c LEFT JOIN L5a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c16 c
  ) WHERE rn = 1
),
L5c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c16 c LEFT JOIN L5a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c17 c
  ) WHERE rn = 1
),
L5c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c17 c LEFT JOIN L5a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c18 c
  ) WHERE rn = 1
),
L5c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c18 c LEFT JOIN L5a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c19 c
  ) WHERE rn = 1
),
L5c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L5c19 c LEFT JOIN L5a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L5fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L5c20 c
  ) WHERE rn = 1
),
S5per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L5fin a JOIN L5fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S5pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S5per GROUP BY id
),
S5score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L5fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S5pt
),
L6c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 6
),
L6a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c0 c
  ) WHERE rn = 1
),
L6c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c0 c LEFT JOIN L6a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c1 c
  ) WHERE rn = 1
),
L6c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c1 c LEFT JOIN L6a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c2 c
  ) WHERE rn = 1
),
L6c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c2 c LEFT JOIN L6a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c3 c
  ) WHERE rn = 1
),
L6c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c3 c LEFT JOIN L6a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c4 c
  ) WHERE rn = 1
),
L6c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c4 c LEFT JOIN L6a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c5 c
  ) WHERE rn = 1
),
L6c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c5 c LEFT JOIN L6a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c6 c
  ) WHERE rn = 1
),
L6c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c6 c LEFT JOIN L6a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c7 c
  ) WHERE rn = 1
),
L6c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c7 c LEFT JOIN L6a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c8 c
  ) WHERE rn = 1
),
L6c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c8 c LEFT JOIN L6a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c9 c
  ) WHERE rn = 1
),
L6c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c9 c LEFT JOIN L6a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c10 c
  ) WHERE rn = 1
),
L6c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c10 c LEFT JOIN L6a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c11 c
  ) WHERE rn = 1
),
L6c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c11 c LEFT JOIN L6a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c12 c
  ) WHERE rn = 1
),
L6c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c12 c LEFT JOIN L6a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c13 c
  ) WHERE rn = 1
),
L6c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c13 c LEFT JOIN L6a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c14 c
  ) WHERE rn = 1
),
L6c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c14 c LEFT JOIN L6a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c15 c
  ) WHERE rn = 1
),
L6c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c15 c LEFT JOIN L6a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c16 c
  ) WHERE rn = 1
),
L6c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c16 c LEFT JOIN L6a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c17 c
  ) WHERE rn = 1
),
L6c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c17 c LEFT JOIN L6a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c18 c
  ) WHERE rn = 1
),
L6c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c18 c LEFT JOIN L6a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c19 c
  ) WHERE rn = 1
),
L6c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L6c19 c LEFT JOIN L6a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L6fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L6c20 c
  ) WHERE rn = 1
),
S6per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L6fin a JOIN L6fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S6pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S6per GROUP BY id
),
S6score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L6fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S6pt
),
L7c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1
  FROM scaled ORDER BY id LIMIT 7
),
L7a1 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c0 c
  ) WHERE rn = 1
),
L7c1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c0 c LEFT JOIN L7a1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a2 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c1 c
  ) WHERE rn = 1
),
L7c2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c1 c LEFT JOIN L7a2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a3 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c2 c
  ) WHERE rn = 1
),
L7c3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c2 c LEFT JOIN L7a3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a4 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c3 c
  ) WHERE rn = 1
),
L7c4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c3 c LEFT JOIN L7a4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a5 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c4 c
  ) WHERE rn = 1
),
L7c5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c4 c LEFT JOIN L7a5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a6 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c5 c
  ) WHERE rn = 1
),
L7c6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c5 c LEFT JOIN L7a6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a7 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c6 c
  ) WHERE rn = 1
),
L7c7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c6 c LEFT JOIN L7a7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a8 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c7 c
  ) WHERE rn = 1
),
L7c8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c7 c LEFT JOIN L7a8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a9 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c8 c
  ) WHERE rn = 1
),
L7c9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c8 c LEFT JOIN L7a9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a10 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c9 c
  ) WHERE rn = 1
),
L7c10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c9 c LEFT JOIN L7a10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a11 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c10 c
  ) WHERE rn = 1
),
L7c11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c10 c LEFT JOIN L7a11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a12 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c11 c
  ) WHERE rn = 1
),
L7c12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c11 c LEFT JOIN L7a12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a13 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c12 c
  ) WHERE rn = 1
),
L7c13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c12 c LEFT JOIN L7a13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a14 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c13 c
  ) WHERE rn = 1
),
L7c14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c13 c LEFT JOIN L7a14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a15 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c14 c
  ) WHERE rn = 1
),
L7c15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c14 c LEFT JOIN L7a15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a16 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c15 c
  ) WHERE rn = 1
),
L7c16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c15 c LEFT JOIN L7a16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a17 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c16 c
  ) WHERE rn = 1
),
L7c17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c16 c LEFT JOIN L7a17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a18 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c17 c
  ) WHERE rn = 1
),
L7c18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c17 c LEFT JOIN L7a18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a19 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c18 c
  ) WHERE rn = 1
),
L7c19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c18 c LEFT JOIN L7a19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7a20 AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c19 c
  ) WHERE rn = 1
),
L7c20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1
  FROM L7c19 c LEFT JOIN L7a20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1
),
L7fin AS MATERIALIZED (
  SELECT id, x0, x1, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1), c.cluster) AS rn
    FROM scaled p CROSS JOIN L7c20 c
  ) WHERE rn = 1
),
S7per AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1)) AS m
  FROM L7fin a JOIN L7fin b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
S7pt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM S7per GROUP BY id
),
S7score AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM L7fin) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S7pt
)
SELECT 2 AS k, (SELECT silhouette FROM S2score) AS silhouette, (SELECT sum(d2) FROM L2fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L2fin)::INTEGER AS n_clusters
UNION ALL
SELECT 3 AS k, (SELECT silhouette FROM S3score) AS silhouette, (SELECT sum(d2) FROM L3fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L3fin)::INTEGER AS n_clusters
UNION ALL
SELECT 4 AS k, (SELECT silhouette FROM S4score) AS silhouette, (SELECT sum(d2) FROM L4fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L4fin)::INTEGER AS n_clusters
UNION ALL
SELECT 5 AS k, (SELECT silhouette FROM S5score) AS silhouette, (SELECT sum(d2) FROM L5fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L5fin)::INTEGER AS n_clusters
UNION ALL
SELECT 6 AS k, (SELECT silhouette FROM S6score) AS silhouette, (SELECT sum(d2) FROM L6fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L6fin)::INTEGER AS n_clusters
UNION ALL
SELECT 7 AS k, (SELECT silhouette FROM S7score) AS silhouette, (SELECT sum(d2) FROM L7fin) AS wssse, (SELECT count(DISTINCT cluster) FROM L7fin)::INTEGER AS n_clusters
