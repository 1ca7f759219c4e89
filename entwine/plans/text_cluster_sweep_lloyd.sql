-- Reproducible k-means of company TF-IDF vectors for k = 2..7, scored by silhouette and squared error.
WITH cdocs AS (SELECT company_id AS doc_id, any_value(description) AS text FROM companies GROUP BY company_id),
ccounts AS (
  SELECT doc_id, term, count(*)::BIGINT AS n FROM (
    SELECT doc_id, unnest(regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), '[a-zA-Z]{2,}')) AS term FROM (SELECT company_id AS doc_id, any_value(description) AS text FROM companies GROUP BY company_id)
  ) WHERE term NOT IN (SELECT word FROM stop_words)
  GROUP BY doc_id, term
),
vocab AS (
  SELECT (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, term, count(*)::BIGINT AS df,
    ln((1.0 + (SELECT count(*) FROM cdocs)) / (1.0 + count(*))) + 1 AS idf
  FROM ccounts GROUP BY term
),
rcounts AS (
  SELECT doc_id, term, count(*)::BIGINT AS n FROM (
    SELECT doc_id, unnest(regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), '[a-zA-Z]{2,}')) AS term FROM (SELECT record_id AS doc_id, any_value(description) AS text FROM faculty GROUP BY record_id)
  ) WHERE term NOT IN (SELECT word FROM stop_words)
  GROUP BY doc_id, term
),
cw AS (SELECT c.doc_id, c.term, v.term_index, c.n * v.idf / sqrt(sum((c.n * v.idf) * (c.n * v.idf)) OVER (PARTITION BY c.doc_id)) AS weight
  FROM ccounts c JOIN vocab v ON c.term = v.term),
rw AS (SELECT c.doc_id, c.term, v.term_index, c.n * v.idf / sqrt(sum((c.n * v.idf) * (c.n * v.idf)) OVER (PARTITION BY c.doc_id)) AS weight
  FROM rcounts c JOIN vocab v ON c.term = v.term),
e AS MATERIALIZED (SELECT doc_id, term_index, weight AS w FROM cw),
nrm AS MATERIALIZED (
  SELECT d.doc_id, coalesce(sum(x.w * x.w), 0.0) AS sq FROM cdocs d LEFT JOIN e x ON x.doc_id = d.doc_id GROUP BY d.doc_id
),
T2c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 2) s
  JOIN e x ON x.doc_id = s.doc_id
),
T2cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn0 cn
    LEFT JOIN T2dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a1 GROUP BY cluster),
T2c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz1)
),
T2cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn1 cn
    LEFT JOIN T2dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a2 GROUP BY cluster),
T2c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz2)
),
T2cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn2 cn
    LEFT JOIN T2dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a3 GROUP BY cluster),
T2c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz3)
),
T2cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn3 cn
    LEFT JOIN T2dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a4 GROUP BY cluster),
T2c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz4)
),
T2cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn4 cn
    LEFT JOIN T2dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a5 GROUP BY cluster),
T2c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz5)
),
T2cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn5 cn
    LEFT JOIN T2dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a6 GROUP BY cluster),
T2c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz6)
),
T2cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn6 cn
    LEFT JOIN T2dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a7 GROUP BY cluster),
T2c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz7)
),
T2cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn7 cn
    LEFT JOIN T2dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a8 GROUP BY cluster),
T2c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz8)
),
T2cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn8 cn
    LEFT JOIN T2dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a9 GROUP BY cluster),
T2c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz9)
),
T2cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn9 cn
    LEFT JOIN T2dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a10 GROUP BY cluster),
T2c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz10)
),
T2cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn10 cn
    LEFT JOIN T2dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a11 GROUP BY cluster),
T2c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz11)
),
T2cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn11 cn
    LEFT JOIN T2dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a12 GROUP BY cluster),
T2c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz12)
),
T2cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn12 cn
    LEFT JOIN T2dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a13 GROUP BY cluster),
T2c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz13)
),
T2cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn13 cn
    LEFT JOIN T2dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a14 GROUP BY cluster),
T2c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz14)
),
T2cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn14 cn
    LEFT JOIN T2dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a15 GROUP BY cluster),
T2c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz15)
),
T2cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn15 cn
    LEFT JOIN T2dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a16 GROUP BY cluster),
T2c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz16)
),
T2cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn16 cn
    LEFT JOIN T2dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a17 GROUP BY cluster),
T2c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz17)
),
T2cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn17 cn
    LEFT JOIN T2dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a18 GROUP BY cluster),
T2c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz18)
),
T2cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn18 cn
    LEFT JOIN T2dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a19 GROUP BY cluster),
T2c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz19)
),
T2cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn19 cn
    LEFT JOIN T2dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T2sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T2a20 GROUP BY cluster),
T2c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T2a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T2sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T2c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T2sz20)
),
T2cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN T2c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T2dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T2c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T2afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T2cn20 cn
    LEFT JOIN T2dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S2lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T2afin f JOIN nrm n ON n.doc_id = f.doc_id),
S2cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S2lab GROUP BY cluster),
S2pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S2lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S2per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S2lab l CROSS JOIN S2cs cs
  LEFT JOIN S2pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S2pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S2per GROUP BY doc_id
),
S2score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S2cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S2pt
),
T3c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 3) s
  JOIN e x ON x.doc_id = s.doc_id
),
T3cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn0 cn
    LEFT JOIN T3dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a1 GROUP BY cluster),
T3c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz1)
),
T3cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn1 cn
    LEFT JOIN T3dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a2 GROUP BY cluster),
T3c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz2)
),
T3cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn2 cn
    LEFT JOIN T3dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a3 GROUP BY cluster),
T3c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz3)
),
T3cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn3 cn
    LEFT JOIN T3dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a4 GROUP BY cluster),
T3c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz4)
),
T3cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn4 cn
    LEFT JOIN T3dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a5 GROUP BY cluster),
T3c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz5)
),
T3cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn5 cn
    LEFT JOIN T3dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a6 GROUP BY cluster),
T3c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz6)
),
T3cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn6 cn
    LEFT JOIN T3dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a7 GROUP BY cluster),
T3c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz7)
),
T3cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn7 cn
    LEFT JOIN T3dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a8 GROUP BY cluster),
T3c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz8)
),
T3cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn8 cn
    LEFT JOIN T3dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a9 GROUP BY cluster),
T3c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz9)
),
T3cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn9 cn
    LEFT JOIN T3dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a10 GROUP BY cluster),
T3c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz10)
),
T3cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn10 cn
    LEFT JOIN T3dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a11 GROUP BY cluster),
T3c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz11)
),
T3cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn11 cn
    LEFT JOIN T3dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a12 GROUP BY cluster),
T3c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz12)
),
T3cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn12 cn
    LEFT JOIN T3dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a13 GROUP BY cluster),
T3c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz13)
),
T3cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn13 cn
    LEFT JOIN T3dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a14 GROUP BY cluster),
T3c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz14)
),
T3cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn14 cn
    LEFT JOIN T3dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a15 GROUP BY cluster),
T3c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz15)
),
T3cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn15 cn
    LEFT JOIN T3dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a16 GROUP BY cluster),
T3c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz16)
),
T3cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn16 cn
    LEFT JOIN T3dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a17 GROUP BY cluster),
T3c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz17)
),
T3cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn17 cn
    LEFT JOIN T3dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a18 GROUP BY cluster),
T3c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz18)
),
T3cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn18 cn
    LEFT JOIN T3dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a19 GROUP BY cluster),
T3c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz19)
),
T3cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn19 cn
    LEFT JOIN T3dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T3sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T3a20 GROUP BY cluster),
T3c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T3a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T3sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T3c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T3sz20)
),
T3cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(3)) cl LEFT JOIN T3c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T3dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T3c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T3afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T3cn20 cn
    LEFT JOIN T3dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S3lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T3afin f JOIN nrm n ON n.doc_id = f.doc_id),
S3cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S3lab GROUP BY cluster),
S3pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S3lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S3per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S3lab l CROSS JOIN S3cs cs
  LEFT JOIN S3pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S3pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S3per GROUP BY doc_id
),
S3score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S3cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S3pt
),
T4c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 4) s
  JOIN e x ON x.doc_id = s.doc_id
),
T4cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn0 cn
    LEFT JOIN T4dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a1 GROUP BY cluster),
T4c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz1)
),
T4cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn1 cn
    LEFT JOIN T4dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a2 GROUP BY cluster),
T4c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz2)
),
T4cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn2 cn
    LEFT JOIN T4dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a3 GROUP BY cluster),
T4c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz3)
),
T4cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn3 cn
    LEFT JOIN T4dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a4 GROUP BY cluster),
T4c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz4)
),
T4cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn4 cn
    LEFT JOIN T4dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a5 GROUP BY cluster),
T4c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz5)
),
T4cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn5 cn
    LEFT JOIN T4dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a6 GROUP BY cluster),
T4c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz6)
),
T4cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn6 cn
    LEFT JOIN T4dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a7 GROUP BY cluster),
T4c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz7)
),
T4cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn7 cn
    LEFT JOIN T4dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a8 GROUP BY cluster),
T4c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz8)
),
T4cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn8 cn
    LEFT JOIN T4dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a9 GROUP BY cluster),
T4c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz9)
),
T4cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn9 cn
    LEFT JOIN T4dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a10 GROUP BY cluster),
T4c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz10)
),
T4cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn10 cn
    LEFT JOIN T4dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a11 GROUP BY cluster),
T4c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz11)
),
T4cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn11 cn
    LEFT JOIN T4dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a12 GROUP BY cluster),
T4c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz12)
),
T4cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn12 cn
    LEFT JOIN T4dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a13 GROUP BY cluster),
T4c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz13)
),
T4cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn13 cn
    LEFT JOIN T4dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a14 GROUP BY cluster),
T4c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz14)
),
T4cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn14 cn
    LEFT JOIN T4dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a15 GROUP BY cluster),
T4c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz15)
),
T4cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn15 cn
    LEFT JOIN T4dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a16 GROUP BY cluster),
T4c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz16)
),
T4cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn16 cn
    LEFT JOIN T4dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a17 GROUP BY cluster),
T4c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz17)
),
T4cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn17 cn
    LEFT JOIN T4dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a18 GROUP BY cluster),
T4c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz18)
),
T4cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn18 cn
    LEFT JOIN T4dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a19 GROUP BY cluster),
T4c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz19)
),
T4cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn19 cn
    LEFT JOIN T4dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T4sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T4a20 GROUP BY cluster),
T4c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T4a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T4sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T4c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T4sz20)
),
T4cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(4)) cl LEFT JOIN T4c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T4dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T4c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T4afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T4cn20 cn
    LEFT JOIN T4dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S4lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T4afin f JOIN nrm n ON n.doc_id = f.doc_id),
S4cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S4lab GROUP BY cluster),
S4pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S4lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S4per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S4lab l CROSS JOIN S4cs cs
  LEFT JOIN S4pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S4pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S4per GROUP BY doc_id
),
S4score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S4cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S4pt
),
T5c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 5) s
  JOIN e x ON x.doc_id = s.doc_id
),
T5cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn0 cn
    LEFT JOIN T5dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a1 GROUP BY cluster),
T5c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz1)
),
T5cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn1 cn
    LEFT JOIN T5dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a2 GROUP BY cluster),
T5c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz2)
),
T5cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn2 cn
    LEFT JOIN T5dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a3 GROUP BY cluster),
T5c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz3)
),
T5cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn3 cn
    LEFT JOIN T5dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a4 GROUP BY cluster),
T5c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz4)
),
T5cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn4 cn
    LEFT JOIN T5dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a5 GROUP BY cluster),
T5c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz5)
),
T5cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn5 cn
    LEFT JOIN T5dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a6 GROUP BY cluster),
T5c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz6)
),
T5cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn6 cn
    LEFT JOIN T5dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a7 GROUP BY cluster),
T5c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz7)
),
T5cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn7 cn
    LEFT JOIN T5dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a8 GROUP BY cluster),
T5c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz8)
),
T5cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn8 cn
    LEFT JOIN T5dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a9 GROUP BY cluster),
T5c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz9)
),
T5cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn9 cn
    LEFT JOIN T5dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a10 GROUP BY cluster),
T5c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz10)
),
T5cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn10 cn
    LEFT JOIN T5dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a11 GROUP BY cluster),
T5c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz11)
),
T5cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn11 cn
    LEFT JOIN T5dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a12 GROUP BY cluster),
T5c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz12)
),
T5cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn12 cn
    LEFT JOIN T5dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a13 GROUP BY cluster),
T5c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz13)
),
T5cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn13 cn
    LEFT JOIN T5dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a14 GROUP BY cluster),
T5c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz14)
),
T5cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn14 cn
    LEFT JOIN T5dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a15 GROUP BY cluster),
T5c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz15)
),
T5cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn15 cn
    LEFT JOIN T5dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a16 GROUP BY cluster),
T5c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz16)
),
T5cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn16 cn
    LEFT JOIN T5dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a17 GROUP BY cluster),
T5c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz17)
),
T5cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn17 cn
    LEFT JOIN T5dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a18 GROUP BY cluster),
T5c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz18)
),
T5cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn18 cn
    LEFT JOIN T5dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a19 GROUP BY cluster),
T5c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz19)
),
T5cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn19 cn
    LEFT JOIN T5dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T5sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T5a20 GROUP BY cluster),
T5c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T5a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T5sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T5c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T5sz20)
),
T5cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(5)) cl LEFT JOIN T5c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T5dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T5c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T5afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T5cn20 cn
    LEFT JOIN T5dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S5lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T5afin f JOIN nrm n ON n.doc_id = f.doc_id),
S5cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S5lab GROUP BY cluster),
S5pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S5lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S5per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S5lab l CROSS JOIN S5cs cs
  LEFT JOIN S5pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S5pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S5per GROUP BY doc_id
),
S5score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S5cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S5pt
),
T6c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 6) s
  JOIN e x ON x.doc_id = s.doc_id
),
T6cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn0 cn
    LEFT JOIN T6dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a1 GROUP BY cluster),
T6c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz1)
),
T6cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn1 cn
    LEFT JOIN T6dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a2 GROUP BY cluster),
T6c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz2)
),
T6cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn2 cn
    LEFT JOIN T6dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a3 GROUP BY cluster),
T6c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz3)
),
T6cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn3 cn
    LEFT JOIN T6dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a4 GROUP BY cluster),
T6c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz4)
),
T6cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn4 cn
    LEFT JOIN T6dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a5 GROUP BY cluster),
T6c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz5)
),
T6cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn5 cn
    LEFT JOIN T6dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a6 GROUP BY cluster),
T6c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz6)
),
T6cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn6 cn
    LEFT JOIN T6dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a7 GROUP BY cluster),
T6c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz7)
),
T6cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn7 cn
    LEFT JOIN T6dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a8 GROUP BY cluster),
T6c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz8)
),
T6cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn8 cn
    LEFT JOIN T6dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a9 GROUP BY cluster),
T6c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz9)
),
T6cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn9 cn
    LEFT JOIN T6dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a10 GROUP BY cluster),
T6c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz10)
),
T6cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn10 cn
    LEFT JOIN T6dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a11 GROUP BY cluster),
T6c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz11)
),
T6cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn11 cn
    LEFT JOIN T6dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a12 GROUP BY cluster),
T6c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz12)
),
T6cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn12 cn
    LEFT JOIN T6dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a13 GROUP BY cluster),
T6c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz13)
),
T6cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn13 cn
    LEFT JOIN T6dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a14 GROUP BY cluster),
T6c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz14)
),
T6cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn14 cn
    LEFT JOIN T6dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a15 GROUP BY cluster),
T6c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz15)
),
T6cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn15 cn
    LEFT JOIN T6dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a16 GROUP BY cluster),
T6c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz16)
),
T6cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn16 cn
    LEFT JOIN T6dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a17 GROUP BY cluster),
T6c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz17)
),
T6cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn17 cn
    LEFT JOIN T6dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a18 GROUP BY cluster),
T6c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz18)
),
T6cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn18 cn
    LEFT JOIN T6dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a19 GROUP BY cluster),
T6c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz19)
),
T6cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn19 cn
    LEFT JOIN T6dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T6sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T6a20 GROUP BY cluster),
T6c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T6a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T6sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T6c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T6sz20)
),
T6cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(6)) cl LEFT JOIN T6c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T6dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T6c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T6afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T6cn20 cn
    LEFT JOIN T6dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S6lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T6afin f JOIN nrm n ON n.doc_id = f.doc_id),
S6cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S6lab GROUP BY cluster),
S6pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S6lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S6per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S6lab l CROSS JOIN S6cs cs
  LEFT JOIN S6pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S6pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S6per GROUP BY doc_id
),
S6score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S6cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S6pt
),
T7c0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 7) s
  JOIN e x ON x.doc_id = s.doc_id
),
T7cn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn0 cn
    LEFT JOIN T7dot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a1 GROUP BY cluster),
T7c1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a1 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c0 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz1)
),
T7cn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn1 cn
    LEFT JOIN T7dot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a2 GROUP BY cluster),
T7c2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a2 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c1 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz2)
),
T7cn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn2 cn
    LEFT JOIN T7dot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a3 GROUP BY cluster),
T7c3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a3 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c2 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz3)
),
T7cn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn3 cn
    LEFT JOIN T7dot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a4 GROUP BY cluster),
T7c4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a4 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c3 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz4)
),
T7cn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn4 cn
    LEFT JOIN T7dot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a5 GROUP BY cluster),
T7c5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a5 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c4 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz5)
),
T7cn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn5 cn
    LEFT JOIN T7dot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a6 GROUP BY cluster),
T7c6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a6 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c5 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz6)
),
T7cn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn6 cn
    LEFT JOIN T7dot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a7 GROUP BY cluster),
T7c7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a7 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c6 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz7)
),
T7cn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn7 cn
    LEFT JOIN T7dot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a8 GROUP BY cluster),
T7c8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a8 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c7 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz8)
),
T7cn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn8 cn
    LEFT JOIN T7dot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a9 GROUP BY cluster),
T7c9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a9 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c8 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz9)
),
T7cn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn9 cn
    LEFT JOIN T7dot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a10 GROUP BY cluster),
T7c10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a10 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c9 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz10)
),
T7cn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn10 cn
    LEFT JOIN T7dot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a11 GROUP BY cluster),
T7c11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a11 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c10 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz11)
),
T7cn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn11 cn
    LEFT JOIN T7dot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a12 GROUP BY cluster),
T7c12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a12 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c11 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz12)
),
T7cn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn12 cn
    LEFT JOIN T7dot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a13 GROUP BY cluster),
T7c13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a13 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c12 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz13)
),
T7cn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn13 cn
    LEFT JOIN T7dot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a14 GROUP BY cluster),
T7c14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a14 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c13 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz14)
),
T7cn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn14 cn
    LEFT JOIN T7dot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a15 GROUP BY cluster),
T7c15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a15 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c14 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz15)
),
T7cn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn15 cn
    LEFT JOIN T7dot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a16 GROUP BY cluster),
T7c16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a16 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c15 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz16)
),
T7cn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn16 cn
    LEFT JOIN T7dot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a17 GROUP BY cluster),
T7c17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a17 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c16 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz17)
),
T7cn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn17 cn
    LEFT JOIN T7dot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a18 GROUP BY cluster),
T7c18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a18 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c17 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz18)
),
T7cn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn18 cn
    LEFT JOIN T7dot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a19 GROUP BY cluster),
T7c19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a19 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c18 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz19)
),
T7cn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7a20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn19 cn
    LEFT JOIN T7dot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
T7sz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM T7a20 GROUP BY cluster),
T7c20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM T7a20 a JOIN e x ON x.doc_id = a.doc_id JOIN T7sz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM T7c19 c WHERE c.cluster NOT IN (SELECT cluster FROM T7sz20)
),
T7cn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(7)) cl LEFT JOIN T7c20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
T7dotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN T7c20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
T7afin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN T7cn20 cn
    LEFT JOIN T7dotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
S7lab AS MATERIALIZED (SELECT f.doc_id, f.cluster, n.sq FROM T7afin f JOIN nrm n ON n.doc_id = f.doc_id),
S7cs AS MATERIALIZED (SELECT cluster, count(*) AS n, sum(sq) AS q FROM S7lab GROUP BY cluster),
S7pd AS MATERIALIZED (
  SELECT a.doc_id AS a, lb.cluster AS cb, sum(a.w * b.w) AS dot
  FROM e a JOIN e b ON a.term_index = b.term_index AND a.doc_id <> b.doc_id
  JOIN S7lab lb ON lb.doc_id = b.doc_id
  GROUP BY a.doc_id, lb.cluster
),
S7per AS MATERIALIZED (
  SELECT l.doc_id, l.cluster AS ca, cs.cluster AS cb,
    CASE WHEN cs.n - (l.cluster = cs.cluster)::INTEGER = 0 THEN NULL ELSE
      ((cs.n - (l.cluster = cs.cluster)::INTEGER) * l.sq + (cs.q - CASE WHEN l.cluster = cs.cluster THEN l.sq ELSE 0 END)
        - 2.0 * coalesce(pd.dot, 0.0)) / (cs.n - (l.cluster = cs.cluster)::INTEGER) END AS m
  FROM S7lab l CROSS JOIN S7cs cs
  LEFT JOIN S7pd pd ON pd.a = l.doc_id AND pd.cb = cs.cluster
),
S7pt AS MATERIALIZED (
  SELECT doc_id, greatest(max(m) FILTER (WHERE ca = cb), 0.0) AS a, greatest(min(m) FILTER (WHERE ca <> cb), 0.0) AS b,
    max(m) FILTER (WHERE ca = cb) IS NULL AS alone
  FROM S7per GROUP BY doc_id
),
S7score AS (
  SELECT CASE WHEN (SELECT count(*) FROM S7cs) < 2 THEN NULL
    ELSE avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM S7pt
)
SELECT 2 AS k, (SELECT silhouette FROM S2score) AS silhouette, (SELECT sum(d2) FROM T2afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T2afin)::INTEGER AS n_clusters
UNION ALL
SELECT 3 AS k, (SELECT silhouette FROM S3score) AS silhouette, (SELECT sum(d2) FROM T3afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T3afin)::INTEGER AS n_clusters
UNION ALL
SELECT 4 AS k, (SELECT silhouette FROM S4score) AS silhouette, (SELECT sum(d2) FROM T4afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T4afin)::INTEGER AS n_clusters
UNION ALL
SELECT 5 AS k, (SELECT silhouette FROM S5score) AS silhouette, (SELECT sum(d2) FROM T5afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T5afin)::INTEGER AS n_clusters
UNION ALL
SELECT 6 AS k, (SELECT silhouette FROM S6score) AS silhouette, (SELECT sum(d2) FROM T6afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T6afin)::INTEGER AS n_clusters
UNION ALL
SELECT 7 AS k, (SELECT silhouette FROM S7score) AS silhouette, (SELECT sum(d2) FROM T7afin) AS wssse, (SELECT count(DISTINCT cluster) FROM T7afin)::INTEGER AS n_clusters
