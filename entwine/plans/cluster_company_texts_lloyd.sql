-- Reproducible two-group k-means of company TF-IDF vectors, started at the two smallest ids.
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
Tc0 AS MATERIALIZED (
  SELECT s.cluster, x.term_index, x.w AS v
  FROM (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster FROM cdocs ORDER BY doc_id LIMIT 2) s
  JOIN e x ON x.doc_id = s.doc_id
),
Tcn0 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc0 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot1 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc0 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta1 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn0 cn
    LEFT JOIN Tdot1 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz1 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta1 GROUP BY cluster),
Tc1 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta1 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz1 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc0 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz1)
),
Tcn1 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc1 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot2 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc1 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta2 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn1 cn
    LEFT JOIN Tdot2 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz2 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta2 GROUP BY cluster),
Tc2 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta2 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz2 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc1 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz2)
),
Tcn2 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc2 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot3 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc2 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta3 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn2 cn
    LEFT JOIN Tdot3 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz3 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta3 GROUP BY cluster),
Tc3 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta3 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz3 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc2 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz3)
),
Tcn3 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc3 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot4 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc3 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta4 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn3 cn
    LEFT JOIN Tdot4 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz4 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta4 GROUP BY cluster),
Tc4 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta4 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz4 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc3 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz4)
),
Tcn4 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc4 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot5 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc4 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta5 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn4 cn
    LEFT JOIN Tdot5 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz5 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta5 GROUP BY cluster),
Tc5 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta5 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz5 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc4 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz5)
),
Tcn5 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc5 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot6 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc5 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta6 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn5 cn
    LEFT JOIN Tdot6 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz6 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta6 GROUP BY cluster),
Tc6 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta6 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz6 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc5 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz6)
),
Tcn6 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc6 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot7 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc6 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta7 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn6 cn
    LEFT JOIN Tdot7 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz7 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta7 GROUP BY cluster),
Tc7 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta7 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz7 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc6 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz7)
),
Tcn7 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc7 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot8 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc7 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta8 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn7 cn
    LEFT JOIN Tdot8 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz8 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta8 GROUP BY cluster),
Tc8 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta8 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz8 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc7 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz8)
),
Tcn8 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc8 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot9 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc8 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta9 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn8 cn
    LEFT JOIN Tdot9 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz9 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta9 GROUP BY cluster),
Tc9 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta9 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz9 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc8 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz9)
),
Tcn9 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc9 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot10 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc9 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta10 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn9 cn
    LEFT JOIN Tdot10 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz10 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta10 GROUP BY cluster),
Tc10 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta10 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz10 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc9 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz10)
),
Tcn10 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc10 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot11 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc10 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta11 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn10 cn
    LEFT JOIN Tdot11 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz11 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta11 GROUP BY cluster),
Tc11 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta11 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz11 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc10 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz11)
),
Tcn11 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc11 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot12 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc11 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta12 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn11 cn
    LEFT JOIN Tdot12 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz12 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta12 GROUP BY cluster),
Tc12 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta12 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz12 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc11 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz12)
),
Tcn12 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc12 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot13 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc12 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta13 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn12 cn
    LEFT JOIN Tdot13 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz13 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta13 GROUP BY cluster),
Tc13 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta13 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz13 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc12 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz13)
),
Tcn13 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc13 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot14 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc13 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta14 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn13 cn
    LEFT JOIN Tdot14 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz14 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta14 GROUP BY cluster),
Tc14 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta14 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz14 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc13 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz14)
),
Tcn14 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc14 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot15 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc14 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta15 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn14 cn
    LEFT JOIN Tdot15 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz15 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta15 GROUP BY cluster),
Tc15 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta15 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz15 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc14 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz15)
),
Tcn15 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc15 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot16 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc15 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta16 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn15 cn
    LEFT JOIN Tdot16 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz16 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta16 GROUP BY cluster),
Tc16 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta16 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz16 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc15 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz16)
),
Tcn16 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc16 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot17 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc16 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta17 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn16 cn
    LEFT JOIN Tdot17 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz17 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta17 GROUP BY cluster),
Tc17 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta17 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz17 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc16 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz17)
),
Tcn17 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc17 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot18 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc17 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta18 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn17 cn
    LEFT JOIN Tdot18 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz18 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta18 GROUP BY cluster),
Tc18 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta18 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz18 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc17 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz18)
),
Tcn18 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc18 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot19 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc18 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta19 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn18 cn
    LEFT JOIN Tdot19 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz19 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta19 GROUP BY cluster),
Tc19 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta19 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz19 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc18 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz19)
),
Tcn19 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc19 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdot20 AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc19 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Ta20 AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn19 cn
    LEFT JOIN Tdot20 dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
),
Tsz20 AS MATERIALIZED (SELECT cluster, count(*) AS n FROM Ta20 GROUP BY cluster),
Tc20 AS MATERIALIZED (
  SELECT a.cluster, x.term_index, sum(x.w) / any_value(sz.n) AS v
  FROM Ta20 a JOIN e x ON x.doc_id = a.doc_id JOIN Tsz20 sz ON sz.cluster = a.cluster
  GROUP BY a.cluster, x.term_index
  UNION ALL
  SELECT c.cluster, c.term_index, c.v FROM Tc19 c WHERE c.cluster NOT IN (SELECT cluster FROM Tsz20)
),
Tcn20 AS MATERIALIZED (
  SELECT cl.cluster, coalesce(sum(c.v * c.v), 0.0) AS q
  FROM (SELECT range::INTEGER AS cluster FROM range(2)) cl LEFT JOIN Tc20 c ON c.cluster = cl.cluster
  GROUP BY cl.cluster
),
Tdotfin AS MATERIALIZED (
  SELECT x.doc_id, c.cluster, sum(x.w * c.v) AS dot
  FROM e x JOIN Tc20 c ON c.term_index = x.term_index
  GROUP BY x.doc_id, c.cluster
),
Tafin AS MATERIALIZED (
  SELECT doc_id, cluster, d2 FROM (
    SELECT n.doc_id, cn.cluster, greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0) AS d2,
      row_number() OVER (PARTITION BY n.doc_id ORDER BY round(greatest(n.sq + cn.q - 2.0 * coalesce(dt.dot, 0.0), 0.0), 12), cn.cluster) AS rn
    FROM nrm n CROSS JOIN Tcn20 cn
    LEFT JOIN Tdotfin dt ON dt.doc_id = n.doc_id AND dt.cluster = cn.cluster
  ) WHERE rn = 1
)
SELECT doc_id AS company_id, cluster, sqrt(d2) AS dist FROM Tafin
