-- TF-IDF weights of company and researcher descriptions in the company vocabulary.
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
  FROM rcounts c JOIN vocab v ON c.term = v.term)
SELECT 'company' AS side, doc_id, term, weight FROM cw
UNION ALL
SELECT 'researcher' AS side, doc_id, term, weight FROM rw
