-- Vocabulary, document frequency and smoothed idf of the company descriptions.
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
)
SELECT * FROM vocab
