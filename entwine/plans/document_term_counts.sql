-- Occurrences of each non-stop word in each company and researcher description.
SELECT 'company' AS side, * FROM (
  SELECT doc_id, term, count(*)::BIGINT AS n FROM (
    SELECT doc_id, unnest(regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), '[a-zA-Z]{2,}')) AS term FROM (SELECT company_id AS doc_id, any_value(description) AS text FROM companies GROUP BY company_id)
  ) WHERE term NOT IN (SELECT word FROM stop_words)
  GROUP BY doc_id, term
)
UNION ALL
SELECT 'researcher' AS side, * FROM (
  SELECT doc_id, term, count(*)::BIGINT AS n FROM (
    SELECT doc_id, unnest(regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), '[a-zA-Z]{2,}')) AS term FROM (SELECT record_id AS doc_id, any_value(description) AS text FROM faculty GROUP BY record_id)
  ) WHERE term NOT IN (SELECT word FROM stop_words)
  GROUP BY doc_id, term
)
