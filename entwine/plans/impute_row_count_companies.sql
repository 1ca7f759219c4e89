-- Parsed head counts with missing ones set to the table's row count.
SELECT company_id, rank,
  COALESCE(CASE WHEN regexp_matches(trim(workers, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(workers, ' '), '^[+-]?[0-9]+', 0) AS INTEGER) END, (SELECT count(*) FROM companies)::INTEGER) AS workers
FROM companies
