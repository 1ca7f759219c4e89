-- The best-ranked raw company row whose head count is exactly one space.
SELECT * FROM companies WHERE workers = ' ' ORDER BY rank LIMIT 1
