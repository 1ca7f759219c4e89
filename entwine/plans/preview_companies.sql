-- The five best-ranked raw company rows.
SELECT * FROM companies ORDER BY rank LIMIT 5
