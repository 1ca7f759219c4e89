-- Rows and distinct rows (NULL equal to NULL, NaN equal to NaN) of each input table.
SELECT 'faculty' AS table_name, (SELECT count(*) FROM faculty)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM faculty))::BIGINT AS n_distinct_rows
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM companies))::BIGINT AS n_distinct_rows
UNION ALL
SELECT 'enrollees' AS table_name, (SELECT count(*) FROM enrollees)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollees))::BIGINT AS n_distinct_rows
UNION ALL
SELECT 'career_profiles' AS table_name, (SELECT count(*) FROM career_profiles)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM career_profiles))::BIGINT AS n_distinct_rows
