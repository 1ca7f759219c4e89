-- Final per-column row and space-rule missing counts of the researcher feed.
SELECT 'record_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'researcher_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE name IS NULL OR name = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'position' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE position IS NULL OR position = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'department' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE department IS NULL OR department = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'location' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE location IS NULL OR location = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'expertise' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE expertise IS NULL OR expertise = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'experience' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE experience IS NULL OR experience = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'qualification' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE qualification IS NULL OR qualification = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'highest_qualification' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE highest_qualification IS NULL OR highest_qualification = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'honours_awards' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE honours_awards IS NULL OR honours_awards = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'research_area' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE research_area IS NULL OR research_area = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'description' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE description IS NULL OR description = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'start_year' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE start_year IS NULL OR start_year = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'years_experience' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE years_experience IS NULL OR years_experience = ' ')::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'updated_at' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_missing FROM faculty
UNION ALL
SELECT 'received_at' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_missing FROM faculty
