-- The researcher feed with one row per distinct record_id.
SELECT DISTINCT ON (record_id) * FROM faculty
