-- Types found from the values of each company column written as comma-separated text.
SELECT 1 AS position, 'company_id' AS column_name, CASE WHEN count(company_id) = 0 THEN 'string'
    WHEN bool_and(company_id BETWEEN -2147483648 AND 2147483647) THEN 'int' ELSE 'bigint' END AS inferred_type FROM companies
UNION ALL
SELECT 2 AS position, 'rank' AS column_name, CASE WHEN count(rank) = 0 THEN 'string'
    WHEN bool_and(rank BETWEEN -2147483648 AND 2147483647) THEN 'int' ELSE 'bigint' END AS inferred_type FROM companies
UNION ALL
SELECT 3 AS position, 'name' AS column_name, CASE WHEN count(nullif(name, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(name, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(name, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(name, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(name, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(name, '') = 'NaN' OR regexp_matches(nullif(name, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 4 AS position, 'industry' AS column_name, CASE WHEN count(nullif(industry, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(industry, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(industry, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(industry, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(industry, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(industry, '') = 'NaN' OR regexp_matches(nullif(industry, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 5 AS position, 'metro' AS column_name, CASE WHEN count(nullif(metro, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(metro, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(metro, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(metro, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(metro, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(metro, '') = 'NaN' OR regexp_matches(nullif(metro, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 6 AS position, 'city' AS column_name, CASE WHEN count(nullif(city, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(city, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(city, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(city, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(city, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(city, '') = 'NaN' OR regexp_matches(nullif(city, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 7 AS position, 'state' AS column_name, CASE WHEN count(nullif(state, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(state, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(state, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(state, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(state, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(state, '') = 'NaN' OR regexp_matches(nullif(state, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 8 AS position, 'founded' AS column_name, CASE WHEN count(founded) = 0 THEN 'string'
    WHEN bool_and(founded BETWEEN -2147483648 AND 2147483647) THEN 'int' ELSE 'bigint' END AS inferred_type FROM companies
UNION ALL
SELECT 9 AS position, 'workers' AS column_name, CASE WHEN count(nullif(workers, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(workers, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(workers, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(workers, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(workers, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(workers, '') = 'NaN' OR regexp_matches(nullif(workers, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
UNION ALL
SELECT 10 AS position, 'revenue_musd' AS column_name, CASE WHEN count(revenue_musd) = 0 THEN 'string' ELSE 'double' END AS inferred_type FROM companies
UNION ALL
SELECT 11 AS position, 'growth_pct' AS column_name, CASE WHEN count(growth_pct) = 0 THEN 'string' ELSE 'double' END AS inferred_type FROM companies
UNION ALL
SELECT 12 AS position, 'yrs_on_list' AS column_name, CASE WHEN count(yrs_on_list) = 0 THEN 'string'
    WHEN bool_and(yrs_on_list BETWEEN -2147483648 AND 2147483647) THEN 'int' ELSE 'bigint' END AS inferred_type FROM companies
UNION ALL
SELECT 13 AS position, 'description' AS column_name, CASE WHEN count(nullif(description, '')) = 0 THEN 'string'
    WHEN bool_and(regexp_matches(nullif(description, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(description, '') AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_matches(nullif(description, ''), '^[+-]?[0-9]+$') AND TRY_CAST(nullif(description, '') AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(nullif(description, '') = 'NaN' OR regexp_matches(nullif(description, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    ELSE 'string' END AS inferred_type FROM companies
