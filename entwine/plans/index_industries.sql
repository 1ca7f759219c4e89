-- Industry labels numbered from 0 by descending frequency, ties by code point.
SELECT industry, count(*)::BIGINT AS n_rows,
  (row_number() OVER (ORDER BY count(*) DESC, industry ASC) - 1)::INTEGER AS industry_index
FROM companies
WHERE industry IS NOT NULL
GROUP BY industry
