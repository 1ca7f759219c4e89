-- Metros blank under the strict rule (spaces-only included) set to 'Unknown'.
SELECT company_id, rank,
  CASE WHEN (metro IS NULL OR trim(metro, ' ') = '' OR lower(trim(metro, ' ')) = 'nan') THEN 'Unknown' ELSE metro END AS metro
FROM companies
