-- Merge by row order, then reproducible k-means (k=3) on standardised complete numeric rows.
WITH lpos AS (SELECT row_number() OVER (ORDER BY profile_id) AS p, * FROM career_profiles),
rpos AS (SELECT row_number() OVER (ORDER BY rank) AS p, * FROM companies),
merged AS (
  SELECT coalesce(l.p, r.p)::BIGINT AS position, l.profile_id, l.field_of_study, l.current_occupation, l.age, l.gender, l.years_experience, l.education_level, l.industry_growth, l.job_satisfaction, l.work_life_balance, l.job_opportunities, l.salary, l.job_security, l.change_interest, l.skills_gap, l.family_influence, l.mentorship, l.certifications, l.freelancing, l.mobility, l.networks, l.change_events, l.tech_adoption, l.likely_to_change, r.company_id, r.rank, r.name, r.industry, r.metro, r.city, r.state, r.founded, r.workers, r.revenue_musd, r.growth_pct, r.yrs_on_list, r.description
  FROM lpos l FULL OUTER JOIN rpos r ON l.p = r.p
),
kept AS (SELECT * FROM merged WHERE profile_id IS NOT NULL AND age IS NOT NULL AND years_experience IS NOT NULL AND job_satisfaction IS NOT NULL AND work_life_balance IS NOT NULL AND job_opportunities IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND job_security IS NOT NULL AND change_interest IS NOT NULL AND skills_gap IS NOT NULL AND mentorship IS NOT NULL AND certifications IS NOT NULL AND freelancing IS NOT NULL AND mobility IS NOT NULL AND networks IS NOT NULL AND change_events IS NOT NULL AND tech_adoption IS NOT NULL AND likely_to_change IS NOT NULL AND company_id IS NOT NULL AND rank IS NOT NULL AND founded IS NOT NULL AND revenue_musd IS NOT NULL AND NOT isnan(revenue_musd) AND growth_pct IS NOT NULL AND NOT isnan(growth_pct) AND yrs_on_list IS NOT NULL),
scaled AS MATERIALIZED (
  SELECT position AS id,
    CASE WHEN coalesce(stddev_pop(profile_id) OVER (), 0) = 0 THEN 0.0 ELSE (profile_id - avg(profile_id) OVER ()) / stddev_pop(profile_id) OVER () END AS x0,
    CASE WHEN coalesce(stddev_pop(age) OVER (), 0) = 0 THEN 0.0 ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS x1,
    CASE WHEN coalesce(stddev_pop(years_experience) OVER (), 0) = 0 THEN 0.0 ELSE (years_experience - avg(years_experience) OVER ()) / stddev_pop(years_experience) OVER () END AS x2,
    CASE WHEN coalesce(stddev_pop(job_satisfaction) OVER (), 0) = 0 THEN 0.0 ELSE (job_satisfaction - avg(job_satisfaction) OVER ()) / stddev_pop(job_satisfaction) OVER () END AS x3,
    CASE WHEN coalesce(stddev_pop(work_life_balance) OVER (), 0) = 0 THEN 0.0 ELSE (work_life_balance - avg(work_life_balance) OVER ()) / stddev_pop(work_life_balance) OVER () END AS x4,
    CASE WHEN coalesce(stddev_pop(job_opportunities) OVER (), 0) = 0 THEN 0.0 ELSE (job_opportunities - avg(job_opportunities) OVER ()) / stddev_pop(job_opportunities) OVER () END AS x5,
    CASE WHEN coalesce(stddev_pop(salary) OVER (), 0) = 0 THEN 0.0 ELSE (salary - avg(salary) OVER ()) / stddev_pop(salary) OVER () END AS x6,
    CASE WHEN coalesce(stddev_pop(job_security) OVER (), 0) = 0 THEN 0.0 ELSE (job_security - avg(job_security) OVER ()) / stddev_pop(job_security) OVER () END AS x7,
    CASE WHEN coalesce(stddev_pop(change_interest) OVER (), 0) = 0 THEN 0.0 ELSE (change_interest - avg(change_interest) OVER ()) / stddev_pop(change_interest) OVER () END AS x8,
    CASE WHEN coalesce(stddev_pop(skills_gap) OVER (), 0) = 0 THEN 0.0 ELSE (skills_gap - avg(skills_gap) OVER ()) / stddev_pop(skills_gap) OVER () END AS x9,
    CASE WHEN coalesce(stddev_pop(mentorship) OVER (), 0) = 0 THEN 0.0 ELSE (mentorship - avg(mentorship) OVER ()) / stddev_pop(mentorship) OVER () END AS x10,
    CASE WHEN coalesce(stddev_pop(certifications) OVER (), 0) = 0 THEN 0.0 ELSE (certifications - avg(certifications) OVER ()) / stddev_pop(certifications) OVER () END AS x11,
    CASE WHEN coalesce(stddev_pop(freelancing) OVER (), 0) = 0 THEN 0.0 ELSE (freelancing - avg(freelancing) OVER ()) / stddev_pop(freelancing) OVER () END AS x12,
    CASE WHEN coalesce(stddev_pop(mobility) OVER (), 0) = 0 THEN 0.0 ELSE (mobility - avg(mobility) OVER ()) / stddev_pop(mobility) OVER () END AS x13,
    CASE WHEN coalesce(stddev_pop(networks) OVER (), 0) = 0 THEN 0.0 ELSE (networks - avg(networks) OVER ()) / stddev_pop(networks) OVER () END AS x14,
    CASE WHEN coalesce(stddev_pop(change_events) OVER (), 0) = 0 THEN 0.0 ELSE (change_events - avg(change_events) OVER ()) / stddev_pop(change_events) OVER () END AS x15,
    CASE WHEN coalesce(stddev_pop(tech_adoption) OVER (), 0) = 0 THEN 0.0 ELSE (tech_adoption - avg(tech_adoption) OVER ()) / stddev_pop(tech_adoption) OVER () END AS x16,
    CASE WHEN coalesce(stddev_pop(likely_to_change) OVER (), 0) = 0 THEN 0.0 ELSE (likely_to_change - avg(likely_to_change) OVER ()) / stddev_pop(likely_to_change) OVER () END AS x17,
    CASE WHEN coalesce(stddev_pop(company_id) OVER (), 0) = 0 THEN 0.0 ELSE (company_id - avg(company_id) OVER ()) / stddev_pop(company_id) OVER () END AS x18,
    CASE WHEN coalesce(stddev_pop(rank) OVER (), 0) = 0 THEN 0.0 ELSE (rank - avg(rank) OVER ()) / stddev_pop(rank) OVER () END AS x19,
    CASE WHEN coalesce(stddev_pop(founded) OVER (), 0) = 0 THEN 0.0 ELSE (founded - avg(founded) OVER ()) / stddev_pop(founded) OVER () END AS x20,
    CASE WHEN coalesce(stddev_pop(revenue_musd) OVER (), 0) = 0 THEN 0.0 ELSE (revenue_musd - avg(revenue_musd) OVER ()) / stddev_pop(revenue_musd) OVER () END AS x21,
    CASE WHEN coalesce(stddev_pop(growth_pct) OVER (), 0) = 0 THEN 0.0 ELSE (growth_pct - avg(growth_pct) OVER ()) / stddev_pop(growth_pct) OVER () END AS x22,
    CASE WHEN coalesce(stddev_pop(yrs_on_list) OVER (), 0) = 0 THEN 0.0 ELSE (yrs_on_list - avg(yrs_on_list) OVER ()) / stddev_pop(yrs_on_list) OVER () END AS x23
  FROM kept
),
Lc0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x0 AS c0, x1 AS c1, x2 AS c2, x3 AS c3, x4 AS c4, x5 AS c5, x6 AS c6, x7 AS c7, x8 AS c8, x9 AS c9, x10 AS c10, x11 AS c11, x12 AS c12, x13 AS c13, x14 AS c14, x15 AS c15, x16 AS c16, x17 AS c17, x18 AS c18, x19 AS c19, x20 AS c20, x21 AS c21, x22 AS c22, x23 AS c23
  FROM scaled ORDER BY id LIMIT 3
),
La1 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc0 c
  ) WHERE rn = 1
),
Lc1 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc0 c LEFT JOIN La1 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La2 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc1 c
  ) WHERE rn = 1
),
Lc2 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc1 c LEFT JOIN La2 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La3 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc2 c
  ) WHERE rn = 1
),
Lc3 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc2 c LEFT JOIN La3 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La4 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc3 c
  ) WHERE rn = 1
),
Lc4 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc3 c LEFT JOIN La4 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La5 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc4 c
  ) WHERE rn = 1
),
Lc5 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc4 c LEFT JOIN La5 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La6 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc5 c
  ) WHERE rn = 1
),
Lc6 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc5 c LEFT JOIN La6 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La7 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc6 c
  ) WHERE rn = 1
),
Lc7 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc6 c LEFT JOIN La7 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La8 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc7 c
  ) WHERE rn = 1
),
Lc8 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc7 c LEFT JOIN La8 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La9 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc8 c
  ) WHERE rn = 1
),
Lc9 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc8 c LEFT JOIN La9 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La10 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc9 c
  ) WHERE rn = 1
),
Lc10 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc9 c LEFT JOIN La10 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La11 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc10 c
  ) WHERE rn = 1
),
Lc11 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc10 c LEFT JOIN La11 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La12 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc11 c
  ) WHERE rn = 1
),
Lc12 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc11 c LEFT JOIN La12 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La13 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc12 c
  ) WHERE rn = 1
),
Lc13 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc12 c LEFT JOIN La13 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La14 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc13 c
  ) WHERE rn = 1
),
Lc14 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc13 c LEFT JOIN La14 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La15 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc14 c
  ) WHERE rn = 1
),
Lc15 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc14 c LEFT JOIN La15 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La16 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc15 c
  ) WHERE rn = 1
),
Lc16 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc15 c LEFT JOIN La16 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La17 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc16 c
  ) WHERE rn = 1
),
Lc17 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc16 c LEFT JOIN La17 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La18 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc17 c
  ) WHERE rn = 1
),
Lc18 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc17 c LEFT JOIN La18 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La19 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc18 c
  ) WHERE rn = 1
),
Lc19 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc18 c LEFT JOIN La19 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
La20 AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc19 c
  ) WHERE rn = 1
),
Lc20 AS MATERIALIZED (
  SELECT c.cluster, coalesce(avg(a.x0), c.c0) AS c0, coalesce(avg(a.x1), c.c1) AS c1, coalesce(avg(a.x2), c.c2) AS c2, coalesce(avg(a.x3), c.c3) AS c3, coalesce(avg(a.x4), c.c4) AS c4, coalesce(avg(a.x5), c.c5) AS c5, coalesce(avg(a.x6), c.c6) AS c6, coalesce(avg(a.x7), c.c7) AS c7, coalesce(avg(a.x8), c.c8) AS c8, coalesce(avg(a.x9), c.c9) AS c9, coalesce(avg(a.x10), c.c10) AS c10, coalesce(avg(a.x11), c.c11) AS c11, coalesce(avg(a.x12), c.c12) AS c12, coalesce(avg(a.x13), c.c13) AS c13, coalesce(avg(a.x14), c.c14) AS c14, coalesce(avg(a.x15), c.c15) AS c15, coalesce(avg(a.x16), c.c16) AS c16, coalesce(avg(a.x17), c.c17) AS c17, coalesce(avg(a.x18), c.c18) AS c18, coalesce(avg(a.x19), c.c19) AS c19, coalesce(avg(a.x20), c.c20) AS c20, coalesce(avg(a.x21), c.c21) AS c21, coalesce(avg(a.x22), c.c22) AS c22, coalesce(avg(a.x23), c.c23) AS c23
  FROM Lc19 c LEFT JOIN La20 a ON a.cluster = c.cluster
  GROUP BY c.cluster, c.c0, c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13, c.c14, c.c15, c.c16, c.c17, c.c18, c.c19, c.c20, c.c21, c.c22, c.c23
),
Lfin AS MATERIALIZED (
  SELECT id, x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, cluster, d2 FROM (
    SELECT p.id, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11, p.x12, p.x13, p.x14, p.x15, p.x16, p.x17, p.x18, p.x19, p.x20, p.x21, p.x22, p.x23, c.cluster, (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23) AS d2,
      row_number() OVER (PARTITION BY p.id ORDER BY (p.x0 - c.c0) * (p.x0 - c.c0) + (p.x1 - c.c1) * (p.x1 - c.c1) + (p.x2 - c.c2) * (p.x2 - c.c2) + (p.x3 - c.c3) * (p.x3 - c.c3) + (p.x4 - c.c4) * (p.x4 - c.c4) + (p.x5 - c.c5) * (p.x5 - c.c5) + (p.x6 - c.c6) * (p.x6 - c.c6) + (p.x7 - c.c7) * (p.x7 - c.c7) + (p.x8 - c.c8) * (p.x8 - c.c8) + (p.x9 - c.c9) * (p.x9 - c.c9) + (p.x10 - c.c10) * (p.x10 - c.c10) + (p.x11 - c.c11) * (p.x11 - c.c11) + (p.x12 - c.c12) * (p.x12 - c.c12) + (p.x13 - c.c13) * (p.x13 - c.c13) + (p.x14 - c.c14) * (p.x14 - c.c14) + (p.x15 - c.c15) * (p.x15 - c.c15) + (p.x16 - c.c16) * (p.x16 - c.c16) + (p.x17 - c.c17) * (p.x17 - c.c17) + (p.x18 - c.c18) * (p.x18 - c.c18) + (p.x19 - c.c19) * (p.x19 - c.c19) + (p.x20 - c.c20) * (p.x20 - c.c20) + (p.x21 - c.c21) * (p.x21 - c.c21) + (p.x22 - c.c22) * (p.x22 - c.c22) + (p.x23 - c.c23) * (p.x23 - c.c23), c.cluster) AS rn
    FROM scaled p CROSS JOIN Lc20 c
  ) WHERE rn = 1
)
SELECT m.position, m.profile_id, m.company_id, f.cluster IS NOT NULL AS clustered, f.cluster
FROM merged m LEFT JOIN Lfin f ON f.id = m.position
