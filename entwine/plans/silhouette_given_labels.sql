-- Mean silhouette of the change label over standardised complete survey answers (pairwise, squared Euclidean).
WITH pts AS MATERIALIZED (
  SELECT profile_id AS id, likely_to_change AS cluster,
    CASE WHEN coalesce(stddev_pop(age) OVER (), 0) = 0 THEN 0.0 ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS x0,
    CASE WHEN coalesce(stddev_pop(years_experience) OVER (), 0) = 0 THEN 0.0 ELSE (years_experience - avg(years_experience) OVER ()) / stddev_pop(years_experience) OVER () END AS x1,
    CASE WHEN coalesce(stddev_pop(job_satisfaction) OVER (), 0) = 0 THEN 0.0 ELSE (job_satisfaction - avg(job_satisfaction) OVER ()) / stddev_pop(job_satisfaction) OVER () END AS x2,
    CASE WHEN coalesce(stddev_pop(work_life_balance) OVER (), 0) = 0 THEN 0.0 ELSE (work_life_balance - avg(work_life_balance) OVER ()) / stddev_pop(work_life_balance) OVER () END AS x3,
    CASE WHEN coalesce(stddev_pop(job_opportunities) OVER (), 0) = 0 THEN 0.0 ELSE (job_opportunities - avg(job_opportunities) OVER ()) / stddev_pop(job_opportunities) OVER () END AS x4,
    CASE WHEN coalesce(stddev_pop(salary) OVER (), 0) = 0 THEN 0.0 ELSE (salary - avg(salary) OVER ()) / stddev_pop(salary) OVER () END AS x5,
    CASE WHEN coalesce(stddev_pop(job_security) OVER (), 0) = 0 THEN 0.0 ELSE (job_security - avg(job_security) OVER ()) / stddev_pop(job_security) OVER () END AS x6,
    CASE WHEN coalesce(stddev_pop(change_interest) OVER (), 0) = 0 THEN 0.0 ELSE (change_interest - avg(change_interest) OVER ()) / stddev_pop(change_interest) OVER () END AS x7,
    CASE WHEN coalesce(stddev_pop(skills_gap) OVER (), 0) = 0 THEN 0.0 ELSE (skills_gap - avg(skills_gap) OVER ()) / stddev_pop(skills_gap) OVER () END AS x8,
    CASE WHEN coalesce(stddev_pop(mentorship) OVER (), 0) = 0 THEN 0.0 ELSE (mentorship - avg(mentorship) OVER ()) / stddev_pop(mentorship) OVER () END AS x9,
    CASE WHEN coalesce(stddev_pop(certifications) OVER (), 0) = 0 THEN 0.0 ELSE (certifications - avg(certifications) OVER ()) / stddev_pop(certifications) OVER () END AS x10,
    CASE WHEN coalesce(stddev_pop(freelancing) OVER (), 0) = 0 THEN 0.0 ELSE (freelancing - avg(freelancing) OVER ()) / stddev_pop(freelancing) OVER () END AS x11,
    CASE WHEN coalesce(stddev_pop(mobility) OVER (), 0) = 0 THEN 0.0 ELSE (mobility - avg(mobility) OVER ()) / stddev_pop(mobility) OVER () END AS x12,
    CASE WHEN coalesce(stddev_pop(networks) OVER (), 0) = 0 THEN 0.0 ELSE (networks - avg(networks) OVER ()) / stddev_pop(networks) OVER () END AS x13,
    CASE WHEN coalesce(stddev_pop(change_events) OVER (), 0) = 0 THEN 0.0 ELSE (change_events - avg(change_events) OVER ()) / stddev_pop(change_events) OVER () END AS x14,
    CASE WHEN coalesce(stddev_pop(tech_adoption) OVER (), 0) = 0 THEN 0.0 ELSE (tech_adoption - avg(tech_adoption) OVER ()) / stddev_pop(tech_adoption) OVER () END AS x15
  FROM career_profiles WHERE age IS NOT NULL AND years_experience IS NOT NULL AND job_satisfaction IS NOT NULL AND work_life_balance IS NOT NULL AND job_opportunities IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND job_security IS NOT NULL AND change_interest IS NOT NULL AND skills_gap IS NOT NULL AND mentorship IS NOT NULL AND certifications IS NOT NULL AND freelancing IS NOT NULL AND mobility IS NOT NULL AND networks IS NOT NULL AND change_events IS NOT NULL AND tech_adoption IS NOT NULL
),
Sper AS MATERIALIZED (
  SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg((a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1) + (a.x2 - b.x2) * (a.x2 - b.x2) + (a.x3 - b.x3) * (a.x3 - b.x3) + (a.x4 - b.x4) * (a.x4 - b.x4) + (a.x5 - b.x5) * (a.x5 - b.x5) + (a.x6 - b.x6) * (a.x6 - b.x6) + (a.x7 - b.x7) * (a.x7 - b.x7) + (a.x8 - b.x8) * (a.x8 - b.x8) + (a.x9 - b.x9) * (a.x9 - b.x9) + (a.x10 - b.x10) * (a.x10 - b.x10) + (a.x11 - b.x11) * (a.x11 - b.x11) + (a.x12 - b.x12) * (a.x12 - b.x12) + (a.x13 - b.x13) * (a.x13 - b.x13) + (a.x14 - b.x14) * (a.x14 - b.x14) + (a.x15 - b.x15) * (a.x15 - b.x15)) AS m
  FROM pts a JOIN pts b ON a.id <> b.id
  GROUP BY a.id, a.cluster, b.cluster
),
Spt AS MATERIALIZED (
  SELECT id, max(m) FILTER (WHERE ca = cb) AS a, min(m) FILTER (WHERE ca <> cb) AS b
  FROM Sper GROUP BY id
),
Sscore AS (
  SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM pts) < 2 THEN NULL
    ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM Spt
)
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_rows, (SELECT silhouette FROM Sscore) AS silhouette
