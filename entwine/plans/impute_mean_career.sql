-- Numeric survey answers as doubles, NULL and NaN replaced by the mean of present values.
SELECT profile_id,
  CASE WHEN age IS NOT NULL THEN CAST(age AS DOUBLE) ELSE (SELECT avg(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL) FROM career_profiles) END AS age,
  CASE WHEN years_experience IS NOT NULL THEN CAST(years_experience AS DOUBLE) ELSE (SELECT avg(CAST(years_experience AS DOUBLE)) FILTER (WHERE years_experience IS NOT NULL) FROM career_profiles) END AS years_experience,
  CASE WHEN job_satisfaction IS NOT NULL THEN CAST(job_satisfaction AS DOUBLE) ELSE (SELECT avg(CAST(job_satisfaction AS DOUBLE)) FILTER (WHERE job_satisfaction IS NOT NULL) FROM career_profiles) END AS job_satisfaction,
  CASE WHEN work_life_balance IS NOT NULL THEN CAST(work_life_balance AS DOUBLE) ELSE (SELECT avg(CAST(work_life_balance AS DOUBLE)) FILTER (WHERE work_life_balance IS NOT NULL) FROM career_profiles) END AS work_life_balance,
  CASE WHEN job_opportunities IS NOT NULL THEN CAST(job_opportunities AS DOUBLE) ELSE (SELECT avg(CAST(job_opportunities AS DOUBLE)) FILTER (WHERE job_opportunities IS NOT NULL) FROM career_profiles) END AS job_opportunities,
  CASE WHEN salary IS NOT NULL AND NOT isnan(salary) THEN CAST(salary AS DOUBLE) ELSE (SELECT avg(CAST(salary AS DOUBLE)) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary)) FROM career_profiles) END AS salary,
  CASE WHEN job_security IS NOT NULL THEN CAST(job_security AS DOUBLE) ELSE (SELECT avg(CAST(job_security AS DOUBLE)) FILTER (WHERE job_security IS NOT NULL) FROM career_profiles) END AS job_security,
  CASE WHEN change_interest IS NOT NULL THEN CAST(change_interest AS DOUBLE) ELSE (SELECT avg(CAST(change_interest AS DOUBLE)) FILTER (WHERE change_interest IS NOT NULL) FROM career_profiles) END AS change_interest,
  CASE WHEN skills_gap IS NOT NULL THEN CAST(skills_gap AS DOUBLE) ELSE (SELECT avg(CAST(skills_gap AS DOUBLE)) FILTER (WHERE skills_gap IS NOT NULL) FROM career_profiles) END AS skills_gap,
  CASE WHEN mentorship IS NOT NULL THEN CAST(mentorship AS DOUBLE) ELSE (SELECT avg(CAST(mentorship AS DOUBLE)) FILTER (WHERE mentorship IS NOT NULL) FROM career_profiles) END AS mentorship,
  CASE WHEN certifications IS NOT NULL THEN CAST(certifications AS DOUBLE) ELSE (SELECT avg(CAST(certifications AS DOUBLE)) FILTER (WHERE certifications IS NOT NULL) FROM career_profiles) END AS certifications,
  CASE WHEN freelancing IS NOT NULL THEN CAST(freelancing AS DOUBLE) ELSE (SELECT avg(CAST(freelancing AS DOUBLE)) FILTER (WHERE freelancing IS NOT NULL) FROM career_profiles) END AS freelancing,
  CASE WHEN mobility IS NOT NULL THEN CAST(mobility AS DOUBLE) ELSE (SELECT avg(CAST(mobility AS DOUBLE)) FILTER (WHERE mobility IS NOT NULL) FROM career_profiles) END AS mobility,
  CASE WHEN networks IS NOT NULL THEN CAST(networks AS DOUBLE) ELSE (SELECT avg(CAST(networks AS DOUBLE)) FILTER (WHERE networks IS NOT NULL) FROM career_profiles) END AS networks,
  CASE WHEN change_events IS NOT NULL THEN CAST(change_events AS DOUBLE) ELSE (SELECT avg(CAST(change_events AS DOUBLE)) FILTER (WHERE change_events IS NOT NULL) FROM career_profiles) END AS change_events,
  CASE WHEN tech_adoption IS NOT NULL THEN CAST(tech_adoption AS DOUBLE) ELSE (SELECT avg(CAST(tech_adoption AS DOUBLE)) FILTER (WHERE tech_adoption IS NOT NULL) FROM career_profiles) END AS tech_adoption
FROM career_profiles
