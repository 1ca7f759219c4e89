-- Career profiles (by profile_id) and companies (by rank) side by side by row order.
WITH lpos AS (SELECT row_number() OVER (ORDER BY profile_id) AS p, * FROM career_profiles),
rpos AS (SELECT row_number() OVER (ORDER BY rank) AS p, * FROM companies),
merged AS (
  SELECT coalesce(l.p, r.p)::BIGINT AS position, l.profile_id, l.field_of_study, l.current_occupation, l.age, l.gender, l.years_experience, l.education_level, l.industry_growth, l.job_satisfaction, l.work_life_balance, l.job_opportunities, l.salary, l.job_security, l.change_interest, l.skills_gap, l.family_influence, l.mentorship, l.certifications, l.freelancing, l.mobility, l.networks, l.change_events, l.tech_adoption, l.likely_to_change, r.company_id, r.rank, r.name, r.industry, r.metro, r.city, r.state, r.founded, r.workers, r.revenue_musd, r.growth_pct, r.yrs_on_list, r.description
  FROM lpos l FULL OUTER JOIN rpos r ON l.p = r.p
)
SELECT * FROM merged
