-- Present-value count, maximum and mean of every numeric column of companies and career profiles.
SELECT 'companies' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NOT NULL)::BIGINT AS n_present, max(CAST(company_id AS DOUBLE)) FILTER (WHERE company_id IS NOT NULL) AS max_value, avg(CAST(company_id AS DOUBLE)) FILTER (WHERE company_id IS NOT NULL) AS mean_value FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'rank' AS column_name, count(*) FILTER (WHERE rank IS NOT NULL)::BIGINT AS n_present, max(CAST(rank AS DOUBLE)) FILTER (WHERE rank IS NOT NULL) AS max_value, avg(CAST(rank AS DOUBLE)) FILTER (WHERE rank IS NOT NULL) AS mean_value FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'founded' AS column_name, count(*) FILTER (WHERE founded IS NOT NULL)::BIGINT AS n_present, max(CAST(founded AS DOUBLE)) FILTER (WHERE founded IS NOT NULL) AS max_value, avg(CAST(founded AS DOUBLE)) FILTER (WHERE founded IS NOT NULL) AS mean_value FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'revenue_musd' AS column_name, count(*) FILTER (WHERE revenue_musd IS NOT NULL AND NOT isnan(revenue_musd))::BIGINT AS n_present, max(CAST(revenue_musd AS DOUBLE)) FILTER (WHERE revenue_musd IS NOT NULL AND NOT isnan(revenue_musd)) AS max_value, avg(CAST(revenue_musd AS DOUBLE)) FILTER (WHERE revenue_musd IS NOT NULL AND NOT isnan(revenue_musd)) AS mean_value FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'growth_pct' AS column_name, count(*) FILTER (WHERE growth_pct IS NOT NULL AND NOT isnan(growth_pct))::BIGINT AS n_present, max(CAST(growth_pct AS DOUBLE)) FILTER (WHERE growth_pct IS NOT NULL AND NOT isnan(growth_pct)) AS max_value, avg(CAST(growth_pct AS DOUBLE)) FILTER (WHERE growth_pct IS NOT NULL AND NOT isnan(growth_pct)) AS mean_value FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'yrs_on_list' AS column_name, count(*) FILTER (WHERE yrs_on_list IS NOT NULL)::BIGINT AS n_present, max(CAST(yrs_on_list AS DOUBLE)) FILTER (WHERE yrs_on_list IS NOT NULL) AS max_value, avg(CAST(yrs_on_list AS DOUBLE)) FILTER (WHERE yrs_on_list IS NOT NULL) AS mean_value FROM companies
UNION ALL
SELECT 'career_profiles' AS table_name, 'profile_id' AS column_name, count(*) FILTER (WHERE profile_id IS NOT NULL)::BIGINT AS n_present, max(CAST(profile_id AS DOUBLE)) FILTER (WHERE profile_id IS NOT NULL) AS max_value, avg(CAST(profile_id AS DOUBLE)) FILTER (WHERE profile_id IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NOT NULL)::BIGINT AS n_present, max(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL) AS max_value, avg(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'years_experience' AS column_name, count(*) FILTER (WHERE years_experience IS NOT NULL)::BIGINT AS n_present, max(CAST(years_experience AS DOUBLE)) FILTER (WHERE years_experience IS NOT NULL) AS max_value, avg(CAST(years_experience AS DOUBLE)) FILTER (WHERE years_experience IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_satisfaction' AS column_name, count(*) FILTER (WHERE job_satisfaction IS NOT NULL)::BIGINT AS n_present, max(CAST(job_satisfaction AS DOUBLE)) FILTER (WHERE job_satisfaction IS NOT NULL) AS max_value, avg(CAST(job_satisfaction AS DOUBLE)) FILTER (WHERE job_satisfaction IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'work_life_balance' AS column_name, count(*) FILTER (WHERE work_life_balance IS NOT NULL)::BIGINT AS n_present, max(CAST(work_life_balance AS DOUBLE)) FILTER (WHERE work_life_balance IS NOT NULL) AS max_value, avg(CAST(work_life_balance AS DOUBLE)) FILTER (WHERE work_life_balance IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_opportunities' AS column_name, count(*) FILTER (WHERE job_opportunities IS NOT NULL)::BIGINT AS n_present, max(CAST(job_opportunities AS DOUBLE)) FILTER (WHERE job_opportunities IS NOT NULL) AS max_value, avg(CAST(job_opportunities AS DOUBLE)) FILTER (WHERE job_opportunities IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'salary' AS column_name, count(*) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary))::BIGINT AS n_present, max(CAST(salary AS DOUBLE)) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary)) AS max_value, avg(CAST(salary AS DOUBLE)) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary)) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_security' AS column_name, count(*) FILTER (WHERE job_security IS NOT NULL)::BIGINT AS n_present, max(CAST(job_security AS DOUBLE)) FILTER (WHERE job_security IS NOT NULL) AS max_value, avg(CAST(job_security AS DOUBLE)) FILTER (WHERE job_security IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'change_interest' AS column_name, count(*) FILTER (WHERE change_interest IS NOT NULL)::BIGINT AS n_present, max(CAST(change_interest AS DOUBLE)) FILTER (WHERE change_interest IS NOT NULL) AS max_value, avg(CAST(change_interest AS DOUBLE)) FILTER (WHERE change_interest IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'skills_gap' AS column_name, count(*) FILTER (WHERE skills_gap IS NOT NULL)::BIGINT AS n_present, max(CAST(skills_gap AS DOUBLE)) FILTER (WHERE skills_gap IS NOT NULL) AS max_value, avg(CAST(skills_gap AS DOUBLE)) FILTER (WHERE skills_gap IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'mentorship' AS column_name, count(*) FILTER (WHERE mentorship IS NOT NULL)::BIGINT AS n_present, max(CAST(mentorship AS DOUBLE)) FILTER (WHERE mentorship IS NOT NULL) AS max_value, avg(CAST(mentorship AS DOUBLE)) FILTER (WHERE mentorship IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'certifications' AS column_name, count(*) FILTER (WHERE certifications IS NOT NULL)::BIGINT AS n_present, max(CAST(certifications AS DOUBLE)) FILTER (WHERE certifications IS NOT NULL) AS max_value, avg(CAST(certifications AS DOUBLE)) FILTER (WHERE certifications IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'freelancing' AS column_name, count(*) FILTER (WHERE freelancing IS NOT NULL)::BIGINT AS n_present, max(CAST(freelancing AS DOUBLE)) FILTER (WHERE freelancing IS NOT NULL) AS max_value, avg(CAST(freelancing AS DOUBLE)) FILTER (WHERE freelancing IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'mobility' AS column_name, count(*) FILTER (WHERE mobility IS NOT NULL)::BIGINT AS n_present, max(CAST(mobility AS DOUBLE)) FILTER (WHERE mobility IS NOT NULL) AS max_value, avg(CAST(mobility AS DOUBLE)) FILTER (WHERE mobility IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'networks' AS column_name, count(*) FILTER (WHERE networks IS NOT NULL)::BIGINT AS n_present, max(CAST(networks AS DOUBLE)) FILTER (WHERE networks IS NOT NULL) AS max_value, avg(CAST(networks AS DOUBLE)) FILTER (WHERE networks IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'change_events' AS column_name, count(*) FILTER (WHERE change_events IS NOT NULL)::BIGINT AS n_present, max(CAST(change_events AS DOUBLE)) FILTER (WHERE change_events IS NOT NULL) AS max_value, avg(CAST(change_events AS DOUBLE)) FILTER (WHERE change_events IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'tech_adoption' AS column_name, count(*) FILTER (WHERE tech_adoption IS NOT NULL)::BIGINT AS n_present, max(CAST(tech_adoption AS DOUBLE)) FILTER (WHERE tech_adoption IS NOT NULL) AS max_value, avg(CAST(tech_adoption AS DOUBLE)) FILTER (WHERE tech_adoption IS NOT NULL) AS mean_value FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'likely_to_change' AS column_name, count(*) FILTER (WHERE likely_to_change IS NOT NULL)::BIGINT AS n_present, max(CAST(likely_to_change AS DOUBLE)) FILTER (WHERE likely_to_change IS NOT NULL) AS max_value, avg(CAST(likely_to_change AS DOUBLE)) FILTER (WHERE likely_to_change IS NOT NULL) AS mean_value FROM career_profiles
