-- Missing cells of every column of every input table under each of the five rules.
SELECT 'faculty' AS table_name, 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'researcher_id' AS column_name, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE researcher_id IS NULL)::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (name IS NULL OR name = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (name IS NULL OR trim(name, ' ') = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (name IS NULL OR name = ' ' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (name IS NULL OR name = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE position IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (position IS NULL OR position = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (position IS NULL OR trim(position, ' ') = '' OR lower(trim(position, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (position IS NULL OR position = ' ' OR lower(trim(position, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (position IS NULL OR position = '' OR lower(trim(position, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'department' AS column_name, count(*) FILTER (WHERE department IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (department IS NULL OR department = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (department IS NULL OR trim(department, ' ') = '' OR lower(trim(department, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (department IS NULL OR department = ' ' OR lower(trim(department, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (department IS NULL OR department = '' OR lower(trim(department, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (location IS NULL OR location = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (location IS NULL OR trim(location, ' ') = '' OR lower(trim(location, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (location IS NULL OR location = ' ' OR lower(trim(location, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (location IS NULL OR location = '' OR lower(trim(location, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'expertise' AS column_name, count(*) FILTER (WHERE expertise IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (expertise IS NULL OR expertise = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (expertise IS NULL OR trim(expertise, ' ') = '' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (expertise IS NULL OR expertise = ' ' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (expertise IS NULL OR expertise = '' OR lower(trim(expertise, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'experience' AS column_name, count(*) FILTER (WHERE experience IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (experience IS NULL OR experience = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (experience IS NULL OR trim(experience, ' ') = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (experience IS NULL OR experience = ' ' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (experience IS NULL OR experience = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'qualification' AS column_name, count(*) FILTER (WHERE qualification IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (qualification IS NULL OR qualification = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (qualification IS NULL OR trim(qualification, ' ') = '' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (qualification IS NULL OR qualification = ' ' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (qualification IS NULL OR qualification = '' OR lower(trim(qualification, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'highest_qualification' AS column_name, count(*) FILTER (WHERE highest_qualification IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (highest_qualification IS NULL OR highest_qualification = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (highest_qualification IS NULL OR trim(highest_qualification, ' ') = '' OR lower(trim(highest_qualification, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (highest_qualification IS NULL OR highest_qualification = ' ' OR lower(trim(highest_qualification, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (highest_qualification IS NULL OR highest_qualification = '' OR lower(trim(highest_qualification, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'honours_awards' AS column_name, count(*) FILTER (WHERE honours_awards IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (honours_awards IS NULL OR honours_awards = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (honours_awards IS NULL OR trim(honours_awards, ' ') = '' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (honours_awards IS NULL OR honours_awards = ' ' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (honours_awards IS NULL OR honours_awards = '' OR lower(trim(honours_awards, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'research_area' AS column_name, count(*) FILTER (WHERE research_area IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (research_area IS NULL OR research_area = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (research_area IS NULL OR trim(research_area, ' ') = '' OR lower(trim(research_area, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (research_area IS NULL OR research_area = ' ' OR lower(trim(research_area, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (research_area IS NULL OR research_area = '' OR lower(trim(research_area, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (description IS NULL OR description = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (description IS NULL OR trim(description, ' ') = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (description IS NULL OR description = ' ' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (description IS NULL OR description = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'start_year' AS column_name, count(*) FILTER (WHERE start_year IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (start_year IS NULL OR start_year = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (start_year IS NULL OR trim(start_year, ' ') = '' OR lower(trim(start_year, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (start_year IS NULL OR start_year = ' ' OR lower(trim(start_year, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (start_year IS NULL OR start_year = '' OR lower(trim(start_year, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'years_experience' AS column_name, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (years_experience IS NULL OR years_experience = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (years_experience IS NULL OR trim(years_experience, ' ') = '' OR lower(trim(years_experience, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (years_experience IS NULL OR years_experience = ' ' OR lower(trim(years_experience, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (years_experience IS NULL OR years_experience = '' OR lower(trim(years_experience, ' ')) = 'nan'))::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS n_string FROM faculty
UNION ALL
SELECT 'companies' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE company_id IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE company_id IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE company_id IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE company_id IS NULL)::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'rank' AS column_name, count(*) FILTER (WHERE rank IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE rank IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE rank IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE rank IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE rank IS NULL)::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (name IS NULL OR name = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (name IS NULL OR trim(name, ' ') = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (name IS NULL OR name = ' ' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (name IS NULL OR name = '' OR lower(trim(name, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'industry' AS column_name, count(*) FILTER (WHERE industry IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (industry IS NULL OR industry = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (industry IS NULL OR trim(industry, ' ') = '' OR lower(trim(industry, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (industry IS NULL OR industry = ' ' OR lower(trim(industry, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (industry IS NULL OR industry = '' OR lower(trim(industry, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'metro' AS column_name, count(*) FILTER (WHERE metro IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (metro IS NULL OR metro = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (metro IS NULL OR trim(metro, ' ') = '' OR lower(trim(metro, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (metro IS NULL OR metro = ' ' OR lower(trim(metro, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (metro IS NULL OR metro = '' OR lower(trim(metro, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (city IS NULL OR city = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (city IS NULL OR trim(city, ' ') = '' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (city IS NULL OR city = ' ' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (city IS NULL OR city = '' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (state IS NULL OR state = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (state IS NULL OR trim(state, ' ') = '' OR lower(trim(state, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (state IS NULL OR state = ' ' OR lower(trim(state, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (state IS NULL OR state = '' OR lower(trim(state, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'founded' AS column_name, count(*) FILTER (WHERE founded IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE founded IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE founded IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE founded IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE founded IS NULL)::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'workers' AS column_name, count(*) FILTER (WHERE workers IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (workers IS NULL OR workers = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (workers IS NULL OR trim(workers, ' ') = '' OR lower(trim(workers, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (workers IS NULL OR workers = ' ' OR lower(trim(workers, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (workers IS NULL OR workers = '' OR lower(trim(workers, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'revenue_musd' AS column_name, count(*) FILTER (WHERE revenue_musd IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE revenue_musd IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE (revenue_musd IS NULL OR isnan(revenue_musd)))::BIGINT AS n_blank, count(*) FILTER (WHERE (revenue_musd IS NULL OR isnan(revenue_musd)))::BIGINT AS n_numeric, count(*) FILTER (WHERE (revenue_musd IS NULL OR isnan(revenue_musd)))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'growth_pct' AS column_name, count(*) FILTER (WHERE growth_pct IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE growth_pct IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE (growth_pct IS NULL OR isnan(growth_pct)))::BIGINT AS n_blank, count(*) FILTER (WHERE (growth_pct IS NULL OR isnan(growth_pct)))::BIGINT AS n_numeric, count(*) FILTER (WHERE (growth_pct IS NULL OR isnan(growth_pct)))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'yrs_on_list' AS column_name, count(*) FILTER (WHERE yrs_on_list IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE yrs_on_list IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE yrs_on_list IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE yrs_on_list IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE yrs_on_list IS NULL)::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (description IS NULL OR description = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (description IS NULL OR trim(description, ' ') = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (description IS NULL OR description = ' ' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (description IS NULL OR description = '' OR lower(trim(description, ' ')) = 'nan'))::BIGINT AS n_string FROM companies
UNION ALL
SELECT 'enrollees' AS table_name, 'enrollee_id' AS column_name, count(*) FILTER (WHERE enrollee_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE enrollee_id IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE enrollee_id IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE enrollee_id IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE enrollee_id IS NULL)::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (city IS NULL OR city = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (city IS NULL OR trim(city, ' ') = '' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (city IS NULL OR city = ' ' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (city IS NULL OR city = '' OR lower(trim(city, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'city_development_index' AS column_name, count(*) FILTER (WHERE city_development_index IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE city_development_index IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE (city_development_index IS NULL OR isnan(city_development_index)))::BIGINT AS n_blank, count(*) FILTER (WHERE (city_development_index IS NULL OR isnan(city_development_index)))::BIGINT AS n_numeric, count(*) FILTER (WHERE (city_development_index IS NULL OR isnan(city_development_index)))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (gender IS NULL OR gender = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (gender IS NULL OR trim(gender, ' ') = '' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (gender IS NULL OR gender = ' ' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (gender IS NULL OR gender = '' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'relevant_experience' AS column_name, count(*) FILTER (WHERE relevant_experience IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (relevant_experience IS NULL OR relevant_experience = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (relevant_experience IS NULL OR trim(relevant_experience, ' ') = '' OR lower(trim(relevant_experience, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (relevant_experience IS NULL OR relevant_experience = ' ' OR lower(trim(relevant_experience, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (relevant_experience IS NULL OR relevant_experience = '' OR lower(trim(relevant_experience, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'enrolled_university' AS column_name, count(*) FILTER (WHERE enrolled_university IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (enrolled_university IS NULL OR enrolled_university = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (enrolled_university IS NULL OR trim(enrolled_university, ' ') = '' OR lower(trim(enrolled_university, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (enrolled_university IS NULL OR enrolled_university = ' ' OR lower(trim(enrolled_university, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (enrolled_university IS NULL OR enrolled_university = '' OR lower(trim(enrolled_university, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'education_level' AS column_name, count(*) FILTER (WHERE education_level IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (education_level IS NULL OR education_level = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (education_level IS NULL OR trim(education_level, ' ') = '' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (education_level IS NULL OR education_level = ' ' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (education_level IS NULL OR education_level = '' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'major_discipline' AS column_name, count(*) FILTER (WHERE major_discipline IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (major_discipline IS NULL OR major_discipline = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (major_discipline IS NULL OR trim(major_discipline, ' ') = '' OR lower(trim(major_discipline, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (major_discipline IS NULL OR major_discipline = ' ' OR lower(trim(major_discipline, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (major_discipline IS NULL OR major_discipline = '' OR lower(trim(major_discipline, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'experience' AS column_name, count(*) FILTER (WHERE experience IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (experience IS NULL OR experience = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (experience IS NULL OR trim(experience, ' ') = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (experience IS NULL OR experience = ' ' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (experience IS NULL OR experience = '' OR lower(trim(experience, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'company_size' AS column_name, count(*) FILTER (WHERE company_size IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (company_size IS NULL OR company_size = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (company_size IS NULL OR trim(company_size, ' ') = '' OR lower(trim(company_size, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (company_size IS NULL OR company_size = ' ' OR lower(trim(company_size, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (company_size IS NULL OR company_size = '' OR lower(trim(company_size, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'company_type' AS column_name, count(*) FILTER (WHERE company_type IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (company_type IS NULL OR company_type = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (company_type IS NULL OR trim(company_type, ' ') = '' OR lower(trim(company_type, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (company_type IS NULL OR company_type = ' ' OR lower(trim(company_type, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (company_type IS NULL OR company_type = '' OR lower(trim(company_type, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'last_new_job' AS column_name, count(*) FILTER (WHERE last_new_job IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (last_new_job IS NULL OR last_new_job = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (last_new_job IS NULL OR trim(last_new_job, ' ') = '' OR lower(trim(last_new_job, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (last_new_job IS NULL OR last_new_job = ' ' OR lower(trim(last_new_job, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (last_new_job IS NULL OR last_new_job = '' OR lower(trim(last_new_job, ' ')) = 'nan'))::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'enrollees' AS table_name, 'training_hours' AS column_name, count(*) FILTER (WHERE training_hours IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE training_hours IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE training_hours IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE training_hours IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE training_hours IS NULL)::BIGINT AS n_string FROM enrollees
UNION ALL
SELECT 'career_profiles' AS table_name, 'profile_id' AS column_name, count(*) FILTER (WHERE profile_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE profile_id IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE profile_id IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE profile_id IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE profile_id IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'field_of_study' AS column_name, count(*) FILTER (WHERE field_of_study IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (field_of_study IS NULL OR field_of_study = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (field_of_study IS NULL OR trim(field_of_study, ' ') = '' OR lower(trim(field_of_study, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (field_of_study IS NULL OR field_of_study = ' ' OR lower(trim(field_of_study, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (field_of_study IS NULL OR field_of_study = '' OR lower(trim(field_of_study, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'current_occupation' AS column_name, count(*) FILTER (WHERE current_occupation IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (current_occupation IS NULL OR current_occupation = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (current_occupation IS NULL OR trim(current_occupation, ' ') = '' OR lower(trim(current_occupation, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (current_occupation IS NULL OR current_occupation = ' ' OR lower(trim(current_occupation, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (current_occupation IS NULL OR current_occupation = '' OR lower(trim(current_occupation, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (gender IS NULL OR gender = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (gender IS NULL OR trim(gender, ' ') = '' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (gender IS NULL OR gender = ' ' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (gender IS NULL OR gender = '' OR lower(trim(gender, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'years_experience' AS column_name, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE years_experience IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'education_level' AS column_name, count(*) FILTER (WHERE education_level IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (education_level IS NULL OR education_level = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (education_level IS NULL OR trim(education_level, ' ') = '' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (education_level IS NULL OR education_level = ' ' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (education_level IS NULL OR education_level = '' OR lower(trim(education_level, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'industry_growth' AS column_name, count(*) FILTER (WHERE industry_growth IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (industry_growth IS NULL OR industry_growth = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (industry_growth IS NULL OR trim(industry_growth, ' ') = '' OR lower(trim(industry_growth, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (industry_growth IS NULL OR industry_growth = ' ' OR lower(trim(industry_growth, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (industry_growth IS NULL OR industry_growth = '' OR lower(trim(industry_growth, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_satisfaction' AS column_name, count(*) FILTER (WHERE job_satisfaction IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE job_satisfaction IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE job_satisfaction IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE job_satisfaction IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE job_satisfaction IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'work_life_balance' AS column_name, count(*) FILTER (WHERE work_life_balance IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE work_life_balance IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE work_life_balance IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE work_life_balance IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE work_life_balance IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_opportunities' AS column_name, count(*) FILTER (WHERE job_opportunities IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE job_opportunities IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE job_opportunities IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE job_opportunities IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE job_opportunities IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'salary' AS column_name, count(*) FILTER (WHERE salary IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE salary IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE (salary IS NULL OR isnan(salary)))::BIGINT AS n_blank, count(*) FILTER (WHERE (salary IS NULL OR isnan(salary)))::BIGINT AS n_numeric, count(*) FILTER (WHERE (salary IS NULL OR isnan(salary)))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'job_security' AS column_name, count(*) FILTER (WHERE job_security IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE job_security IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE job_security IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE job_security IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE job_security IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'change_interest' AS column_name, count(*) FILTER (WHERE change_interest IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE change_interest IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE change_interest IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE change_interest IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE change_interest IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'skills_gap' AS column_name, count(*) FILTER (WHERE skills_gap IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE skills_gap IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE skills_gap IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE skills_gap IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE skills_gap IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'family_influence' AS column_name, count(*) FILTER (WHERE family_influence IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE (family_influence IS NULL OR family_influence = ' '))::BIGINT AS n_space, count(*) FILTER (WHERE (family_influence IS NULL OR trim(family_influence, ' ') = '' OR lower(trim(family_influence, ' ')) = 'nan'))::BIGINT AS n_blank, count(*) FILTER (WHERE (family_influence IS NULL OR family_influence = ' ' OR lower(trim(family_influence, ' ')) = 'nan'))::BIGINT AS n_numeric, count(*) FILTER (WHERE (family_influence IS NULL OR family_influence = '' OR lower(trim(family_influence, ' ')) = 'nan'))::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'mentorship' AS column_name, count(*) FILTER (WHERE mentorship IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE mentorship IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE mentorship IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE mentorship IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE mentorship IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'certifications' AS column_name, count(*) FILTER (WHERE certifications IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE certifications IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE certifications IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE certifications IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE certifications IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'freelancing' AS column_name, count(*) FILTER (WHERE freelancing IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE freelancing IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE freelancing IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE freelancing IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE freelancing IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'mobility' AS column_name, count(*) FILTER (WHERE mobility IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE mobility IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE mobility IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE mobility IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE mobility IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'networks' AS column_name, count(*) FILTER (WHERE networks IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE networks IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE networks IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE networks IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE networks IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'change_events' AS column_name, count(*) FILTER (WHERE change_events IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE change_events IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE change_events IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE change_events IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE change_events IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'tech_adoption' AS column_name, count(*) FILTER (WHERE tech_adoption IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE tech_adoption IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE tech_adoption IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE tech_adoption IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE tech_adoption IS NULL)::BIGINT AS n_string FROM career_profiles
UNION ALL
SELECT 'career_profiles' AS table_name, 'likely_to_change' AS column_name, count(*) FILTER (WHERE likely_to_change IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE likely_to_change IS NULL)::BIGINT AS n_space, count(*) FILTER (WHERE likely_to_change IS NULL)::BIGINT AS n_blank, count(*) FILTER (WHERE likely_to_change IS NULL)::BIGINT AS n_numeric, count(*) FILTER (WHERE likely_to_change IS NULL)::BIGINT AS n_string FROM career_profiles
