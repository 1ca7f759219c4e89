"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips schema discovery and lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACULTY = (
    "record_id BIGINT, researcher_id BIGINT, name STRING, position STRING, department STRING, "
    "location STRING, expertise STRING, experience STRING, qualification STRING, "
    "highest_qualification STRING, honours_awards STRING, research_area STRING, "
    "description STRING, start_year STRING, years_experience STRING, "
    "updated_at TIMESTAMP, received_at TIMESTAMP"
)

COMPANIES = (
    "company_id BIGINT, rank INT, name STRING, industry STRING, metro STRING, city STRING, "
    "state STRING, founded INT, workers STRING, revenue_musd DOUBLE, growth_pct DOUBLE, "
    "yrs_on_list INT, description STRING"
)

ENROLLEES = (
    "enrollee_id BIGINT, city STRING, city_development_index DOUBLE, gender STRING, "
    "relevant_experience STRING, enrolled_university STRING, education_level STRING, "
    "major_discipline STRING, experience STRING, company_size STRING, company_type STRING, "
    "last_new_job STRING, training_hours INT"
)

CAREER_PROFILES = (
    "profile_id BIGINT, field_of_study STRING, current_occupation STRING, age INT, gender STRING, "
    "years_experience INT, education_level STRING, industry_growth STRING, job_satisfaction INT, "
    "work_life_balance INT, job_opportunities INT, salary DOUBLE, job_security INT, "
    "change_interest INT, skills_gap INT, family_influence STRING, mentorship INT, "
    "certifications INT, freelancing INT, mobility INT, networks INT, change_events INT, "
    "tech_adoption INT, likely_to_change INT"
)

STOP_WORDS = "word STRING"

SCHEMAS = {
    "faculty": FACULTY,
    "companies": COMPANIES,
    "enrollees": ENROLLEES,
    "career_profiles": CAREER_PROFILES,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
