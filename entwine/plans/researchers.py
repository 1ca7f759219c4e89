"""Jobs over the researcher change feed: current profiles, entity profiles, validation and place matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions.missing import is_decimal_text, missing, trim_spaces
from entwine.operators.current import latest_per_key
from entwine.operators.joins import broadcast_if_small, pairs_by_key
from entwine.operators.profile import audit_before_after, with_raw_copies
from entwine.plans.cleaning import clean_faculty_frame
from entwine.sources.keyed import KeyedTable, Version
from entwine.sources.tables import read_table
from entwine.storage import job_dir

VERSION_ORDER = ["updated_at", "record_id"]


def current_columns(faculty: DataFrame) -> list[str]:
    return ["researcher_id"] + [c for c in faculty.columns if c != "researcher_id"]


def current_profiles(faculty: DataFrame) -> DataFrame:
    """One row per researcher: the greatest ``updated_at``, ties to the greatest ``record_id``."""
    return latest_per_key(faculty, "researcher_id", VERSION_ORDER, current_columns(faculty))


def current_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current-profile table at a path: one row per researcher."""
    return KeyedTable(spark, path, "researcher_id")


def upsert_current(table: KeyedTable, feed: DataFrame, version: int | None = None) -> Version:
    """Merge a slice of the feed into the current-profile table; replays change nothing."""
    return table.merge(feed, current_profiles, version)


def upsert_faculty_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new version of the current-profile table that holds exactly the researchers of the feed.

    Use ``upsert_current`` to merge a slice of the feed into what is there.
    """
    feed = read_table(spark, data_dir, "faculty")
    table = current_table(spark, f"{job_dir(spark, 'faculty_current', data_dir)}/current")
    table.replace(current_profiles(feed))
    return table.read()


def clean_current_frame(faculty: DataFrame) -> DataFrame:
    """Current profiles cleaned like the feed, with statistics taken over current rows only."""
    return clean_faculty_frame(current_profiles(faculty)).df


def clean_current_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per researcher, cleaned, written as the cleaned current-profile table."""
    cleaned = clean_current_frame(read_table(spark, data_dir, "faculty"))
    path = f"{job_dir(spark, 'clean_current_faculty', data_dir)}/cleaned"
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def missing_audit_current_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per current-profile column: raw current rows under the space rule, cleaned under the blank rule.

    The audit of the cleaning applied to one row per researcher, so repeated
    deliveries and superseded versions do not weigh on the counts.
    """
    current = current_profiles(read_table(spark, data_dir, "faculty"))
    paired = with_raw_copies(current)
    return audit_before_after(current, clean_faculty_frame(paired).df, before_rule="space", after_rule="blank")


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researcher rows reduced to id, name, a ' | '-joined profile text and a type tag."""
    faculty = read_table(spark, data_dir, "faculty").dropDuplicates(["record_id"])
    return faculty.select(
        "record_id",
        "researcher_id",
        F.col("name").alias("entity_name"),
        F.concat_ws(" | ", "position", "department", "expertise", "highest_qualification").alias("text_features"),
        F.lit("researcher").alias("type"),
    )


def _unreadable(c: Column) -> Column:
    return ~missing(c, T.StringType(), "blank") & ~is_decimal_text(c)


def unparseable_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose year text is present but not a number, written to a quarantine table."""
    faculty = read_table(spark, data_dir, "faculty")
    bad_start, bad_years = _unreadable(F.col("start_year")), _unreadable(F.col("years_experience"))
    rejected = (
        faculty.filter(bad_start | bad_years)
        .select(
            "record_id",
            "researcher_id",
            "start_year",
            "years_experience",
            F.when(bad_start & bad_years, "both").when(bad_start, "start_year").otherwise("years_experience").alias("bad_column"),
        )
        .dropDuplicates(["record_id"])
    )
    path = f"{job_dir(spark, 'year_quarantine', data_dir)}/rejected"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def place(c: Column) -> Column:
    """Normalised place: trimmed of spaces and lower-cased; NULL when blank."""
    return F.when(~missing(c, T.StringType(), "blank"), F.lower(trim_spaces(c)))


def _places(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = read_table(spark, data_dir, "faculty").select("researcher_id", "updated_at", "record_id", "location")
    researchers = current_profiles(feed).select("researcher_id", place(F.col("location")).alias("place"))
    companies = (
        read_table(spark, data_dir, "companies")
        .select("company_id", "metro")
        .dropDuplicates(["company_id"])
        .select("company_id", place(F.col("metro")).alias("place"))
    )
    return researchers, companies


def join_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current researcher paired with every company in the same place."""
    researchers, companies = _places(spark, data_dir)
    pairs = pairs_by_key(
        researchers.filter(F.col("place").isNotNull()), companies.filter(F.col("place").isNotNull()), "place"
    )
    return pairs.select("researcher_id", "company_id", "place")


def place_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company, the number of current researchers in its place.

    Researchers are counted per place first (partial aggregation), so the
    join meets one row per place rather than one per researcher.
    """
    researchers, companies = _places(spark, data_dir)
    per_place = researchers.filter(F.col("place").isNotNull()).groupBy("place").agg(
        F.count(F.lit(1)).alias("n_researchers")
    )
    joined = companies.join(broadcast_if_small(per_place), "place", "left")
    return joined.select(
        "company_id", "place", F.coalesce(F.col("n_researchers"), F.lit(0)).cast("bigint").alias("n_researchers")
    )


def place_match_counts_by_researcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current researcher, the number of companies in the same place.

    Companies are counted per place before the join, so a place that holds many
    of both sides costs one row there.
    """
    researchers, companies = _places(spark, data_dir)
    per_place = companies.filter(F.col("place").isNotNull()).groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    joined = researchers.join(broadcast_if_small(per_place), "place", "left")
    return joined.select("researcher_id", "place", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_companies"))
