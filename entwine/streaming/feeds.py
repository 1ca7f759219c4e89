"""Structured Streaming jobs over the researcher feed and the job-seeker table.

Every job reads its table as a file stream with the declared schema and
records its progress in a checkpoint folder under the shared job folder, so
a stopped job resumes where it stopped: files already processed are not
read again, and state (running counts, seen record ids) is restored. Sinks
are exactly-once:

* the Parquet file sink commits each batch in its own log;
* ``foreachBatch`` sinks write versions numbered by the batch id, so a replayed
  batch rewrites its own version, or is left out, instead of adding to it.

Each function runs the stream over everything available
(``availableNow``), waits for it, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions.missing import missing
from entwine.operators import tfidf
from entwine.operators.lloyd import assign_dense
from entwine.operators.scaling import Scaler
from entwine.operators.impute import cast_int_text
from entwine.plans.cleaning import clean_faculty_frame
from entwine.plans.researchers import current_table, upsert_current
from entwine.plans.segments import POINTS, lloyd_run, scaled_points, enrollee_scaler
from entwine.plans.text import company_vocabulary
from entwine.sources.tables import SCHEMAS, table_path
from entwine.sources.versioned import VersionedTable
from entwine.storage import job_dir


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a Parquet file or a folder of parts) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes a folder or a pattern; this pattern matches the table's own name alone.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_missing_profile_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-column counts of rows and space-rule missing cells of the feed."""
    base = job_dir(spark, "stream_missing_profile_faculty", data_dir)
    feed = read_stream(spark, data_dir, "faculty")
    names = feed.columns
    counts = feed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(F.col(c), feed.schema[c].dataType, "space")).alias(f"_m{i}") for i, c in enumerate(names)],
    )
    table = VersionedTable(spark, f"{base}/counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, version=batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint")
    totals = table.read()
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("n_rows"),
                        F.col(f"_m{i}").cast("bigint").alias("n_missing"),
                    )
                    for i, c in enumerate(names)
                ]
            )
        )
    )


def stream_dedup_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed passed through with repeated deliveries removed (state keyed by record id, no lateness cut-off)."""
    base = job_dir(spark, "stream_dedup_faculty", data_dir)
    feed = read_stream(spark, data_dir, "faculty").dropDuplicates(["record_id"])
    out = f"{base}/records"
    _run(feed.writeStream.format("parquet").option("path", out).outputMode("append"), f"{base}/checkpoint")
    return spark.read.parquet(out)


def stream_upsert_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-profile table kept up to date as feed rows stream in.

    A batch rewrites only the hash buckets that hold its researchers.
    """
    base = job_dir(spark, "stream_upsert_faculty", data_dir)
    table = current_table(spark, f"{base}/profiles")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current(table, batch, batch_id)

    _run(read_stream(spark, data_dir, "faculty").writeStream.foreachBatch(merge), f"{base}/progress")
    return table.read()


def stream_clean_current_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cleaned current-profile table, kept beside the raw one with the same buckets.

    Only the buckets that a batch touched are cleaned again, unless the latest
    start year of all current rows has changed: rows filled with it are then
    corrected everywhere.
    """
    base = job_dir(spark, "stream_clean_current_faculty", data_dir)
    raw = current_table(spark, f"{base}/profiles")
    cleaned = current_table(spark, f"{base}/cleaned_profiles")

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = upsert_current(raw, batch, batch_id)
        latest = cast_int_text(raw.read().select("start_year"), ["start_year"]).agg(F.max("start_year")).first()[0]
        before = cleaned.latest()
        same = before is not None and before.note == str(latest) and len(before.buckets) == len(current.buckets)
        buckets = current.changed if same else None
        part = clean_faculty_frame(raw.read(buckets), start_year=latest).df
        cleaned.replace(part, batch_id, buckets, len(current.buckets), note=str(latest))

    _run(read_stream(spark, data_dir, "faculty").writeStream.foreachBatch(merge), f"{base}/progress")
    return cleaned.read()


def stream_tfidf_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researcher descriptions weighted against the company vocabulary as they stream in.

    The vocabulary is fitted before the first start and kept beside the
    stream's progress; later starts read it back.
    """
    base = job_dir(spark, "stream_tfidf_faculty", data_dir)
    fitted = VersionedTable(spark, f"{base}/vocabulary")
    if fitted.latest_version() is None:
        vocab = company_vocabulary(spark, data_dir)
        fitted.commit(vocab.table.withColumn("n_docs", F.lit(vocab.n_docs)))
    terms = fitted.read()
    first = terms.select("n_docs").first()
    vocab = tfidf.Vocabulary(terms.drop("n_docs"), first[0] if first else 0)
    stops = spark.read.schema(SCHEMAS["stop_words"]).parquet(table_path(data_dir, "stop_words"))
    out = f"{base}/weights"

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = tfidf.corpus(batch, "record_id", "description")
        w = tfidf.weights(tfidf.term_counts(docs, stops), vocab)
        w.select(F.col("doc_id").alias("record_id"), "term", "weight").write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"
        )

    feed = read_stream(spark, data_dir, "faculty").dropDuplicates(["record_id"])
    _run(feed.writeStream.foreachBatch(score), f"{base}/checkpoint")
    return spark.read.parquet(out).select("record_id", "term", "weight")


def stream_assign_enrollees(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Job seekers scaled and assigned to the reproducible cluster centres as their rows stream in.

    Scaling divisors and centres are fitted once on the whole table before the
    first start, kept beside the stream's progress, and travel with the query as
    literals.
    """
    base = job_dir(spark, "stream_assign_enrollees", data_dir)
    fitted = VersionedTable(spark, f"{base}/model")
    if fitted.latest_version() is None:
        scaler = enrollee_scaler(spark, data_dir)
        centers = lloyd_run(scaled_points(spark, data_dir, scaler), k).centers
        row = (scaler.features, scaler.centre, scaler.divisor, [[float(x) for x in c] for c in centers])
        kinds = "features array<string>, centre array<double>, divisor array<double>, centers array<array<double>>"
        fitted.commit(spark.createDataFrame([row], kinds))
    model = fitted.read().first()
    scaler = Scaler(model.features, model.centre, model.divisor)
    stream = read_stream(spark, data_dir, "enrollees")
    scaled = scaler.transform(stream, POINTS, keep=["enrollee_id"])
    assigned = assign_dense(scaled, POINTS, model.centers).select("enrollee_id", F.col("cluster").cast(T.IntegerType()))
    out = f"{base}/assignments"
    _run(assigned.writeStream.format("parquet").option("path", out).outputMode("append"), f"{base}/checkpoint")
    return spark.read.parquet(out)
