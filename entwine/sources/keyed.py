"""A table with one row per key, kept in hash buckets, of which a merge rewrites only those it touches.

``data/<version>-<id>/_bucket=<b>`` holds the rows of one bucket as one merge
left them. ``versions/version=<n>`` is one small row that names, for every
bucket, the folder with its present rows. It is written last, so readers never
see half a merge, and nothing that a reader may have open is overwritten.

The number of buckets doubles as the table grows, which rewrites it once; a
bucket therefore keeps its size, and a small batch stays cheap at any table size.
One writer at a time; readers may be many.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from entwine.functions.columns import col

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
BUCKET = "_bucket"
_STORED = "schema string, note string, buckets array<struct<folder:string,version:bigint,n_rows:bigint>>"


@dataclass(frozen=True)
class Version:
    """One committed state of the table; ``note`` is free text of the writer."""

    number: int
    schema: str
    note: str | None
    buckets: list[Row]

    @property
    def changed(self) -> list[int]:
        """The buckets that this version wrote."""
        return [b for b, stored in enumerate(self.buckets) if stored.version == self.number]

    @property
    def n_rows(self) -> int:
        return sum(b.n_rows for b in self.buckets)


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._own: set[str] = set()  # folders that this object wrote and has not removed

    def latest(self) -> Version | None:
        """The newest committed version, or None for a table that was never written."""
        try:
            versions = self.spark.read.schema(f"{_STORED}, version bigint").parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = versions.orderBy(F.col("version").desc()).first()
        return None if row is None else Version(row.version, row.schema, row.note, row.buckets)

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of the newest version, or of some of its buckets only."""
        version = self.latest()
        return None if version is None else self._rows(version, buckets)

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None
    ) -> Version:
        """Replace every touched bucket by ``combine(its rows and those of the batch)``.

        ``combine`` works key by key and gives one row per key. ``version`` numbers
        the batches of a stream: one that is already in the table is left out, so a
        replay changes nothing. The batch is read twice, the first time for its keys
        only.
        """
        last = self.latest()
        if last is not None and version is not None and version <= last.number:
            return last
        n = MIN_BUCKETS if last is None else len(last.buckets)
        touched = batch.groupBy(self._bucket(n).alias("b")).agg(F.approx_count_distinct(col(self.key)).alias("n")).collect()
        fitting = self._fitting((0 if last is None else last.n_rows) + sum(t.n for t in touched), n)
        buckets = sorted(t.b for t in touched) if last is not None and fitting == n else None
        if last is not None:
            batch = self._rows(last, buckets).unionByName(batch)
        return self._commit(combine(batch), last, version, fitting, buckets, None)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        buckets: list[int] | None = None,
        n_buckets: int | None = None,
        note: str | None = None,
    ) -> Version:
        """Make ``rows`` the whole table, or the whole content of the given buckets.

        With ``buckets``, the table keeps its number of buckets and ``rows`` must
        hold keys of these buckets only.
        """
        last = self.latest()
        if last is not None and version is not None and version <= last.number:
            return last
        if buckets is not None:
            n_buckets = len(last.buckets)
        elif n_buckets is None:
            n_buckets = self._fitting(rows.count(), MIN_BUCKETS)
        return self._commit(rows, last, version, n_buckets, buckets, note)

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.hash(col(self.key)), F.lit(n))

    def _fitting(self, n_rows: int, n: int) -> int:
        """``n`` while the rows fit, else enough buckets for twice the rows."""
        if n_rows > n * self.rows_per_bucket:
            while n * self.rows_per_bucket < 2 * n_rows:
                n *= 2
        return n

    def _rows(self, version: Version, buckets: list[int] | None) -> DataFrame:
        wanted = range(len(version.buckets)) if buckets is None else buckets
        schema = T.StructType.fromJson(json.loads(version.schema))
        paths = [f"{version.buckets[b].folder}/{BUCKET}={b}" for b in wanted if version.buckets[b].n_rows]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self, rows: DataFrame, last: Version | None, number: int | None, n: int, buckets: list[int] | None, note: str | None
    ) -> Version:
        if number is None:
            number = 0 if last is None else last.number + 1
        folder = f"{self.path}/data/{number}-{uuid4().hex}"
        # Rebalancing brings a bucket together, yet splits one that is too large for a task.
        dealt = rows.withColumn(BUCKET, self._bucket(n)).hint("rebalance", BUCKET)
        dealt.write.partitionBy(BUCKET).parquet(folder)
        stored = self.spark.read.schema(T.StructType([*rows.schema, T.StructField(BUCKET, T.IntegerType())])).parquet(folder)
        sizes = {r[BUCKET]: r["count"] for r in stored.groupBy(BUCKET).count().collect()}
        wanted = range(n) if buckets is None else buckets
        if not set(sizes) <= set(wanted):
            raise ValueError("rows outside the buckets to replace")
        state = [] if buckets is None else list(last.buckets)
        fresh = {b: Row(folder=folder, version=number, n_rows=sizes.get(b, 0)) for b in wanted}
        state = [fresh[b] if b in fresh else state[b] for b in range(n)]
        new = Version(number, rows.schema.json(), note, state)
        entry = f"{self.path}/versions/version={number}"
        self.spark.createDataFrame([(new.schema, note, state)], _STORED).coalesce(1).write.parquet(entry)
        self._own |= {entry, *(f"{folder}/{BUCKET}={b}" for b in sizes)}
        self._remove_old(last, new)
        return new

    def _remove_old(self, last: Version | None, new: Version) -> None:
        """Remove what this object wrote and neither of the last two versions uses; other folders stay."""
        used = set()
        for version in filter(None, (last, new)):
            used.add(f"{self.path}/versions/version={version.number}")
            used |= {f"{s.folder}/{BUCKET}={b}" for b, s in enumerate(version.buckets)}
        context = self.spark.sparkContext
        for folder in self._own - used:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._own.discard(folder)
