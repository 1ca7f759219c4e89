"""A small table kept as numbered, complete versions on shared storage, such as a fitted model.

Each commit writes a whole new version and then appends its number to a small
commit log; readers open the newest logged version. A commit that fails part way
leaves no log entry, so readers never see half a version, and redoing one with
the same version number rewrites the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.path}/_versions"

    def latest_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row[0]

    def read(self) -> DataFrame | None:
        v = self.latest_version()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or rewrite ``version``) and log it."""
        if version is None:
            last = self.latest_version()
            version = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(self._log)
        return version
