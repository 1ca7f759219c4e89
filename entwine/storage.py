"""Where jobs keep the tables, CSV exports and streaming progress they write.

Everything goes under the shared folder the cluster names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
every executor sees the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be named (``spark.checkpoint.dir`` or
    ``setCheckpointDir``); only a single-machine ``local`` session without
    one gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or call "
                "spark.sparkContext.setCheckpointDir(...) before running jobs that write"
            )
        path = tempfile.mkdtemp(prefix="entwine-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has its shared folder (see ``shared_dir``)."""
    shared_dir(spark)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, cutting its lineage, while computing it only once.

    An eager checkpoint runs one job to count and another to write; keeping
    the rows persisted in between stops the second job from recomputing them.
    """
    ensure_checkpoints(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = cached.checkpoint(eager=True)
    cached.unpersist()
    return fixed


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder below the shared one, and read back.

    It cuts the lineage like ``materialise`` does, but keeps a single copy, and later
    steps read only the columns they use. The folder stays, as results may be read
    at any time; clear it as you clear checkpoints.
    """
    path = f"{shared_dir(df.sparkSession)}/entwine/stored/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs gets the same folder, so a rerun replaces
    its earlier output and a restarted stream resumes from its recorded progress.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/entwine/{job}-{digest}"
