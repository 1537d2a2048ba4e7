"""Session-level helpers: where checkpoints and job scratch output go.

Intermediate results that must survive executor loss are written under the
shared folder named by ``spark.checkpoint.dir``. The library only reads that
setting; whoever builds the session decides where it points.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh scratch folder of its own, since all of
    its tasks share one machine; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="linejoin-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linejoin-{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as parquet to a new folder under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the copy is columnar and
    compressed, which matters when the data is as large as the input.
    """
    return materialize_at(df, label)[0]


def materialize_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """:func:`materialize`, also returning the new folder so its maker can remove it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created under the checkpoint folder in this run.

    Only paths made by :func:`fresh_dir` are accepted, so nothing a caller
    named, or data that came in, can be removed.
    """
    base = checkpoint_dir(spark).rstrip("/")
    if not path.startswith(f"{base}/linejoin-"):
        raise ValueError(f"not a scratch folder of this session: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_SHUFFLE = re.compile(r"(?<!Broadcast)Exchange ")


def has_shuffle(df: DataFrame) -> bool:
    """Whether computing ``df`` reads shuffled data (a broadcast does not count)."""
    return bool(_SHUFFLE.search(df._jdf.queryExecution().executedPlan().toString()))


def positionally_stable(df: DataFrame, label: str) -> DataFrame:
    """``df`` in a form whose row order within each partition is the same on every run.

    Row positions (as from ``monotonically_increasing_id``) are only
    reproducible when a re-run task reads its rows in the same order, which
    holds for file scans and broadcast joins but not after a shuffle, whose
    blocks arrive in any order. A lost executor would then re-create rows
    with other positions. Such input is written once under the checkpoint
    folder, and positions are taken over that copy.
    """
    return materialize(df, label) if has_shuffle(df) else df
