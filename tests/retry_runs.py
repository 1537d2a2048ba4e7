"""Run the text jobs with and without failing task attempts and report whether they agree.

Usage: ``python retry_runs.py <tables_dir> <scratch_dir>``. Prints one JSON line.

The session retries a failed task up to four times. The second run wraps the
input lines in an identity function that makes the first attempt of every
task fail after it has handed on one batch of rows, so a task that was
writing has already written part of its output when it is lost, the way an
executor can die mid-task on a cluster. The retried work must give output
identical to the first run, line for line and in the same order.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from linejoin.plans.inner_job import run_inner_join_job
from linejoin.plans.left_job import left_join_detail, left_join_lines, run_left_join_job
from linejoin.sources.lines import read_line_tables


def failing_first_attempts(marker_dir: str):
    """An identity on strings whose first attempt of each task fails at its second batch."""

    @pandas_udf("string")
    def identity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ctx = TaskContext.get()
        for i, batch in enumerate(batches):
            if i == 1 and ctx.attemptNumber() == 0:
                Path(marker_dir, f"{ctx.stageId()}-{ctx.partitionId()}").touch()
                raise RuntimeError("task attempt lost on purpose")
            yield batch

    return identity


def written_lines(path: str) -> list[str]:
    """All lines of a text output folder, part files in name order."""
    out: list[str] = []
    for part in sorted(Path(path).glob("part-*")):
        out.extend(part.read_text().splitlines())
    return out


def run_all(spark: SparkSession, lines: DataFrame, scratch: str, label: str) -> dict:
    left = run_left_join_job(spark, lines, f"{scratch}/{label}-left", f"{scratch}/{label}-left-q", on_malformed="drop")
    inner = run_inner_join_job(spark, lines, f"{scratch}/{label}-inner", f"{scratch}/{label}-inner-q", on_malformed="drop")
    positioned = left_join_lines(left_join_detail(lines)).orderBy("pos").collect()
    return {
        "left": written_lines(left.output_path),
        "left_quarantine": sorted(map(tuple, spark.read.parquet(left.quarantine_path).collect())),
        "inner": written_lines(inner.output_path),
        "positioned": [tuple(r) for r in positioned],
    }


def main() -> None:
    tables_dir, scratch = sys.argv[1], sys.argv[2]
    markers = os.path.join(scratch, "failed-attempts")
    os.makedirs(markers)
    spark = (
        SparkSession.builder.master("local[4,4]")
        .appName("linejoin-retries")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    lines = read_line_tables(spark, tables_dir)
    clean = run_all(spark, lines, scratch, "clean")
    flaky = lines.withColumn("line", failing_first_attempts(markers)(F.col("line")))
    retried = run_all(spark, flaky, scratch, "retried")
    spark.stop()
    report = {name: clean[name] == retried[name] for name in clean}
    report["rows"] = {name: len(clean[name]) for name in clean}
    report["failed_attempts"] = len(os.listdir(markers))
    print(json.dumps(report))


if __name__ == "__main__":
    main()
