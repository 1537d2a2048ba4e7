"""Sources of text lines.

A *lines* DataFrame has one row per line of a text file with at least the
columns ``file_path`` and ``line``; tables of landed lines also carry
``line_id`` and ``line_no``. Both jobs take such a DataFrame, so they run the
same on a folder of raw text and on a table of lines captured earlier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import file_name, file_stem, int32_or_null
from linejoin.schemas import LINE_SCHEMA
from linejoin.session import materialize

# The landed line tables that make up one input folder of the jobs.
JOB_LINE_TABLES = ("order_file_lines", "product_file_lines", "other_file_lines")


def scan_text_dir(
    spark: SparkSession, path: str, recursive: bool = False, line_numbers: bool = False
) -> DataFrame:
    """Read every text file under ``path`` as lines, each with its source file.

    Columns: ``line_id`` (null), ``file_path`` (the URI Spark reports for the
    file), ``line_no``, ``line``, ``file_name`` and ``file_stem``. Files whose
    names start with ``_`` or ``.`` are skipped, as by every Spark file source.

    ``line_no`` is null unless ``line_numbers`` is set. Files are read in
    splits, so numbering needs the lines of every earlier split of the same
    file. The text is read once, into a copy under the checkpoint folder that
    keeps each line's split and place; a second reading could split the files
    differently. From that copy come both the lines and their count per split
    (one row per split, measured and broadcast). A line's number is the count
    before its split plus its place within the split. Nothing is shuffled by
    file, so one huge file is still read by many tasks.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
    )
    if line_numbers:
        raw = _number_lines(raw)
    else:
        raw = raw.withColumn("line_no", F.lit(None).cast("int"))
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        "file_path",
        "line_no",
        "line",
        file_name("file_path").alias("file_name"),
        file_stem("file_path").alias("file_stem"),
    )


def _number_lines(raw: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    from linejoin.operators.joins import checked_broadcast

    seq = materialize(raw.withColumn("_seq", F.monotonically_increasing_id()), "lines")
    splits = seq.groupBy("file_path", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = seq.join(checked_broadcast(offsets), ["file_path", "_start"])
    line_no = F.col("_before") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return numbered.withColumn("line_no", line_no.cast("int"))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed line table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_line_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str] = JOB_LINE_TABLES
) -> DataFrame:
    """Several landed line tables stacked as one input folder (UNION ALL)."""
    frames = [read_line_table(spark, tables_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_provenance(lines: DataFrame) -> DataFrame:
    """Attach ``file_name`` and ``file_stem`` to every line, derived from ``file_path``."""
    return lines.select(
        "line_id",
        "file_path",
        file_name("file_path").alias("file_name"),
        file_stem("file_path").alias("file_stem"),
    )


def read_space_delimited(
    spark: SparkSession,
    path: str,
    columns: Iterable[tuple[str, str]],
    null_token: str | None = "NULL",
) -> DataFrame:
    """Read a folder of single-space-delimited text back into typed columns.

    Field i fills column i; ``columns`` are (name, ``'int'`` or ``'string'``)
    pairs. A field equal to ``null_token`` is null; int fields follow the
    int32 rule of the jobs. Missing fields are null and extra fields ignored.
    """
    fields = F.split(F.col("value"), " ", -1)
    out = []
    for i, (name, kind) in enumerate(columns):
        raw = F.get(fields, i)
        if null_token is not None:
            raw = F.when(raw != F.lit(null_token), raw)
        out.append((int32_or_null(raw) if kind == "int" else raw).alias(name))
    return spark.read.format("text").load(path).select(*out)


# The folder name Spark gives the shard of rows whose shard value is null.
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def read_key_sharded_text(spark: SparkSession, path: str, shard_column: str = "shard") -> DataFrame:
    """Read a key-sharded text export back as ``shard``, ``pos`` and ``line``.

    ``pos`` is the line's 1-based place within its shard: the lines of the
    shard's earlier part files, by the number in their names, plus its number
    within its own file. The per-file line counts form a table with one row per file,
    which is measured and broadcast, so the lines themselves are never
    shuffled.
    """
    from pyspark.sql import Window

    from linejoin.operators.joins import checked_broadcast

    lines = scan_text_dir(spark, path, recursive=True, line_numbers=True)
    folder = F.regexp_extract("file_path", rf"/{shard_column}=([^/]*)/[^/]*$", 1)
    shard = F.when(folder != F.lit(NULL_PARTITION_NAME), folder).try_cast("int")
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n")).select(
        "file_path", shard.alias(shard_column), "_n", file_name("file_path").alias("_name")
    ).withColumn("_part", F.regexp_extract("_name", r"^part-(\d+)", 1).try_cast("long"))
    earlier = Window.partitionBy(shard_column).orderBy("_part", "_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        "file_path", shard_column, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    placed = lines.join(checked_broadcast(offsets), "file_path")
    return placed.select(
        shard_column, (F.col("_before") + F.col("line_no")).cast("long").alias("pos"), "line"
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


# Files one micro-batch of a line stream takes at most, so a backlog is worked off in steps.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_line_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """A landed line table read as a stream: files that appear later are new input.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is addressed through a pattern matching just that file,
    since a file stream source watches folders or patterns, not files.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
