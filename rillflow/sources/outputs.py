"""What jobs leave behind: output logs, result tables and rejected records.

A job writes into one output folder, by default a new one below
``spark.checkpoint.dir``.  Its parts are Parquet folders (``log``,
``rejects``, and tables under their own names), each written by one Spark job
whose commit keeps a retried task from writing a row twice.  A folder belongs
to one run: parts that are already there are taken as done, so a run that
failed can be repeated into the same folder and adds nothing twice.  Jobs
return what they read back, so a result and its stored copy cannot differ.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F

from rillflow.functions.hashing import key_hash_partition
from rillflow.session import work_dir

LOG_PARTITIONS = 4
# Lets Spark delete the shuffle files of a job when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# How many partitions shuffles start with; adaptive execution joins those that turn out small.
_SHUFFLES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTS_PER_SPLIT = 8


def write_part(df: DataFrame, folder: str, part: str) -> DataFrame:
    """Write one part of an output folder, unless it is there, and return it as read back."""
    spark, path = df.sparkSession, f"{folder}/{part}"
    if not _readable(spark.read.format("binaryFile"), f"{path}/_SUCCESS"):
        # A write that failed leaves an empty folder; files without the mark of success are an error.
        mode = "errorifexists" if _readable(spark.read, path) else "append"
        before, shuffles = spark.conf.get(_CLEAN_UP, "false"), spark.conf.get(_SHUFFLES, None)
        spark.conf.set(_CLEAN_UP, "true")
        spark.conf.set(_SHUFFLES, str(max(shuffle_parts(df), int(shuffles or spark.conf.get("spark.sql.shuffle.partitions")))))
        try:
            df.write.mode(mode).parquet(path)
        finally:
            spark.conf.set(_CLEAN_UP, before)
            if shuffles is None:
                spark.conf.unset(_SHUFFLES)
            else:
                spark.conf.set(_SHUFFLES, shuffles)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_parts(df: DataFrame) -> int:
    """Shuffle partitions in proportion to the stored input of ``df``, so that a task sorts no more when the input grows."""
    files = [unquote(f) for f in df.inputFiles()]
    # Read as text, files of any format are split by size alone, and nothing is opened.
    return PARTS_PER_SPLIT * df.sparkSession.read.text(files).rdd.getNumPartitions() if files else 1


def _readable(reader: DataFrameReader, path: str) -> bool:
    try:
        reader.load(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read, so that they are worked out once; returns them as read back.

    A job that decodes JSON keeps the narrow typed rows instead of decoding
    the log again for each of its results.
    """
    return write_part(df, work_dir(df.sparkSession, name), "rows")


def output_folder(df: DataFrame, name: str, output: str | None) -> str:
    """The caller's output folder, or a new one named after the job."""
    return output or work_dir(df.sparkSession, name)


def as_records(rows: DataFrame, topic: str, key: Column, value: Column | None = None, at: Column | None = None,
               keep: list[str] | None = None, ties: list[str] | None = None) -> DataFrame:
    """Rows as log records, partitioned by key hash.

    The value is ``value`` or the kept columns as JSON, the time ``at`` or the
    time of writing.  A further column ``row`` keeps the typed columns that
    ``keep`` names (all of them by default) for readers that want no decoding.

    Offsets have gaps.  With ``ties``, the columns that order records of equal
    time, they follow the order of events: an offset is made of the time and
    the place among the records of that millisecond, so it needs no count over
    the log and is the same in every run.  Without, they only differ.
    """
    k = key.cast("binary")
    row = F.struct(*(keep or ["*"]))
    records = rows.select(
        F.lit(topic).alias("topic"), F.coalesce(key_hash_partition(k, LOG_PARTITIONS), F.lit(0)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"), (F.current_timestamp() if at is None else at).alias("timestamp"),
        k.alias("key"), (F.to_json(row) if value is None else value).cast("binary").alias("value"), row.alias("row"),
        *(F.col(c).alias(f"__rf_{i}") for i, c in enumerate(ties or [])))
    if ties is None:
        return records
    order = [f"__rf_{i}" for i in range(len(ties))]
    moment = Window.partitionBy("partition", F.unix_millis("timestamp")).orderBy("timestamp", *order)
    offset = F.shiftleft(F.coalesce(F.unix_millis("timestamp"), F.lit(0)), 20) + F.row_number().over(moment)
    return records.withColumn("offset", offset).drop(*order)


def publish(rows: DataFrame, folder: str, topic: str, key: Column, value: Column | None = None, at: str | None = None,
            ties: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Write rows to the output log and return them, with their own columns, as read back.

    Records follow the time in column ``at`` and then ``ties``; ``extra``
    names columns that only order the records.
    """
    keep = [c for c in rows.columns if c not in (extra or [])]
    return write_part(as_records(rows, topic, key, value, at and F.col(at), keep, ties), folder, "log").select("row.*")
