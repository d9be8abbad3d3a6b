"""Clean copies of logs for a replay.

A replay feeds stored logs to consumers again, so a record that the store
holds twice, or that its producer sent twice, would be counted twice.  The
clean copy holds every record once and numbers the records of each partition
anew, without gaps.  Everything else stays as it was: late records, empty
ones and those that cannot be decoded are for the consumers to judge.

The copies are tables in the layout of the input, so every job of this library
runs on the output folder as it runs on the original one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.scan import offset_block, running
from rillflow.plans.consumers import LOGS
from rillflow.sources.logs import next_offsets, read_table
from rillflow.sources.outputs import kept, output_folder, write_part

PARTITION = ["topic", "partition"]
PAYLOAD = ["timestamp", "key", "value"]


def once(log: DataFrame) -> DataFrame:
    """Each record of a log once, at its lowest offset.

    Copies of a record and records sent again both repeat time, key and value
    within a partition, so one aggregate drops them; tasks send each
    distinct record once, however often it was repeated.
    """
    return log.groupBy(*PARTITION, *PAYLOAD).agg(F.min("offset").alias("source_offset"))


def renumbered(records: DataFrame) -> DataFrame:
    """Records with offsets from 0, without gaps, in the order of ``source_offset``.

    The rows and the counts of their blocks come from the same shuffle if
    ``records`` ends in one, so they need not be stored first.
    """
    numbered = running(records, PARTITION, ["source_offset"], None, "count", offset_block(F.col("source_offset")), "place")
    return numbered.select(*PARTITION, (F.col("place") - 1).cast("bigint").alias("offset"), "source_offset", *PAYLOAD)


def translated_positions(commits: DataFrame, clean: DataFrame) -> DataFrame:
    """Committed positions (``topic``, ``partition``, ``next_offset``) of a log as positions in its clean copy.

    A consumer goes on with the first record that it had not reached in the
    original.  Other columns, such as the name of a consumer group, are kept.
    """
    read = clean.select(*PARTITION, "offset", "source_offset")
    before = F.max(F.when(F.col("source_offset") < F.col("next_offset"), F.col("offset") + 1))
    reached = commits.join(read, PARTITION, "left").groupBy(*commits.columns).agg(F.coalesce(before, F.lit(0)).cast("bigint").alias("reached"))
    return reached.withColumn("next_offset", F.col("reached")).drop("reached")


def replay_logs(spark: SparkSession, tables_dir: str, output: str | None = None, commits: DataFrame | None = None) -> DataFrame:
    """Write clean copies of all nine logs and return their records as read back.

    Each log becomes ``<name>.parquet`` in the output folder.  ``commits``
    holds there what the committed positions of consumers have become; without
    any given, those of a consumer that has read everything.
    """
    folder, copies = None, []
    for name in LOGS:
        log = read_table(spark, tables_dir, name)
        folder = folder or output_folder(log, "replay-logs", output)
        copies.append(write_part(renumbered(once(log)), folder, f"{name}.parquet"))
    clean = reach = reduce(DataFrame.unionByName, copies)
    if commits is None:
        # The position of that consumer depends on the last record of each partition alone; both offsets are highest there.
        reach = kept(clean.groupBy(*PARTITION).agg(F.max("offset").alias("offset"), F.max("source_offset").alias("source_offset")), "replay-ends")
        commits = next_offsets(reach.withColumn("offset", F.col("source_offset")))
    write_part(translated_positions(commits, reach), folder, "commits")
    return clean
