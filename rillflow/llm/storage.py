"""Intermediate tables written once to the shared folder and read by later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillflow.session import work_dir

# Lets Spark delete the shuffle files of a job when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it reread.

    Later jobs start from the files, so a lost executor costs a task and not
    the whole lineage.  Nothing reads the shuffles behind the table again, so
    they free their disk at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
