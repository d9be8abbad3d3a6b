"""Forecasts of dangerous wind at each turbine, hour by hour.

Wind at a site rises and falls in a rhythm that its turbines share, each at its
own phase.  Training finds the rhythm's frequency as the one that explains most
of the hourly wind of all turbines, fits one wave to each turbine, and counts
how often an hour turned out dangerous at each height of the wave.  The model
is two small tables, so it is stored and used for later hours without
training again.

A turbine that is not in the model gets the share of dangerous hours of all
turbines, and 0.5 where there was nothing to learn from.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.twins import HIGH_WIND_MPH, REPORTED_TOPIC, decode_states
from rillflow.sources.logs import distinct_records, read_table
from rillflow.sources.outputs import kept, output_folder, write_part

START = "2025-02-15T00:00:00Z"
# Days of reports before the first forecast that the model learns from.
TRAINING_DAYS = 28
# Longest and shortest rhythm looked for, in hours.
LONGEST, SHORTEST = 48, 2
# Heights of the wave that share one chance, in mph, and the weight of the common share in each.
LEVEL_MPH = 4.0
PRIOR_HOURS = 5.0


def hourly_wind(reports: DataFrame, limit: float = HIGH_WIND_MPH) -> DataFrame:
    """Mean wind of each device and hour, and whether any report was above ``limit``."""
    return reports.groupBy("device_id", F.date_trunc("hour", "record_time").alias("hour_start")).agg(
        F.avg("wind_speed_mph").alias("wind"), F.max(F.col("wind_speed_mph") > limit).alias("high_wind"))


def _angle(frequency: Column | float, hour: str = "hour_start") -> Column:
    return F.unix_timestamp(hour) / 3600 * frequency * (2 * math.pi)


def _waves(hours: DataFrame, *by: str) -> DataFrame:
    """The wave of each device, at the frequency in column ``frequency``."""
    angle = _angle(F.col("frequency"))
    return hours.groupBy("device_id", "frequency", *by).agg(
        F.count("*").alias("hours"), (2 * F.avg(F.col("swing") * F.cos(angle))).alias("cosine"),
        (2 * F.avg(F.col("swing") * F.sin(angle))).alias("sine"))


def shared_frequency(hours: DataFrame) -> float:
    """Cycles per hour of the rhythm that explains most of the ``swing`` of all devices.

    A coarse search over all frequencies is followed by a fine one around the best.
    """
    step = 1 / (2 * 24 * TRAINING_DAYS)
    first, last = math.ceil(1 / LONGEST / step), math.floor(1 / SHORTEST / step)
    best = 0.0
    for low, high, width in ((first, last, step), (-20, 20, step / 20)):
        tried = F.transform(F.sequence(F.lit(low), F.lit(high)), lambda i: i * F.lit(width) + F.lit(best))
        waves = _waves(hours.withColumn("frequency", F.explode(tried)))
        power = F.sum(F.col("hours") * (F.col("cosine") ** 2 + F.col("sine") ** 2))
        found = waves.groupBy("frequency").agg(power.alias("power")).orderBy(F.desc("power"), "frequency").first()
        best = found.frequency if found else 0.0
    return best


def _level() -> Column:
    """Height of the device's wave in the middle of the hour, in steps."""
    angle = _angle(F.col("frequency")) + F.col("frequency") * math.pi
    return F.round((F.col("mean_wind") + F.col("cosine") * F.cos(angle) + F.col("sine") * F.sin(angle)) / LEVEL_MPH).cast("int")


def train(hours: DataFrame, folder: str) -> None:
    """Learn from hourly wind and store the model: ``waves`` by device and ``chances`` by height of the wave.

    The chance without a height is that of all hours together.
    """
    means = hours.groupBy("device_id").agg(F.avg("wind").alias("mean_wind"))
    swings = kept(hours.join(means, "device_id").withColumn("swing", F.col("wind") - F.col("mean_wind")), "wind-swings")
    # Times are those of the hour's start; half an hour is added to meet its middle.
    at_middle = swings.withColumn("hour_start", F.col("hour_start") + F.expr("INTERVAL 30 MINUTES"))
    fitted = _waves(at_middle.withColumn("frequency", F.lit(shared_frequency(at_middle))), "mean_wind")
    waves = write_part(fitted.drop("hours"), folder, "waves")
    high, n = F.sum(F.col("high_wind").cast("double")), F.count("*")
    counts = swings.drop("mean_wind").join(waves, "device_id").groupBy(_level().alias("level")).agg(high.alias("high"), n.alias("n"))
    share = counts.agg((F.sum("high") / F.sum("n")).alias("share")).first().share
    if share is None:
        share = 0.5
    chances = counts.select("level", ((F.col("high") + PRIOR_HOURS * share) / (F.col("n") + PRIOR_HOURS)).alias("chance"))
    common = hours.sparkSession.range(1).select(F.lit(None).cast("int").alias("level"), F.lit(share).alias("chance"))
    write_part(chances.unionByName(common), folder, "chances")


def forecast(device_hours: DataFrame, folder: str) -> DataFrame:
    """Add ``high_wind_chance`` to rows of ``device_id`` and ``hour_start``, from a stored model."""
    spark = device_hours.sparkSession
    chances = spark.read.parquet(f"{folder}/chances")
    common = chances.where("level IS NULL").first().chance
    placed = device_hours.join(spark.read.parquet(f"{folder}/waves"), "device_id", "left").withColumn("level", _level())
    found = placed.join(chances.where("level IS NOT NULL"), "level", "left")
    return found.select(*device_hours.columns, F.coalesce("chance", F.lit(common)).alias("high_wind_chance"))


def high_wind_forecast(spark: SparkSession, tables_dir: str, output: str | None = None, start: str = START) -> DataFrame:
    """Chance of wind above the limit for each device and hour from ``start`` on, beside what happened.

    The model learns from reports before ``start`` and is stored in the output
    folder.  A device is forecast from the hour after its first report on.
    """
    states = decode_states(read_table(spark, tables_dir, "turbine_log").where(F.col("topic") == REPORTED_TOPIC))
    reports = distinct_records(states.where("device_id IS NOT NULL AND wind_speed_mph IS NOT NULL"))
    hours = kept(hourly_wind(reports), "hourly-wind")
    folder, begin = output_folder(hours, "high-wind-forecast", output), F.lit(start).cast("timestamp")
    train(hours.where((F.col("hour_start") < begin) & (F.col("hour_start") >= begin - F.expr(f"INTERVAL {TRAINING_DAYS} DAYS"))), folder)
    # Forecasts start after the hour of the first report.
    until = F.lit(hours.agg(F.max("hour_start")).first()[0]).cast("timestamp")
    known = hours.groupBy("device_id").agg(F.greatest(begin, F.min("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("since"))
    rows = known.where(F.col("since") <= until).select(
        "device_id", F.explode(F.sequence("since", until, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return forecast(rows, folder).join(hours.drop("wind"), ["device_id", "hour_start"], "left")
