"""Patient vitals: pulse counts per minute, fevers, and alerts when both coincide.

Inputs are ``pulse_log`` (one heartbeat per record) and ``body_temp_log``
(temperature readings), both keyed by patient and carrying an ISO-8601 event
time in the JSON value.

Event time.  A record's time is its payload timestamp; when that is missing
or null, the record takes its partition's *stream time*: the highest event
time seen at lower offsets of the same log partition (a record with nothing
before it is dropped).  Unparsable timestamps and non-JSON values are set
aside.  The running maximum is computed in offset blocks (see
:mod:`rillflow.operators.scan`), so a busy partition is never one task.

Windows.  Pulses are counted in 60 s epoch-aligned windows with a 5 s grace:
a pulse is late, and not counted, when its window's end plus grace is at or
below the stream time at its offset.  A window is closed once its end plus
grace is at or below the highest event time of its partition.  Closed windows
of at least 100 pulses are high; a high window and a fever (above 100.4) of
the same patient within 60 s of the window's last counted pulse make an alert.
The windowed counts are also kept as a store queried by key and time.  A pulse
without a key belongs to no patient: it moves its partition's time but is in no
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.json import IS_OBJECT, decode_json, with_json
from rillflow.functions.time import format_instant_millis, parse_instant, window_start, windowed_key_label
from rillflow.operators.joins import interval_join
from rillflow.operators.scan import offset_block, running
from rillflow.sources.logs import distinct_records, key_text, read_log, read_table, value_text
from rillflow.sources.outputs import kept, output_folder, publish, write_part
from rillflow.streaming.common import read_by_day, upsert_by_day

WINDOW_MS = 60_000
GRACE_MS = 5_000
HIGH_PULSE_COUNT = 100
FEVER_ABOVE = 100.4
JOIN_BAND_MS = 60_000

PULSE_FIELDS = {"timestamp": "string"}
WINDOW_COLUMNS = ["patient", "window_start", "window_end", "pulse_count", "last_pulse_at"]
TEMP_FIELDS = {"timestamp": "string", "temperature": "double", "unit": "string"}


# ---------------------------------------------------------------- event time

def vital_outcomes(log: DataFrame, fields: dict) -> DataFrame:
    """Decode a vitals log and classify records.

    Adds patient (key text), ``raw_time`` (the payload's timestamp text),
    ``payload_time`` (parsed), the payload fields and ``outcome``:
    ``malformed`` (not a JSON object), ``bad_time`` (timestamp text that is not
    an ISO-8601 instant) or ``ok``.
    """
    log, d = with_json(log, value_text(), fields), F.col("json")
    extra = [d[f].alias(f) for f in fields if f != "timestamp"]
    raw = d["timestamp"]
    outcome = (F.when(~d[IS_OBJECT], F.lit("malformed"))
               .when(raw.isNotNull() & parse_instant(raw).isNull(), F.lit("bad_time"))
               .otherwise(F.lit("ok")))
    return log.select("topic", "partition", "offset", "timestamp", key_text().alias("patient"),
                      raw.alias("raw_time"), parse_instant(raw).alias("payload_time"), *extra,
                      outcome.alias("outcome"))


def with_event_time(log: DataFrame, fields: dict, offset_block_size: int = 1 << 20) -> DataFrame:
    """Accepted records with ``event_time``, ``from_payload`` and ``stream_time``.

    ``stream_time`` is the highest event time in the partition at offsets up
    to and including the record.
    """
    # The running time reads the records twice, so they are decoded and stored first.
    ok = kept(distinct_records(vital_outcomes(log, fields).where(F.col("outcome") == "ok").drop("outcome")), "vital-records")
    by = ["topic", "partition"]
    blk = offset_block(F.col("offset"), offset_block_size)
    before = running(ok, by, ["offset"], F.col("payload_time"), "max", blk, "__prior_max",
                     include_current=False)
    timed = (before.withColumn("from_payload", F.col("payload_time").isNotNull())
             .withColumn("event_time", F.coalesce(F.col("payload_time"), F.col("__prior_max")))
             .where(F.col("event_time").isNotNull()))
    return (timed.withColumn("stream_time", F.greatest(F.col("event_time"), F.col("__prior_max")))
            .drop("__prior_max", "payload_time"))


def vital_rejects_of(log: DataFrame, fields: dict) -> DataFrame:
    return distinct_records(vital_outcomes(log, fields).where(F.col("outcome") != "ok")
                            .select("topic", "partition", "offset", F.col("outcome").alias("reason")))


def timed_pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pulses with window bounds and whether they arrived too late."""
    p = with_event_time(read_table(spark, tables_dir, "pulse_log"), PULSE_FIELDS)
    ws = window_start(F.col("event_time"), WINDOW_MS)
    return (p.withColumn("window_start", ws)
            .withColumn("window_end", F.timestamp_millis(F.unix_millis(ws) + F.lit(WINDOW_MS)))
            .withColumn("late", F.unix_millis("window_end") + F.lit(GRACE_MS) <= F.unix_millis("stream_time")))


def pulse_windows(pulses: DataFrame) -> DataFrame:
    """Counts of counted pulses per patient and window, open windows included.

    ``closed`` says whether the highest event time of the partition has
    passed the window's end and grace.
    """
    part_time = (pulses.groupBy("topic", "partition")
                 .agg(F.max("stream_time").alias("partition_time")))
    counted = pulses.where(~F.col("late") & F.col("patient").isNotNull())
    windows = (counted.groupBy("patient", "window_start", "window_end", "topic", "partition")
               .agg(F.count(F.lit(1)).alias("pulse_count"), F.max("event_time").alias("last_pulse_at")))
    closed = F.unix_millis("window_end") + F.lit(GRACE_MS) <= F.unix_millis("partition_time")
    # A patient's pulses may lie in several partitions: one window, closed when it is closed in all of them.
    return (windows.join(part_time, ["topic", "partition"], "left").groupBy("patient", "window_start", "window_end")
            .agg(F.sum("pulse_count").alias("pulse_count"), F.max("last_pulse_at").alias("last_pulse_at"),
                 F.bool_and(closed).alias("closed")))


def window_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pulse_windows(kept(timed_pulses(spark, tables_dir), "timed-pulses"))


def _looked_up(spark: SparkSession, tables_dir: str, table: str | None) -> DataFrame:
    """Windows of the stored table at ``table``, or worked out from the log."""
    return stored_windows(spark, table) if table else window_store(spark, tables_dir)


def high_windows(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("closed") & (F.col("pulse_count") >= HIGH_PULSE_COUNT))


def fevers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = with_event_time(read_table(spark, tables_dir, "body_temp_log"), TEMP_FIELDS)
    return t.where(F.col("temperature").isNotNull() & (F.col("temperature") > F.lit(FEVER_ABOVE)))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High windows joined to fevers of the same patient within the band.

    Keeps the fever's event time as ``fever_time`` for ordering.
    """
    high = high_windows(window_store(spark, tables_dir)).select(
        "patient", "window_start", "pulse_count", "last_pulse_at")
    fev = fevers(spark, tables_dir).select(
        "patient", F.col("partition").alias("temp_partition"), F.col("offset").alias("temp_offset"),
        F.col("raw_time").alias("temp_timestamp"), "temperature", "unit", F.col("event_time").alias("fever_time"))
    pairs = interval_join(high, fev, "patient", F.unix_millis("last_pulse_at"), F.unix_millis("fever_time"),
                          JOIN_BAND_MS)
    return pairs.select("patient", "window_start", F.col("pulse_count").cast("int").alias("heart_rate"),
                        "temp_partition", "temp_offset", "temp_timestamp", "temperature", "unit", "fever_time")


# ---------------------------------------------------------------- queries

def vital_event_times(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Event time of every accepted pulse and temperature record; others are written to ``rejects``."""
    rejects = vital_rejects(spark, tables_dir)
    write_part(rejects, output_folder(rejects, "vital-event-times", output), "rejects")
    parts = [with_event_time(read_table(spark, tables_dir, t), f)
             for t, f in (("pulse_log", PULSE_FIELDS), ("body_temp_log", TEMP_FIELDS))]
    cols = ["topic", "partition", "offset", "patient", "event_time", "from_payload"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def vital_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of vitals records: malformed JSON or an unparsable timestamp."""
    return (vital_rejects_of(read_table(spark, tables_dir, "pulse_log"), PULSE_FIELDS)
            .unionByName(vital_rejects_of(read_table(spark, tables_dir, "body_temp_log"), TEMP_FIELDS)))


def fever_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings strictly above the fever threshold, unit ignored."""
    return fevers(spark, tables_dir).select("partition", "offset", "patient", "event_time", "temperature", "unit")


def upsert_windows(windows: DataFrame, table_dir: str, load: int) -> None:
    """Bring a stored window table up to date: only days with new or changed windows are written.

    Loads count upwards from 0, and a load that is repeated replaces itself.
    """
    windows = windows.select(*WINDOW_COLUMNS, F.to_date("window_start").alias("day"))
    if load:
        stored = stored_windows(windows.sparkSession, table_dir, before=load)
        # Kept, as the upsert reads the changes more than once.
        windows = kept(windows.join(stored, WINDOW_COLUMNS, "left_anti"), "changed-windows")
    upsert_by_day(windows, table_dir, ["patient", "window_start"], load)


def stored_windows(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Current rows of a stored window table, or those before a load."""
    schema = "patient string, window_start timestamp, window_end timestamp, pulse_count bigint, last_pulse_at timestamp, version int, day date"
    return read_by_day(spark, table_dir, before, schema).select(*WINDOW_COLUMNS)


def vitals_window_store(spark: SparkSession, tables_dir: str, output: str | None = None, load: int = 0) -> DataFrame:
    """Per-patient minute pulse counts, open windows included, upserted into the stored table ``windows``.

    The table has one row per (patient, window_start).  As the log grows, call
    it again with the same folder and the next ``load``; the window queries
    read the table if they are given its path.
    """
    windows = window_store(spark, tables_dir)
    table = f"{output_folder(windows, 'vitals-windows', output)}/windows"
    upsert_windows(windows, table, load)
    return stored_windows(spark, table)


def final_pulse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed minute windows whose pulse count reaches the high threshold, each once."""
    return high_windows(window_store(spark, tables_dir)).select(
        "patient", "window_start", "window_end", "pulse_count", "last_pulse_at")


def late_pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulses left out of their window because they came after its grace period."""
    return timed_pulses(spark, tables_dir).where(F.col("late")).select(
        "partition", "offset", "patient", "event_time", "window_start", "stream_time")


def publish_alerts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Alerts with their JSON text, written to the alerts log keyed by patient.

    Null fields are left out of the text.  Records of either log that cannot
    be read are written to ``rejects``.
    """
    temperature = F.struct(F.col("temp_timestamp").alias("timestamp"), "temperature", "unit").alias("body_temp")
    found = alerts(spark, tables_dir).withColumn("json", F.to_json(F.struct("heart_rate", temperature)))
    folder = output_folder(found, "vitals-alerts", output)
    write_part(vital_rejects(spark, tables_dir), folder, "rejects")
    return publish(found, folder, "alerts", F.col("patient"), F.col("json"), "fever_time", ["temp_partition", "temp_offset", "window_start"], ["fever_time"])


def vitals_alerts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Alerts: a high closed window and a fever within 60 s of its last pulse."""
    return publish_alerts(spark, tables_dir, output).drop("json")


def latest_alert_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent alert of each patient, by fever time then coordinates."""
    a = alerts(spark, tables_dir)
    cols = ["window_start", "heart_rate", "temp_partition", "temp_offset", "temp_timestamp", "temperature", "unit"]
    latest = F.max_by(F.struct(*cols), F.struct("fever_time", "temp_partition", "temp_offset", "window_start"))
    return a.groupBy("patient").agg(latest.alias("a")).select("patient", *[F.col(f"a.{c}").alias(c) for c in cols])


def encode_alert_json(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The JSON text values of the alerts log."""
    return publish_alerts(spark, tables_dir, output).select("patient", "temp_partition", "temp_offset", "window_start", "json")


def pulse_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each window after every counted pulse (a table turned into a stream)."""
    counted = timed_pulses(spark, tables_dir).where(~F.col("late") & F.col("patient").isNotNull())
    # One window of one patient is at most a minute of heartbeats, so the
    # running count is a window function over a bounded group.
    w = F.row_number().over(Window.partitionBy("patient", "window_start").orderBy("partition", "offset"))
    return counted.select("partition", "offset", "patient", "window_start", w.cast("bigint").alias("running_count"))


def _labelled(df: DataFrame) -> DataFrame:
    s = F.unix_millis("window_start")
    return df.withColumn("start_ms", s).withColumn("end_ms", s + F.lit(WINDOW_MS))


def labelled_print(spark: SparkSession, tables_dir: str, label: str = "pulse-counts", output: str | None = None) -> DataFrame:
    """Every pulse-count update rendered as a labelled text line, printed to the text files ``lines``."""
    u = _labelled(pulse_count_updates(spark, tables_dir))
    line = F.concat(F.lit(f"[{label}]: "), windowed_key_label(F.col("patient"), F.col("start_ms"), F.col("end_ms")),
                    F.lit(", "), F.col("running_count").cast("string"))
    lines = u.select("partition", "offset", line.alias("line"))
    folder = output_folder(lines, label, output)
    lines = write_part(lines, folder, "updates")
    lines.select("line").write.text(f"{folder}/lines")
    return lines


def window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window bounds as epoch milliseconds and the text label of each windowed key."""
    w = _labelled(window_store(spark, tables_dir))
    return w.select("patient", "window_start", "start_ms", "end_ms",
                    windowed_key_label(F.col("patient"), F.col("start_ms"), F.col("end_ms")).alias("label"))


def windows_all(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every stored window count keyed by its text label, open windows included."""
    w = _labelled(_looked_up(spark, tables_dir, table))
    return w.select(windowed_key_label(F.col("patient"), F.col("start_ms"), F.col("end_ms")).alias("window_label"),
                    "pulse_count")


def windows_in_range(spark: SparkSession, tables_dir: str, start_from: int = 1738713600000,
                     start_to: int = 1738756800000, table: str | None = None) -> DataFrame:
    """Stored windows whose start lies in [from, to] (epoch ms), times as instant text."""
    w = _labelled(_looked_up(spark, tables_dir, table))
    w = w.where((F.col("start_ms") >= F.lit(start_from)) & (F.col("start_ms") <= F.lit(start_to)))
    return w.select(F.col("patient").alias("key"), format_instant_millis(F.col("start_ms")).alias("start"),
                    format_instant_millis(F.col("end_ms")).alias("end"), F.col("pulse_count").alias("count"))


def windows_for_patient(spark: SparkSession, tables_dir: str, patient: str = "MRN000000011",
                        start_from: int = 1738540800000, start_to: int = 1739750400000, table: str | None = None) -> DataFrame:
    """One patient's stored windows over a time range: start as instant text and count."""
    w = _labelled(_looked_up(spark, tables_dir, table))
    w = w.where((F.col("patient") == F.lit(patient)) & (F.col("start_ms") >= F.lit(start_from))
                & (F.col("start_ms") <= F.lit(start_to)))
    return w.select(format_instant_millis(F.col("start_ms")).alias("timestamp"), F.col("pulse_count").alias("count"))


def instant_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instant text of pulse values parsed to epoch ms and rendered back canonically."""
    log = read_log(spark, tables_dir, "pulse_log")
    text = value_text()
    decoded = decode_json(text, PULSE_FIELDS)
    raw = decoded["timestamp"]
    d = log.where(decoded[IS_OBJECT]).select("partition", "offset", raw.alias("raw")).where(F.col("raw").isNotNull())
    ms = F.unix_millis(parse_instant(F.col("raw")))
    return d.withColumn("epoch_ms", ms).withColumn("canonical", format_instant_millis(F.col("epoch_ms")))


def peek_metrics(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """High closed windows, observed in passing while they are written.

    The run's row count and largest pulse count are recorded in ``metrics``.
    """
    seen = Observation("high_pulse_windows")
    windows = final_pulse_windows(spark, tables_dir)
    folder = output_folder(windows, "high-pulse-windows", output)
    windows = write_part(windows.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("pulse_count").alias("max_pulse_count")),
                         folder, "windows")
    metrics = seen.get
    write_part(spark.createDataFrame([(metrics["rows"], metrics["max_pulse_count"])], "rows bigint, max_pulse_count bigint"),
               folder, "metrics")
    return windows


def processing_time_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulses stamped with wall-clock processing time instead of their own time."""
    log = read_log(spark, tables_dir, "pulse_log")
    return log.select("partition", "offset", key_text().alias("patient"),
                      F.current_timestamp().alias("processed_at"))
