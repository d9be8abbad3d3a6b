"""Game leaderboards: scores enriched with players and games, top 3 per game.

Inputs are three logs: ``score_log`` (score events, JSON, mostly null keys),
``player_log`` (a changelog of players keyed by id) and ``product_log`` (a
changelog of the game catalogue).  The jobs

* decode scores and set aside what cannot be decoded,
* join each score to the player record current at the score's time (a later
  rename never rewrites an earlier result),
* look the game up in the final catalogue snapshot, which is small and
  replicated to every worker,
* keep per game the three highest distinct scores, each with its earliest
  record, as final boards, as a changelog of boards, or as a board table.

Boards are keyed by the game id as text, as a key-value store would hold them,
and the board queries read that table: all boards, one key, a text range of
keys, and key counts (exact, approximate and per shard).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.hashing import key_hash_partition
from rillflow.functions.json import IS_OBJECT, with_json
from rillflow.operators.changelog import asof_lookup, latest_per_key
from rillflow.operators.joins import lookup_join
from rillflow.operators.scan import running, time_block
from rillflow.operators.topk import board_changelog, board_list, top_k_distinct
from rillflow.plans.records import route
from rillflow.sources.logs import distinct_records, key_text, read_table, value_text
from rillflow.sources.outputs import as_records, kept, output_folder, write_part

SCORE_FIELDS = {"score": "double", "product_id": "bigint", "player_id": "bigint"}
ENTITY_FIELDS = {"id": "bigint", "name": "string"}
SEQ = ["timestamp", "partition", "offset"]
BOARD_SIZE = 3
HIGH_SCORES = "high-scores"
ENTRY = ["player_id", "product_id", "player_name", "game_name", "score"]


# ---------------------------------------------------------------- decoding

def score_outcomes(log: DataFrame) -> DataFrame:
    """Every score record with its decoded fields and an ``outcome``.

    ``accepted``; ``skipped`` for a null value (a tombstone carries no
    score); or a reject reason: ``malformed`` (not a JSON object),
    ``null_score``, ``null_player_id``.
    """
    log, d = with_json(log, value_text(), SCORE_FIELDS), F.col("json")
    outcome = (F.when(F.col("value").isNull(), F.lit("skipped"))
               .when(~d[IS_OBJECT], F.lit("malformed"))
               .when(d["score"].isNull(), F.lit("null_score"))
               .when(d["player_id"].isNull(), F.lit("null_player_id"))
               .otherwise(F.lit("accepted")))
    return log.select("topic", "partition", "offset", "timestamp", "key",
                      d["player_id"].alias("player_id"), d["product_id"].alias("product_id"),
                      d["score"].alias("score"), outcome.alias("outcome"))


def accepted_scores(log: DataFrame) -> DataFrame:
    """Decoded scores; copies of a record are dropped after decoding, when rows are narrow."""
    return distinct_records(score_outcomes(log).where(F.col("outcome") == "accepted").drop("outcome", "key"))


def kept_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every score record, decoded once and stored for all results of a job."""
    outcomes = score_outcomes(read_table(spark, tables_dir, "score_log")).drop("key")
    return kept(distinct_records(outcomes), "score-outcomes")


def rejected(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~F.col("outcome").isin("accepted", "skipped")).select("topic", "partition", "offset", F.col("outcome").alias("reason"))


def score_rejects_of(log: DataFrame) -> DataFrame:
    return distinct_records(score_outcomes(log).where(~F.col("outcome").isin("accepted", "skipped"))
                            .select("topic", "partition", "offset", F.col("outcome").alias("reason")))


def entity_versions(log: DataFrame, id_name: str, name_name: str) -> DataFrame:
    """Changelog rows of players or games: key text, liveness and the value's fields.

    A null value, or one that is not a JSON object, is a delete.
    """
    log, d = with_json(log, value_text(), ENTITY_FIELDS), F.col("json")
    return log.select("topic", "partition", "offset", "timestamp", key_text().alias("entity_key"),
                      d[IS_OBJECT].alias("live"),
                      d["id"].alias(id_name), d["name"].alias(name_name))


def current_entities(log: DataFrame, id_name: str, name_name: str) -> DataFrame:
    versions = entity_versions(log, id_name, name_name)
    latest = latest_per_key(versions, "entity_key", SEQ, ["live", id_name, name_name, "timestamp"],
                            key_name="entity_key")
    return latest.where(F.col("live")).drop("live")


# ---------------------------------------------------------------- enrichment

def with_players_asof(scores: DataFrame, player_log: DataFrame) -> DataFrame:
    """Scores joined to the player record current at each score's time.

    Player records with a timestamp equal to the score's count as earlier.  A
    score whose player has no record yet, or whose latest record is a delete,
    is dropped.
    """
    versions = entity_versions(player_log, "player_id", "player_name")
    updates = versions.select(F.col("entity_key").alias("player_key"), "timestamp",
                              F.col("partition").alias("u_partition"), F.col("offset").alias("u_offset"),
                              "live", F.col("player_id").alias("p_id"), "player_name")
    events = scores.withColumn("player_key", F.col("player_id").cast("string"))
    joined = asof_lookup(events, updates, "player_key", "timestamp", ["partition", "offset"],
                         ["u_partition", "u_offset"], ["live", "p_id", "player_name"])
    return (joined.where(F.col("asof.live"))
            .withColumn("player_id", F.col("asof.p_id"))
            .withColumn("player_name", F.col("asof.player_name"))
            .drop("asof", "player_key"))


def product_catalogue(product_log: DataFrame) -> DataFrame:
    """Final snapshot of the game catalogue: product_key, product_id, game_name."""
    return (current_entities(product_log, "product_id", "game_name")
            .select(F.col("entity_key").alias("product_key"), "product_id", "game_name"))


def enrich(scores: DataFrame, player_log: DataFrame, product_log: DataFrame, of_games: dict[str, Column] | None = None) -> DataFrame:
    """Accepted scores with player (as of the score) and game (catalogue snapshot).

    Columns: topic, partition, offset, timestamp, product_key (the score's
    product id as text), player_id, player_name, product_id, game_name, score.
    ``of_games`` names further columns, worked out once per game of the catalogue.
    """
    # The catalogue is joined first: it is a replicated lookup and drops
    # scores of unknown games before the larger player join.
    keyed = scores.withColumn("product_key", F.col("product_id").cast("string")).drop("product_id")
    games = product_catalogue(product_log).withColumns(of_games or {})
    return with_players_asof(lookup_join(keyed, games, "product_key"), player_log)


def enriched_scores(spark: SparkSession, tables_dir: str, outcomes: DataFrame | None = None,
                    of_games: dict[str, Column] | None = None) -> DataFrame:
    """All accepted scores of the stored log, enriched; ``outcomes`` if they are decoded already."""
    # Copies of player and game records change no latest value, so they may stay.
    players, products = (read_table(spark, tables_dir, name) for name in ("player_log", "product_log"))
    scores = (outcomes or kept_outcomes(spark, tables_dir)).where(F.col("outcome") == "accepted").drop("outcome")
    return enrich(scores, players, products, of_games)


# ---------------------------------------------------------------- queries

def decode_scores(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed score records; null values skipped, undecodable ones written to ``rejects``."""
    scores = accepted_scores(read_table(spark, tables_dir, "score_log"))
    write_part(score_rejects(spark, tables_dir), output_folder(scores, "decode-scores", output), "rejects")
    return (scores
            .select("partition", "offset", "timestamp", "player_id", "product_id", "score"))


def score_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of score records: coordinates and the reason for rejection."""
    return score_rejects_of(read_table(spark, tables_dir, "score_log"))


def player_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current player per key, deletes applied."""
    players = current_entities(read_table(spark, tables_dir, "player_log"), "player_id", "player_name")
    return players.select(F.col("entity_key").alias("player_key"), "player_id", "player_name",
                          F.col("timestamp").alias("updated_at"))


def product_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final snapshot of the game catalogue, the table replicated for lookups."""
    return product_catalogue(read_table(spark, tables_dir, "product_log"))


def scores_with_players_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted score with the player record current at its time."""
    scores = accepted_scores(read_table(spark, tables_dir, "score_log"))
    joined = with_players_asof(scores, read_table(spark, tables_dir, "player_log"))
    return joined.select("partition", "offset", "player_id", "player_name", "product_id", "score")


def scores_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with player name as of the score and game name from the catalogue."""
    return enriched_scores(spark, tables_dir).select(
        "partition", "offset", "player_id", "product_id", "player_name", "game_name", "score")


def board_rows(spark: SparkSession, tables_dir: str, outcomes: DataFrame | None = None) -> DataFrame:
    """Final boards, one row per game key and rank: product_key, rank and the entry."""
    return top_k_distinct(enriched_scores(spark, tables_dir, outcomes), ["product_key"], "score", SEQ, ENTRY,
                          k=BOARD_SIZE)


def leaderboard_boards(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Final top-3 board per game: three highest distinct enriched scores.

    The output folder gets the board table (``boards``, keyed by
    ``product_key`` as the lookups below expect it) and ``rejects``.
    """
    outcomes = kept_outcomes(spark, tables_dir)
    boards = board_rows(spark, tables_dir, outcomes)
    folder = output_folder(boards, "leaderboard-boards", output)
    write_part(rejected(outcomes), folder, "rejects")
    return _board_entries(write_part(boards, folder, "boards"), "product_id")


def publish_boards(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the board of a game after every enriched score to the high-scores log and read it back.

    Records are keyed by game and numbered without gaps in each log partition,
    in the order of the scores.  ``row`` carries the score's own ``partition``
    and ``offset`` and the board as an array.
    """
    outcomes = kept_outcomes(spark, tables_dir)
    scores = enriched_scores(spark, tables_dir, outcomes, {"log_partition": route(F.col("product_key").cast("binary"))})
    folder = output_folder(scores, HIGH_SCORES, output)
    write_part(rejected(outcomes), folder, "rejects")
    scores = write_part(scores, folder, "scores")
    # A log partition takes in many games, so its blocks are short.
    numbered = running(scores, ["log_partition"], SEQ, None, "count", time_block(F.col("timestamp"), "minute"), "log_offset")
    boards = board_changelog(numbered, "product_key", "score", SEQ, ENTRY, ["log_partition", "log_offset"], BOARD_SIZE)
    value = F.to_json(F.struct(F.col("board").alias("high_scores")))
    records = as_records(boards, HIGH_SCORES, F.col("product_key"), value, F.col("timestamp"),
                         ["partition", "offset", "board", "log_partition", "log_offset"])
    placed = records.withColumn("partition", F.col("row.log_partition")).withColumn("offset", F.col("row.log_offset").cast("bigint") - 1)
    return write_part(placed.withColumn("row", F.col("row").dropFields("log_partition", "log_offset")), folder, "log")


def high_scores_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every leaderboard update as a keyed record, read back from the high-scores log."""
    log = publish_boards(spark, tables_dir, output)
    return log.select("topic", "partition", "offset", "timestamp", key_text().alias("key"), value_text().alias("value"))


def leaderboard_changelog(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole board of a game after every accepted enriched score, from the log that publishes it."""
    changes = publish_boards(spark, tables_dir, output).select("row.*")
    entries = changes.select("partition", "offset", F.posexplode("board").alias("place", "entry"))
    return entries.select("partition", "offset", "entry.product_id", (F.col("place") + 1).alias("rank"),
                          "entry.player_id", "entry.player_name", "entry.game_name", "entry.score")


def leaderboard_daily_loads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Boards as they stood after each day's load into a stored board table.

    Each load reads the scores of its day and the table that the load before
    it left (``boards``, one folder per day), so a day costs what it brings
    and not the whole history.  ``changed`` marks boards with a new entry.
    :func:`board_for_key` answers lookups from the stored table.
    """
    scores = enriched_scores(spark, tables_dir).withColumn("day", F.to_date("timestamp"))
    folder = output_folder(scores, "leaderboard-daily-loads", output)
    write_part(score_rejects(spark, tables_dir), folder, "rejects")
    columns = ["product_key", *SEQ, *ENTRY, "day"]
    scores.select(*columns).write.partitionBy("day").parquet(f"{folder}/scores")
    stored = spark.read.schema(scores.select(*columns).schema).parquet(f"{folder}/scores")
    days = [r.day for r in stored.select("day").distinct().orderBy("day").collect()]
    loads = []
    for day in days:
        found = stored.where(F.col("day") == F.lit(day)).withColumn("entered", F.col("day"))
        if loads:
            found = found.unionByName(loads[-1].select(*columns, "entered"))
        boards = top_k_distinct(found, ["product_key"], "score", SEQ, [*ENTRY, "entered"], k=BOARD_SIZE)
        changed = F.max(F.col("entered") == F.lit(day)).over(Window.partitionBy("product_key"))
        loads.append(write_part(boards.withColumn("day", F.lit(day)).withColumn("changed", changed), folder, f"boards/load={day}"))
    if not loads:
        return spark.createDataFrame([], "day date, product_id bigint, rank int, player_id bigint, player_name string, "
                                         "game_name string, score double, changed boolean")
    boards = spark.read.schema(loads[0].schema).parquet(f"{folder}/boards")
    return _board_entries(boards, "day", "product_id", last=["changed"])


def _looked_up(spark: SparkSession, tables_dir: str, table: str | None) -> DataFrame:
    """Boards of the stored table at ``table``, as :func:`leaderboard_boards` writes it, or worked out from the logs."""
    return spark.read.parquet(table) if table else board_rows(spark, tables_dir)


def board_all(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every game key with its whole board as one best-first list."""
    return board_list(_looked_up(spark, tables_dir, table), ["product_key"], "rank", ENTRY)


def _board_entries(rows: DataFrame, *first: str, last: list[str] | None = None) -> DataFrame:
    return rows.select(*(first or ["product_key"]), F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
                       "game_name", "score", *(last or []))


def board_for_key(boards: DataFrame, key: str) -> DataFrame:
    """One key's board; exact text match, no rows when the key has none."""
    return _board_entries(boards.where(F.col("product_key") == F.lit(key)))


def boards_in_key_range(boards: DataFrame, low: str, high: str) -> DataFrame:
    """Boards of keys in [low, high] by text (UTF-8 byte) order."""
    k = F.col("product_key")
    return _board_entries(boards.where((k >= F.lit(low)) & (k <= F.lit(high))))


def board_for_product(spark: SparkSession, tables_dir: str, key: str = "1004", table: str | None = None) -> DataFrame:
    """The board of one game key, or nothing when the key has no board."""
    return board_for_key(_looked_up(spark, tables_dir, table), key)


def board_key_range(spark: SparkSession, tables_dir: str, low: str = "1010", high: str = "1100", table: str | None = None) -> DataFrame:
    """Boards of all game keys inside an inclusive text range."""
    return boards_in_key_range(_looked_up(spark, tables_dir, table), low, high)


def board_key_count(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Exact number of game keys holding a board."""
    keys = _looked_up(spark, tables_dir, table).where(F.col("rank") == 1)
    return keys.agg(F.count(F.lit(1)).alias("keys"))


def board_key_count_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01, table: str | None = None) -> DataFrame:
    """Approximate number of keys with a board (HyperLogLog++, 1% relative deviation)."""
    keys = _looked_up(spark, tables_dir, table).where(F.col("rank") == 1)
    return keys.agg(F.approx_count_distinct("product_key", rsd).cast("bigint").alias("approx_keys"))


def board_key_count_by_shard(spark: SparkSession, tables_dir: str, shards: int = 4, table: str | None = None) -> DataFrame:
    """Board keys per shard when keys are routed by the producer key hash."""
    keys = _looked_up(spark, tables_dir, table).where(F.col("rank") == 1)
    return (keys.withColumn("shard", key_hash_partition(F.encode("product_key", "UTF-8"), shards))
            .groupBy("shard").agg(F.count(F.lit(1)).alias("keys")))


# ---------------------------------------------------------------- user folds

def fold_scores_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each player's accepted scores in arrival order with a caller aggregator.

    The aggregator keeps the count, the total, the best score and the longest
    run of rising scores.  The run depends on the order of arrival, so the
    state also knows how a stretch of scores begins and ends, and two
    stretches can be joined.  Output: one row per player.
    """
    from pyspark.sql import types as T
    from rillflow.operators.fold import fold_in_parts

    scores = accepted_scores(read_table(spark, tables_dir, "score_log")).select("player_id", *SEQ, "score")
    schema = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("scores", T.LongType()),
                           T.StructField("total", T.DoubleType()), T.StructField("best", T.DoubleType()),
                           T.StructField("longest_rise", T.LongType())])

    def one(score: float) -> dict:
        return {"n": 1, "total": score, "best": score, "first": score, "last": score, "front": 1, "back": 1, "longest": 1}

    def join(a: dict | None, b: dict) -> dict:
        if a is None:
            return b
        rising = b["first"] > a["last"]
        return {"n": a["n"] + b["n"], "total": a["total"] + b["total"], "best": max(a["best"], b["best"]), "first": a["first"], "last": b["last"],
                "front": a["front"] + (b["front"] if rising and a["front"] == a["n"] else 0),
                "back": b["back"] + (a["back"] if rising and b["back"] == b["n"] else 0),
                "longest": max(a["longest"], b["longest"], a["back"] + b["front"] if rising else 0)}

    return fold_in_parts(scores, ["player_id"], SEQ, lambda: None, lambda state, record: join(state, one(float(record["score"]))), join,
                         lambda key, state: [(key[0], state["n"], state["total"], state["best"], state["longest"])], schema)
