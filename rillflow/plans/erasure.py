"""Erase players who deleted their accounts from stored scores and leaderboards.

Scores and boards are stored in folders of parts: scores by player, so that an
erasure rewrites only the parts that hold one of its players, and boards by
game.  A part is replaced as a whole and its old files go with it, so nothing
of an erased player stays behind in any file.

A score belongs to the player id that it was sent with.  Boards of games that
lost scores are made anew from what is left: the next best scores move up, and
a score that an equal, earlier one had kept out comes in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.changelog import latest_per_key
from rillflow.operators.topk import top_k_distinct
from rillflow.plans.leaderboard import BOARD_SIZE, ENTRY, SEQ, accepted_scores, enrich, entity_versions
from rillflow.session import work_dir
from rillflow.sources.logs import read_table

PARTS = 32


def deleted_players(player_log: DataFrame) -> DataFrame:
    """Keys (``sent_by``) of players whose latest record deletes them."""
    versions = entity_versions(player_log, "player_id", "player_name")
    return latest_per_key(versions, "entity_key", SEQ, ["live"], key_name="sent_by").where(~F.col("live")).select("sent_by")


def _part(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(PARTS)).alias("part")


class ScoreStore:
    """Enriched scores and boards of one run, in a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.folder, self.erasures = spark, work_dir(spark, "score-store"), 0
        scores = accepted_scores(read_table(spark, tables_dir, "score_log")).withColumn("sent_by", F.col("player_id").cast("string"))
        players, products = (read_table(spark, tables_dir, name) for name in ("player_log", "product_log"))
        self._put("scores", enrich(scores, players, products).select("*", _part("sent_by")))
        self._put("boards", self._best(self.read("scores")))
        self._count(self.read("scores").limit(0))

    def read(self, table: str) -> DataFrame:
        """The stored ``scores`` or ``boards``."""
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def erase(self, players: DataFrame) -> None:
        """Take out all scores sent by ``players`` (column ``sent_by``), and mend the boards of their games."""
        scores = self.read("scores")
        lost = self._count(scores.join(players, "sent_by", "left_semi"))
        touched = [r.part for r in lost.select("part").distinct().collect()]
        self._put("scores", scores.where(F.col("part").isin(touched)).join(players, "sent_by", "left_anti"), touched)
        games = lost.select("product_key", _part("product_key").alias("part")).distinct()
        touched = [r.part for r in games.select("part").distinct().collect()]
        unchanged = self.read("boards").where(F.col("part").isin(touched)).join(games, "product_key", "left_anti")
        mended = self._best(self.read("scores").join(games, "product_key", "left_semi"))
        self._put("boards", unchanged.unionByName(mended), touched)

    def boards(self) -> DataFrame:
        """Current boards with the number of scores ``erased`` from each game so far."""
        lost = self.read("erased").groupBy("product_key").agg(F.sum("erased").alias("erased"))
        return self.read("boards").join(lost, "product_key", "left").select(
            "product_id", "rank", "player_id", "player_name", "game_name", "score", F.coalesce("erased", F.lit(0)).alias("erased"))

    def _best(self, scores: DataFrame) -> DataFrame:
        return top_k_distinct(scores, ["product_key"], "score", SEQ, ENTRY, k=BOARD_SIZE).select("*", _part("product_key"))

    def _count(self, lost: DataFrame) -> DataFrame:
        """Store how many scores each game loses in this erasure; names no player."""
        path = f"{self.folder}/erased/erasure={self.erasures}"
        lost.groupBy("part", "product_key").agg(F.count("*").alias("erased")).write.parquet(path)
        self.erasures += 1
        return self.spark.read.parquet(path)

    def _put(self, table: str, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Replace ``parts`` of a table by ``rows``, which hold all that is left of them; without any given, write it whole."""
        path = f"{self.folder}/{table}"
        if parts is None:
            rows.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            return
        # New files are complete before those of the same part are replaced.
        writer = rows.hint("rebalance", "part").write.option("partitionOverwriteMode", "dynamic")
        before = self.read(table)
        remaining = {r.part for r in rows.select("part").distinct().collect()}
        writer.mode("overwrite").partitionBy("part").parquet(path)
        for part in set(parts) - remaining:
            before.drop("part").where(F.lit(False)).write.mode("overwrite").parquet(f"{path}/part={part}")


def erase_deleted_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boards without the scores of deleted players, from stored tables that keep nothing of them."""
    store = ScoreStore(spark, tables_dir)
    store.erase(deleted_players(read_table(spark, tables_dir, "player_log")))
    return store.boards()
