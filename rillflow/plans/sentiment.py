"""Coin sentiment from social posts.

Input is ``post_log``: JSON posts with UpperCamel names, a nested user and
counts that arrive quoted or bare.  The job

* decodes posts and sets aside those it cannot process (not JSON, a missing
  retweet flag, an original post without a language),
* drops retweets, so only original posts remain,
* translates non-English posts (only the exact code ``en`` is English) through
  a pluggable backend; the offline backend marks the text with a prefix,
* splits the text into tokens and keeps the tracked coins (``bitcoin`` and
  ``ethereum``),
* scores each mention (offline: deterministic placeholder scores in [0, 1))
  and writes the seven-field sentiment record, optionally as registry-framed
  Avro.

Everything up to the scores is built-in column work; Python runs only for a
caller's model and the Avro encoder, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.avro import framed_avro
from rillflow.functions.json import IS_OBJECT, with_json
from rillflow.functions.text import tokens
from rillflow.sources.logs import read_log, value_text
from rillflow.sources.outputs import kept, output_folder, publish, write_part

POST_FIELDS = {
    "CreatedAt": "bigint", "Id": "bigint", "Text": "string", "Lang": "string", "Retweet": "boolean",
    "User": {"Id": "string", "Name": "string", "Description": "string", "ScreenName": "string",
             "URL": "string", "FollowersCount": "integer_text", "FriendsCount": "integer_text"},
}
ENGLISH = "en"
TRANSLATION_PREFIX = "Translated: "
# Coins whose mentions are scored.
TRACKED_ENTITIES = ["bitcoin", "ethereum"]
SENTIMENT_COLUMNS = ["created_at", "id", "entity", "text", "sentiment_score", "sentiment_magnitude", "salience"]
SENTIMENT_AVRO = [("created_at", "long"), ("id", "long"), ("entity", "string"), ("text", "string"),
                  ("sentiment_score", "double"), ("sentiment_magnitude", "double"), ("salience", "double")]
SENTIMENT_SCHEMA_ID = 1


def post_outcomes(log: DataFrame) -> DataFrame:
    """Decoded posts with ``outcome``: accepted, retweet (dropped) or a reject reason."""
    log, d = with_json(log, value_text(), POST_FIELDS), F.col("json")
    obj = d[IS_OBJECT]
    outcome = (F.when(~obj, F.lit("malformed"))
               .when(d["Retweet"].isNull(), F.lit("null_retweet"))
               .when(d["Retweet"], F.lit("retweet"))
               .when(d["Lang"].isNull(), F.lit("null_lang"))
               .otherwise(F.lit("accepted")))
    return log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("posted_at"),
        d["CreatedAt"].alias("created_at"), d["Id"].alias("id"), d["Text"].alias("text"),
        d["Lang"].alias("lang"), d["Retweet"].alias("retweet"),
        d["User"]["Id"].alias("user_id"), d["User"]["ScreenName"].alias("screen_name"),
        d["User"]["FollowersCount"].alias("followers_count"), d["User"]["FriendsCount"].alias("friends_count"),
        obj.alias("is_object"), outcome.alias("outcome"))


def offline_translation(text: Column, lang: Column, target: str = ENGLISH) -> Column:
    """The offline backend: text not in the target language gets a marker prefix."""
    return F.when(lang == F.lit(target), text).otherwise(F.concat(F.lit(TRANSLATION_PREFIX), text))


def accepted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original posts the job can process, with ``text`` translated offline."""
    return translated(post_outcomes(read_log(spark, tables_dir, "post_log")))


def translated(posts: DataFrame) -> DataFrame:
    """The accepted ones among decoded posts, in the target language."""
    return posts.where(F.col("outcome") == "accepted").withColumn("text", offline_translation(F.col("text"), F.col("lang")))


def placeholder_score(*parts: Column) -> Column:
    """A deterministic number in [0, 1) from the given columns.

    Offline scores must repeat when a task is retried, so they come from a
    hash of the record's coordinates instead of a random generator.
    """
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def entity_mentions(posts: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """One row per tracked token of each post, with its 0-based position."""
    toks = posts.select("*", F.posexplode(tokens(F.col("text"))).alias("position", "entity"))
    return toks.where(F.col("entity").isin(entities))


def offline_sentiment(mentions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The offline scoring backend: placeholder scores for every mention.

    ``keep`` names extra columns carried in front of the seven output fields.
    """
    coords = [F.col("partition"), F.col("offset"), F.col("position")]
    return mentions.select(
        *keep, "created_at", "id", "entity", "text",
        placeholder_score(*coords, F.lit("score")).alias("sentiment_score"),
        placeholder_score(*coords, F.lit("magnitude")).alias("sentiment_magnitude"),
        placeholder_score(*coords, F.lit("salience")).alias("salience"))


# ---------------------------------------------------------------- queries

def decode_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed posts, one row per value that is a JSON object; others are written to ``rejects``."""
    posts = post_outcomes(read_log(spark, tables_dir, "post_log"))
    write_part(post_rejects(spark, tables_dir).where("reason = 'malformed'"), output_folder(posts, "decode-posts", output), "rejects")
    return posts.where(F.col("is_object")).select("partition", "offset", "created_at", "id", "text", "lang", "retweet", "user_id",
                        "screen_name", "followers_count", "friends_count")


def post_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of posts the sentiment job cannot process, with a reason."""
    return rejected(post_outcomes(read_log(spark, tables_dir, "post_log")))


def rejected(posts: DataFrame) -> DataFrame:
    return (posts.where(F.col("outcome").isin("malformed", "null_retweet", "null_lang"))
            .select("partition", "offset", F.col("outcome").alias("reason")))


def branch_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts labelled with the branch they take: english or other."""
    posts = post_outcomes(read_log(spark, tables_dir, "post_log")).where(F.col("outcome") == "accepted")
    branch = F.when(F.col("lang") == F.lit(ENGLISH), F.lit("english")).otherwise(F.lit("other"))
    return posts.select("partition", "offset", "id", branch.alias("branch"))


def translate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts with non-English text marked by the offline translator."""
    return accepted_posts(spark, tables_dir).select("partition", "offset", "id", "lang", "text")


def post_entity_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every accepted post after translation, with its position."""
    posts = accepted_posts(spark, tables_dir)
    return posts.select("partition", "offset", F.posexplode(tokens(F.col("text"))).alias("position", "token"))


def tracked_entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted post, the tracked coin tokens in token order, repeats kept."""
    posts = accepted_posts(spark, tables_dir)
    listed = F.filter(tokens(F.col("text")), lambda t: t.isin(TRACKED_ENTITIES))
    return (posts.select("partition", "offset", "id", listed.alias("entities"))
            .where(F.size("entities") > 0))


def entity_sentiment_offline(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Sentiment rows for tracked coins in original posts, offline backend.

    The rows go to the sentiment log, keyed by coin with the seven fields as
    JSON; posts that cannot be processed are written to ``rejects``.
    """
    posts = kept(post_outcomes(read_log(spark, tables_dir, "post_log")), "post-outcomes")
    place = ["partition", "offset", "position"]
    found = offline_sentiment(entity_mentions(translated(posts)), (*place, "posted_at"))
    folder = output_folder(found, "entity-sentiment", output)
    write_part(rejected(posts), folder, "rejects")
    return publish(found, folder, "entity-sentiment", F.col("entity"), at="posted_at", ties=place, extra=[*place, "posted_at"])


def export_sentiment_avro(spark: SparkSession, tables_dir: str, schema_id: int = SENTIMENT_SCHEMA_ID) -> DataFrame:
    """Sentiment rows as registry-framed Avro records."""
    rows = entity_sentiment_offline(spark, tables_dir)
    return rows.select("id", "entity", framed_avro(SENTIMENT_AVRO, schema_id).alias("payload"))


# ---------------------------------------------------------------- model backends

ModelFactory = Callable[[], Callable[[pd.DataFrame], pd.DataFrame]]


def with_model(df: DataFrame, make_model: ModelFactory, schema: T.StructType | str) -> DataFrame:
    """Run a caller's model over Arrow batches; the model is built once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            yield model(pdf)

    return df.mapInPandas(run, schema)


def translate_with_model(posts: DataFrame, make_translator: ModelFactory, target: str = ENGLISH) -> DataFrame:
    """Translate the text of posts not in ``target`` with a caller's model.

    Only rows that need translation go through Python; the translator gets a
    batch with ``text`` and ``lang`` and returns it with ``text`` replaced.
    """
    need = posts.where(F.col("lang") != F.lit(target))
    done = with_model(need, make_translator, need.schema)
    return posts.where(F.col("lang") == F.lit(target)).unionByName(done)


def sentiment_with_model(mentions: DataFrame, make_scorer: ModelFactory) -> DataFrame:
    """Score mentions with a caller's model, which returns its batch with the three score columns added."""
    scores = [T.StructField(c, T.DoubleType()) for c in SENTIMENT_COLUMNS[4:]]
    return with_model(mentions, make_scorer, T.StructType([*mentions.schema.fields, *scores]))
