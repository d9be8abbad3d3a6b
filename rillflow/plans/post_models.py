"""Translation and mood of posts, from models trained on annotated posts.

``post_labels`` holds annotators' notes on some posts: the English wording and
the mood towards each coin.  Two small models are trained on them:

* a word lexicon per language, for translation: each word becomes the English
  word that most annotators wrote in its place;
* a linear regression over the words near a coin's name, for its mood.

A caller with a better model passes it as ``translator`` or ``scorer``: a
function from DataFrame to DataFrame, for instance one that wraps
:func:`~rillflow.plans.sentiment.translate_with_model`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import tokens
from rillflow.plans.sentiment import ENGLISH, TRACKED_ENTITIES, post_outcomes
from rillflow.sources.logs import read_log, read_table

Model = Callable[[DataFrame], DataFrame]
POST = ["partition", "offset"]
# A coin's mood is read from this many words on each side of its name.
REACH = 4


def original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that the sentiment job accepts, in their own language."""
    return post_outcomes(read_log(spark, tables_dir, "post_log")).where(F.col("outcome") == "accepted")


def annotated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with the annotators' ``english`` wording and ``coins``."""
    return original_posts(spark, tables_dir).join(read_table(spark, tables_dir, "post_labels"), POST)


# ---------------------------------------------------------------- translation

def _words(text: Column) -> Column:
    return F.split(text, " ", -1)


def train_lexicon(annotated: DataFrame) -> DataFrame:
    """``lang, word, english``, learnt from posts whose wording has as many words as the post."""
    aligned = annotated.where(F.size(_words(F.col("text"))) == F.size(_words(F.col("english"))))
    pairs = aligned.select("lang", F.explode(F.arrays_zip(_words(F.col("text")).alias("word"), _words(F.col("english")).alias("english"))).alias("pair"))
    counts = pairs.groupBy("lang", "pair.word", "pair.english").count()
    return counts.groupBy("lang", "word").agg(F.max_by("english", F.struct("count", "english")).alias("english"))


def lexicon_translator(lexicon: DataFrame) -> Model:
    """Translates word by word; words that the lexicon lacks stay as they are."""

    def translate(posts: DataFrame) -> DataFrame:
        words = posts.where(F.col("lang") != ENGLISH).select(*POST, "lang", F.posexplode(_words(F.col("text"))).alias("position", "word"))
        found = words.join(lexicon, ["lang", "word"], "left").select(*POST, F.struct("position", F.coalesce("english", "word").alias("word")).alias("word"))
        texts = found.groupBy(*POST).agg(F.array_join(F.sort_array(F.collect_list("word"))["word"], " ").alias("translation"))
        return (posts.join(texts, POST, "left").withColumn("text", F.coalesce("translation", "text")).drop("translation"))

    return translate


def english_posts(spark: SparkSession, tables_dir: str, translator: Model | None = None) -> DataFrame:
    """Accepted posts with their text in English."""
    translator = translator or lexicon_translator(train_lexicon(annotated_posts(spark, tables_dir)))
    return translator(original_posts(spark, tables_dir))


def translate_posts_model(spark: SparkSession, tables_dir: str, translator: Model | None = None) -> DataFrame:
    """Accepted posts in English, translated by a trained model."""
    return english_posts(spark, tables_dir, translator).select(*POST, "id", "lang", "text")


# ---------------------------------------------------------------- mood

def coins_named(posts: DataFrame) -> DataFrame:
    """One row per post and tracked coin that it names, with ``near``: the words around all its mentions."""
    coins = F.array_intersect(F.array(*map(F.lit, TRACKED_ENTITIES)), tokens(F.col("text")))
    named = posts.withColumn("words", tokens(F.col("text"))).withColumn("entity", F.explode(coins))

    def around(word: Column, i: Column) -> Column:
        first = F.greatest(i + 1 - REACH, F.lit(1))
        return F.when(word == F.col("entity"), F.slice("words", first, i + 2 + REACH - first)).otherwise(F.array().cast("array<string>"))

    near = F.flatten(F.transform("words", around))
    mentions = F.size(F.filter("words", lambda w: w == F.col("entity")))
    tracked = F.size(F.filter("words", lambda w: w.isin(TRACKED_ENTITIES)))
    return named.withColumn("near", near).withColumn("salience", mentions / tracked).drop("words")


def train_mood(annotated: DataFrame) -> PipelineModel:
    """A regression from the words near a coin to the annotators' mood towards it."""
    named = coins_named(annotated.withColumn("text", F.coalesce("english", "text")))
    mood = F.filter("coins", lambda c: c["entity"] == F.col("entity"))
    scored = named.select("near", F.get(mood, F.lit(0))["score"].alias("mood")).where("mood IS NOT NULL")
    # A coin with nothing said about it is neutral; this also gives a model where no post has notes.
    neutral = scored.sparkSession.createDataFrame([([], 0.0)], "near array<string>, mood double")
    counts = HashingTF(inputCol="near", outputCol="features", numFeatures=1 << 14)
    regression = LinearRegression(featuresCol="features", labelCol="mood", regParam=0.1, solver="l-bfgs")
    return PipelineModel([counts, regression.fit(counts.transform(scored.unionByName(neutral)))])


def mood_scorer(model: PipelineModel) -> Model:
    """Adds ``sentiment_score`` from -1 to 1 and its strength as ``sentiment_magnitude``."""

    def score(named: DataFrame) -> DataFrame:
        mood = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction")))
        return model.transform(named).withColumn("sentiment_score", mood).withColumn("sentiment_magnitude", F.abs(mood))

    return score


def entity_sentiment_model(spark: SparkSession, tables_dir: str, translator: Model | None = None, scorer: Model | None = None) -> DataFrame:
    """Mood towards each tracked coin that an accepted post names, one row per post and coin."""
    scorer = scorer or mood_scorer(train_mood(annotated_posts(spark, tables_dir)))
    scored = scorer(coins_named(english_posts(spark, tables_dir, translator)))
    return scored.select(*POST, "created_at", "id", "user_id", "entity", "text", "sentiment_score", "sentiment_magnitude", "salience")


def coin_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean mood of each coin per hour, with the posts and authors behind it; a post sent again counts once."""
    rows = entity_sentiment_model(spark, tables_dir).where("created_at IS NOT NULL")
    place = F.struct(*POST)
    posts = rows.groupBy("id", "entity", F.when(F.col("id").isNull(), place).alias("unnamed")).agg(
        F.min_by(F.struct("created_at", "user_id", "sentiment_score"), place).alias("post"))
    hour = F.timestamp_millis(F.col("post.created_at") - F.pmod("post.created_at", F.lit(3_600_000)))
    author = F.when(F.col("post.user_id") != "", F.col("post.user_id"))
    return posts.groupBy(hour.alias("hour_start"), "entity").agg(
        F.count("*").alias("posts"), F.count_distinct(author).alias("authors"), F.avg("post.sentiment_score").alias("mean_score"))
