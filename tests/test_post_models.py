"""Models of posts: held-out quality, caller-supplied models, hourly figures."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from rillflow.plans import post_models as M
from rillflow.plans import sentiment as S
from tests.logs import write_log


def _post(i, text, lang="en", user="7", at=0):
    # Posts made up for the tests.
    return {"CreatedAt": at, "Id": i, "Text": text, "Lang": lang, "Retweet": False, "User": {"Id": user}}


def test_models_hold_on_posts_they_have_not_seen(spark, tables):
    annotated = M.annotated_posts(spark, tables).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(4)))
    train, held_out = annotated.where("fold > 0"), annotated.where("fold = 0")

    translated = M.lexicon_translator(M.train_lexicon(train))(held_out).where("english IS NOT NULL")
    same = F.size(F.array_intersect(F.split("text", " "), F.split("english", " "))) / F.size(F.array_distinct(F.split("english", " ")))
    assert translated.agg(F.avg(same)).first()[0] > 0.85

    named = M.mood_scorer(M.train_mood(train))(M.coins_named(held_out.withColumn("text", F.coalesce("english", "text"))))
    noted = named.select("sentiment_score", F.explode("coins").alias("coin"), "entity").where("coin.entity = entity")
    assert noted.agg(F.corr("sentiment_score", "coin.score")).first()[0] > 0.6


def test_supplied_models_are_used(spark, scratch):
    write_log(scratch, "post_log", [("tweets", 0, 1, 1, None, _post(1, "compro bitcoin", "es")),
                                    ("tweets", 0, 2, 2, None, _post(2, "hold bitcoin and ethereum bitcoin"))])

    def upper_case():
        return lambda posts: posts.assign(text=posts["text"].str.replace("compro", "buy"))

    def by_length():
        return lambda named: pd.DataFrame(named.assign(sentiment_score=named["text"].str.len() / 100.0, sentiment_magnitude=0.5, salience=1.0))

    rows = M.entity_sentiment_model(spark, scratch, lambda posts: S.translate_with_model(posts, upper_case),
                                    lambda named: S.sentiment_with_model(named.drop("near", "salience"), by_length)).collect()
    assert sorted((r.offset, r.entity, r.text, r.sentiment_score) for r in rows) == [
        (1, "bitcoin", "buy bitcoin", 0.11), (2, "bitcoin", "hold bitcoin and ethereum bitcoin", 0.33),
        (2, "ethereum", "hold bitcoin and ethereum bitcoin", 0.33)]


def test_hourly_mood_counts_a_post_sent_again_once(spark, scratch):
    hour = 3_600_000
    write_log(scratch, "post_log", [
        ("tweets", 0, 1, 1, None, _post(1, "bitcoin up", at=5)), ("tweets", 0, 2, 2, None, _post(1, "bitcoin up", at=5)),
        ("tweets", 0, 3, 3, None, _post(None, "bitcoin up", user=7, at=hour - 1)), ("tweets", 0, 4, 4, None, _post(None, "bitcoin up", user="", at=6)),
        ("tweets", 0, 5, 5, None, _post(5, "bitcoin up", at=hour)), ("tweets", 0, 6, 6, None, _post(6, "bitcoin up", at=None))])
    spark.createDataFrame([], "partition long, offset long, english string, coins array<struct<entity: string, score: double>>").write.parquet(
        f"{scratch}/post_labels.parquet")
    rows = M.coin_sentiment_hourly(spark, scratch).select(F.unix_millis("hour_start").alias("at"), "entity", "posts", "authors", "mean_score").collect()
    assert sorted(map(tuple, rows)) == [(0, "bitcoin", 3, 1, 0.0), (hour, "bitcoin", 1, 1, 0.0)]
