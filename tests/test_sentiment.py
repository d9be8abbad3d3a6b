"""Sentiment: rejects, branches, offline translation, tokens and the continuous job."""

from __future__ import annotations

import os

from rillflow.plans import sentiment as S
from rillflow.streaming.sentiment import sentiment_table, start_sentiment_stream
from tests.compare import rows_of_spark
from tests.logs import write_log


def _post(i, text, lang="en", retweet=False, **extra):
    v = {"CreatedAt": 1577933872630 + i, "Id": 10000 + i, "Text": text, "Lang": lang, "Retweet": retweet,
         "User": {"Id": "7", "ScreenName": "s", "FollowersCount": "12", "FriendsCount": 3}}
    v.update(extra)
    return v


def _write(scratch):
    rows = [
        ("tweets", 0, 1, 1, None, _post(1, "Bitcoin and #ethereum #bit#coin")),
        ("tweets", 0, 2, 2, None, _post(2, "RT @a: bitcoin", retweet=True)),
        ("tweets", 0, 3, 3, None, _post(3, "bitcoin, BITCOIN  #bit#coin ethereum.")),
        ("tweets", 0, 4, 4, None, _post(4, "compro bitcoin", lang="es")),
        ("tweets", 0, 5, 5, None, _post(5, "bitcoin", lang="EN")),
        ("tweets", 0, 6, 6, None, _post(6, "bitcoin", retweet=None)),
        ("tweets", 0, 7, 7, None, _post(7, "bitcoin", lang=None)),
        ("tweets", 0, 8, 8, None, '{"CreatedAt": 1, "Text": "bitc'),
        ("tweets", 0, 9, 9, None, _post(9, "ethereum", lang=None, retweet=True)),
        ("tweets", 0, 9, 9, None, _post(9, "ethereum", lang=None, retweet=True)),
        ("tweets", 1, 1, 1, None, _post(1, "Bitcoin and #ethereum #bit#coin")),   # a producer re-send
    ]
    write_log(scratch, "post_log", rows)


def test_rejects_and_branches(spark, scratch):
    _write(scratch)
    rejects = {(r.offset, r.reason) for r in S.post_rejects(spark, scratch).collect()}
    assert rejects == {(6, "null_retweet"), (7, "null_lang"), (8, "malformed")}
    branches = {(r.partition, r.offset): r.branch for r in S.branch_by_language(spark, scratch).collect()}
    assert branches == {(0, 1): "english", (0, 3): "english", (0, 4): "other", (0, 5): "other", (1, 1): "english"}
    decoded = {r.offset: r for r in S.decode_posts(spark, scratch).collect() if r.partition == 0}
    assert 8 not in decoded and decoded[1].followers_count == 12 and decoded[1].friends_count == 3


def test_offline_translation_tokens_and_mentions(spark, scratch):
    _write(scratch)
    texts = {r.offset: r.text for r in S.translate_posts(spark, scratch).collect() if r.partition == 0}
    assert texts[4] == "Translated: compro bitcoin" and texts[5] == "Translated: bitcoin" and texts[1].startswith("Bit")
    mentions = {(r.partition, r.offset): r.entities for r in S.tracked_entity_mentions(spark, scratch).collect()}
    assert mentions[(0, 1)] == ["bitcoin", "ethereum", "bitcoin"]
    assert mentions[(0, 3)] == ["bitcoin", "bitcoin"]
    rows = S.entity_sentiment_offline(spark, scratch).collect()
    assert len(rows) == 3 + 2 + 1 + 1 + 3
    assert all(0.0 <= x < 1.0 for r in rows for x in (r.sentiment_score, r.sentiment_magnitude, r.salience))
    toks = [r.token for r in S.post_entity_tokens(spark, scratch).collect() if (r.partition, r.offset) == (0, 3)]
    assert sorted(toks) == sorted(["bitcoin,", "bitcoin", "", "bitcoin", "ethereum."])


def test_stream_equals_batch_as_a_multiset(spark, scratch, tables):
    state = os.path.join(scratch, "state")
    start_sentiment_stream(spark, tables, state)
    start_sentiment_stream(spark, tables, state)
    cols = ["created_at", "id", "entity", "text"]
    streamed = sentiment_table(spark, state).select(*cols)
    batch = S.entity_sentiment_offline(spark, tables).select(*cols)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
