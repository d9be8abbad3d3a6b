"""Column functions: hashing, text measures, instants, tokens, JSON and Avro framing."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillflow.functions.avro import decode_framed, framed_avro
from rillflow.functions.hashing import key_hash_partition, murmur2
from rillflow.functions.json import decode_json, is_json_object
from rillflow.functions.text import code_points, tokens, utf16_length
from rillflow.functions.time import format_instant_millis, parse_instant
from rillflow.plans.records import route


def test_murmur2_matches_producer_hash(spark):
    df = spark.createDataFrame([("21",), ("foobar",)], "k string")
    got = {r.k: r.h for r in df.select("k", murmur2(F.encode("k", "UTF-8")).alias("h")).collect()}
    assert got == {"21": -973932308, "foobar": -790332482}


def test_routing_pins_one_key_and_hashes_the_rest(spark):
    keys = ["Pangyo", "seoul", "1", "4", "6", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.p for r in df.select("k", route(F.encode("k", "UTF-8")).alias("p")).collect()}
    assert got["Pangyo"] == 0 and got["seoul"] == 0 and got["1"] == 3 and got["4"] == 1 and got["6"] == 2
    plain = df.select("k", key_hash_partition(F.encode("k", "UTF-8"), 4).alias("p")).collect()
    assert {r.k: r.p for r in plain}["Pangyo"] == 3


def test_lengths_in_utf16_units_and_code_points(spark):
    rows = [("abcde",), ("abcdef",), ("\U0001F600" * 3,), ("é",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [(r.u, r.c) for r in df.select(utf16_length(F.col("v")).alias("u"), code_points(F.col("v")).alias("c")).collect()]
    assert got == [(5, 5), (6, 6), (6, 3), (1, 1), (None, None)]


def test_instants_parse_and_render_canonically(spark):
    rows = [("2025-02-05T08:50:39.189Z",), ("2025-02-05T08:50:39Z",), ("2025-02-05T08:50:39.100Z",),
            ("2025-02-05 08:50:39",), ("2025-02-05T08:50:39+01:00",), ("junk",)]
    df = spark.createDataFrame(rows, "t string").select(F.unix_millis(parse_instant(F.col("t"))).alias("ms"))
    df = df.withColumn("c", format_instant_millis(F.col("ms")))
    got = [(r.ms, r.c) for r in df.collect()]
    assert got[0] == (1738745439189, "2025-02-05T08:50:39.189Z")
    assert got[1] == (1738745439000, "2025-02-05T08:50:39Z")
    assert got[2] == (1738745439100, "2025-02-05T08:50:39.100Z")
    assert got[3:] == [(None, None)] * 3


def test_tokens_keep_punctuation_empties_and_repeats(spark):
    df = spark.createDataFrame([("bitcoin, BITCOIN  #bit#coin ethereum.",)], "t string")
    assert df.select(tokens(F.col("t")).alias("x")).first().x == ["bitcoin,", "bitcoin", "", "bitcoin", "ethereum."]


def test_json_decoding_is_lenient_about_numbers_and_strict_about_objects(spark):
    rows = [('{"score": "1000", "player_id": 2}',), ('{"score": 10',), ('[1]',), ('{"score": -0.0, "x": 1}',),
            (None,)]
    df = spark.createDataFrame(rows, "v string")
    d = decode_json(F.col("v"), {"score": "double", "player_id": "bigint"})
    got = [(r.o, r.s, r.p) for r in df.select(is_json_object(F.col("v")).alias("o"), d["score"].alias("s"),
                                              d["player_id"].alias("p")).collect()]
    assert got[0] == (True, 1000.0, 2)
    assert got[1][0] is False and got[2][0] is False and got[4][0] is False
    assert got[3][0] is True and got[3][1] == 0.0


def test_framed_avro_round_trip(spark):
    fields = [("created_at", "long"), ("id", "long"), ("entity", "string"), ("text", "string"),
              ("s", "double"), ("m", "double"), ("sal", "double")]
    rows = [(1577933872630, -5, "bitcoin", "Translated: ünï 😀", 0.25, 0.0, 0.999)]
    df = spark.createDataFrame(rows, "created_at long, id long, entity string, text string, s double, m double, sal double")
    payload = df.select(framed_avro(fields, 1).alias("p")).first().p
    schema_id, values = decode_framed(bytes(payload), [k for _, k in fields])
    assert schema_id == 1 and payload[:5] == b"\x00\x00\x00\x00\x01"
    assert tuple(values) == rows[0]


def test_framed_avro_next_to_nulls(spark):
    fields = [("id", "long"), ("s", "double")]
    df = spark.createDataFrame([(2 ** 53 + 1, 0.5), (None, 0.5), (7, None)], "id long, s double").coalesce(1)
    payloads = [r.p for r in df.select(framed_avro(fields, 1).alias("p")).collect()]
    assert decode_framed(bytes(payloads[0]), ["long", "double"]) == (1, [2 ** 53 + 1, 0.5])
    assert payloads[1:] == [None, None]


def test_texts_are_parsed_once(spark):
    from rillflow.functions.json import with_json

    df = spark.createDataFrame([('{"score": "3", "user": "{\\"id\\": 4}"}',), ("{cut",), (None,)], "v string")
    typed = with_json(df, F.col("v"), {"score": "double", "user": {"id": "bigint"}}).where("json._is_object AND json.score > 1")
    assert [(r.json.score, r.json.user.id) for r in typed.collect()] == [(3.0, 4)]
    plan = typed.select("json.score")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
