"""Stored text indexes of readings: refreshing, and answering questions from them."""

import re

import pytest

from roomwise.plans import places
from support import tables_dir


def test_search_equals_a_score_of_every_entry(spark, tmp_path):
    from pyspark.sql import functions as F

    from roomwise.operators.reading_index import SETTINGS, place_text, search_index, text_terms, write_index

    d = tables_dir("odd")
    described = place_text(places.city_enriched(spark, d))
    write_index(described, str(tmp_path / "index"))
    asked = ["temperature sensors in boston", "33.79 and -118.4", "", None, "nothing of this", "motion motion 1", "humidity 42.36"]
    questions = spark.createDataFrame(list(enumerate(asked)), "request_id long, query_text string").unionByName(
        spark.read.parquet(f"{d}/search_requests.parquet").select((F.col("request_id") + 100).alias("request_id"), "query_text"))
    weight, decimals = SETTINGS["number_weight"], SETTINGS["decimals"]

    def vector(text):
        words, numbers = text_terms(text, decimals)
        v = {t: 1.0 for t in words} | {t: weight for t in numbers}
        return {t: w / sum(x * x for x in v.values()) ** 0.5 for t, w in v.items()}

    entries = {r.id: vector(r.text) for r in described.groupBy("id").agg(
        F.max(F.struct("text", "sensor_type", "city")).alias("e")).select("id", "e.text").collect()}
    got = {}
    for r in search_index(questions, str(tmp_path / "index")).collect():
        got.setdefault(r.request_id, []).append((r["rank"], r.id, r.score))
    for request, text in questions.collect():
        q = vector(text)
        scores = sorted((-round(sum(w * e.get(t, 0) for t, w in q.items()), 12), i) for i, e in entries.items())[:5]
        mine = sorted(got[request])
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert [r[2] for r in mine] == pytest.approx([-s for s, _ in scores], abs=1e-11)
        if len({s for s, _ in scores}) == 1:
            assert [r[1] for r in mine] == [i for _, i in scores]


def test_terms_are_words_and_the_leading_digits_of_numbers():
    from roomwise.operators.reading_index import text_terms

    assert text_terms("CO2_sensor Édgar 33.791638 -118.5 7 12b3", 3) == (
        ["12b3", "co2_sensor", "édgar"], ["33", "33.7", "33.79", "33.791", "-118", "-118.5", "7"])
    assert text_terms(None, 4) == ([], [])


def _made_up_readings(spark, n, loaded, value):
    """``n`` invented readings, one per sensor, all loaded at the same time."""
    from pyspark.sql import functions as F

    from roomwise.schemas import RAW_SCHEMA

    known = {"sensor_id": F.concat(F.lit("s"), F.col("id")), "sensor_type": F.lit("light"), "value": value,
             "timestamp": F.lit("2026-03-01 10:00:00"), "latitude": F.col("id") / 7, "loaded_at": F.lit(loaded)}
    return spark.range(n).select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields))
