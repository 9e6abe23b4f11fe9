"""Message decoding against an independent strict decoder, boundary cases and round trips."""

import datetime as dt
import decimal
import json
import re

import pytest

from roomwise.operators.messages import classify_messages, decode_messages, reject_messages, to_messages
from roomwise.plans import messages as jobs
from roomwise.schemas import MESSAGE_SCHEMA
from support import assert_same_rows, norm_row, spark_rows, tables_dir

DEFAULTS = {"city": "Unknown", "state": "Unknown", "device_model": "Unknown", "manufacturer": "Unknown",
            "weather_conditions": "Unknown", "firmware_version": "v1.0"}
STRINGS = ["sensor_id", "sensor_type", "city", "state", "device_model", "manufacturer", "firmware_version",
           "weather_conditions"]
NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def strict_loads(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant,
                      parse_float=decimal.Decimal)


def as_double(x):
    if x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, str):
        return float(x) if NUMBER.match(x) else None
    return float(x)


def brute_force(rows):
    accepted, rejected = {}, {}
    for p, o, _, text, _ in rows:
        key = (p, o)
        try:
            d = strict_loads(text) if text else None
        except ValueError:
            d = None
        if d is None and not (text and text.strip() == "null"):
            rejected[key] = (p, o, text, "malformed")
            continue
        if not isinstance(d, dict):
            rejected[key] = (p, o, text, "not_object")
            continue
        ts = d.get("timestamp")
        if "sensor_id" not in d:
            rejected[key] = (p, o, text, "missing_sensor_id")
        elif "sensor_type" not in d:
            rejected[key] = (p, o, text, "missing_sensor_type")
        elif isinstance(ts, bool) or not isinstance(ts, (int, decimal.Decimal)):
            rejected[key] = (p, o, text, "missing_timestamp")
        else:
            micros = int((decimal.Decimal(float(ts)) * 10 ** 6).to_integral_value(decimal.ROUND_HALF_EVEN))
            out = {}
            for f in STRINGS:
                if f not in d:
                    out[f] = DEFAULTS.get(f)
                else:
                    out[f] = None if d[f] is None else str(d[f])
            for f in ["latitude", "longitude", "energy_usage", "duration", "severity"]:
                out[f] = as_double(d.get(f))
            v = d.get("value")
            out["value"] = (float(v) if NUMBER.match(v) else None) if isinstance(v, str) else as_double(v)
            out["timestamp"] = EPOCH + dt.timedelta(microseconds=micros)
            accepted[key] = (p, o, out["sensor_id"], out["sensor_type"], out["value"], out["timestamp"],
                             out["latitude"], out["longitude"], out["city"], out["state"], out["device_model"],
                             out["manufacturer"], out["firmware_version"], out["energy_usage"],
                             out["weather_conditions"], out["duration"], out["severity"])
    return list(accepted.values()), list(rejected.values())


def _messages(spark, folder):
    return spark.read.parquet(f"{tables_dir(folder)}/reading_messages.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_and_reject_match_strict_decoder(spark, folder):
    msgs = _messages(spark, folder)
    acc, rej = brute_force(msgs.collect())
    assert_same_rows([norm_row(r) for r in decode_messages(msgs).collect()], acc)
    assert_same_rows([norm_row(r) for r in reject_messages(msgs).collect()], rej)


def test_decode_and_reject_partition_all_records(spark):
    msgs = _messages(spark, "odd")
    keys = {(r[0], r[1]) for r in msgs.select("kafka_partition", "kafka_offset").distinct().collect()}
    acc = {(r[0], r[1]) for r in decode_messages(msgs).select("kafka_partition", "kafka_offset").collect()}
    rej = {(r[0], r[1]) for r in reject_messages(msgs).select("kafka_partition", "kafka_offset").collect()}
    assert not acc & rej
    assert acc | rej == keys


def _one(spark, texts):
    rows = [(0, i, None, t, dt.datetime(2026, 3, 1)) for i, t in enumerate(texts)]
    return classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("kafka_offset").collect()


def test_boundary_values(spark):
    base = '"sensor_id": "s", "sensor_type": "t", "timestamp": 1.5'
    rows = _one(spark, [
        "{" + base + ', "value": true}', "{" + base + ', "value": false}', "{" + base + ', "value": 3}',
        "{" + base + "}", "{" + base + ', "value": "7.5"}', "{" + base + ', "value": "abc"}',
        "{" + base + ', "city": null}', "{bad", "", "[1]", '{"sensor_type": "t", "timestamp": 1}',
        '{"sensor_id": "s", "sensor_type": "t", "timestamp": null}', '{"a": 1, "a": 2}',
        '{"sensor_id": "s", "sensor_type": "t", "timestamp": NaN}',
        '{"sensor_id": "s", "sensor_type": "t", "timestamp": 1772323618.6309575}',
        '{"sensor_id": "s", "sensor_type": "t", "timestamp": 1772419767.9903545}',
    ])
    assert [r.value for r in rows[:6]] == [1.0, 0.0, 3.0, None, 7.5, None]
    assert rows[3].city == "Unknown" and rows[3].firmware_version == "v1.0" and rows[6].city is None
    assert [r.reason for r in rows[7:14]] == ["malformed", "malformed", "not_object", "missing_sensor_id",
                                             "missing_timestamp", "malformed", "malformed"]
    # The exact value of the double decides; a product of doubles would round before.
    assert rows[14].timestamp == EPOCH + dt.timedelta(microseconds=1772323618630958)
    assert rows[15].timestamp == EPOCH + dt.timedelta(microseconds=1772419767990355)


def test_nothing_may_follow_the_message(spark):
    whole = '{"sensor_id": "s", "sensor_type": "t", "timestamp": 1}'
    rows = _one(spark, [whole, f" {whole}\n", f"{whole} xyz", whole * 2, f"{whole},{whole}", f"{whole}]", f"{whole},1]"])
    assert [r.reason for r in rows] == [None, None] + ["malformed"] * 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publish_round_trips_through_decode(spark, folder):
    readings = spark.read.parquet(f"{tables_dir(folder)}/sensor_readings.parquet")
    from pyspark.sql import functions as F
    msgs = to_messages(readings)
    assert msgs.count() == readings.count()
    keyed = msgs.select(F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                        "msg_key", "msg_value", F.lit(None).cast("timestamp_ntz").alias("published_at"))
    decoded = decode_messages(keyed).drop("kafka_partition", "kafka_offset")
    cols = decoded.columns
    assert_same_rows([norm_row(r) for r in decoded.collect()],
                     [tuple(r) for r in readings.select(*cols).collect()])


def test_landing_replay_replaces_batch(spark):
    folder = tables_dir("sf0.001")
    msgs = _messages(spark, "sf0.001")
    landing = jobs.fresh_folder(spark, "landing-test")
    decoded = decode_messages(msgs)
    jobs.land_batch(decoded, landing, 7)
    jobs.land_batch(decoded, landing, 7)
    back = jobs.read_landing(spark, landing)
    assert back.count() == decoded.count()
    assert back.select("kafka_partition", "kafka_offset").distinct().count() == back.count()
    assert folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_reads_back_the_decoded_records_with_their_date(spark, folder):
    landed = jobs.parquet_landing(spark, tables_dir(folder))
    acc, _ = brute_force(_messages(spark, folder).collect())
    expected = [r + (r[5].date(),) for r in acc]
    assert_same_rows([norm_row(r) for r in landed.collect()], expected)


def test_hourly_batches_hold_every_accepted_message_once(spark):
    folder = tables_dir("odd")
    landed = jobs.hourly_batch_landing(spark, folder)
    assert_same_rows(spark_rows(landed.drop("event_date", "batch_label")),
                     [tuple(r) for r in jobs.decode_messages(spark, folder).collect()])
    published = {(r.kafka_partition, r.kafka_offset): r.published_at
                 for r in spark.read.parquet(f"{folder}/reading_messages.parquet").collect()}
    for r in landed.collect():
        end = published[r.kafka_partition, r.kafka_offset].replace(minute=0, second=0, microsecond=0)
        assert r.batch_label == (end + dt.timedelta(hours=1)).strftime("%Y%m%d_%H%M%S")
        assert r.event_date == r.timestamp.date()


def test_landing_an_hour_again_replaces_its_batch_only(spark, tmp_path):
    # Messages made up for this test.
    def message(offset, hour, value):
        return (0, offset, "s", f'{{"sensor_id": "s", "sensor_type": "light", "timestamp": 1772330000, "value": {value}}}',
                dt.datetime(2026, 3, 1, hour, 59, 59))

    make = lambda *rows: spark.createDataFrame(rows, MESSAGE_SCHEMA)
    path = str(tmp_path / "landing")
    jobs.land_hourly_batches(make(message(1, 0, 1), message(2, 0, 2), message(3, 1, 3)), path)
    jobs.land_hourly_batches(make(message(1, 0, 9)), path)
    found = spark.read.parquet(path).select("kafka_offset", "value", "batch_label").collect()
    assert sorted(map(tuple, found)) == [(1, 9.0, "20260301_010000"), (3, 3.0, "20260301_020000")]
