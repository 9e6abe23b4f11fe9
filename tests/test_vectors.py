"""Vector loading, search and embedding: boundary cases, laws and recall."""

import pytest
from pyspark.sql import types as T
from roomwise.operators.vectors import cosine_top_k, parse_vector_lines, upsert
from roomwise.plans import vectors as jobs
from support import tables_dir

VEC = T.StructType([T.StructField("id", T.StringType()), T.StructField("values", T.ArrayType(T.DoubleType())),
                    T.StructField("metadata", T.MapType(T.StringType(), T.StringType()))])
SEARCH = T.StructType([T.StructField("request_id", T.LongType()),
                       T.StructField("vector", T.ArrayType(T.DoubleType()))])


def test_cosine_scores_and_zero_vector(spark):
    table = spark.createDataFrame([("a", [2.0, 0.0], {}), ("b", [0.0, 1.0], {}), ("c", [-1.0, 0.0], {}),
                                   ("z", [0.0, 0.0], {})], VEC)
    got = cosine_top_k(table, spark.createDataFrame([(1, [1.0, 0.0])], SEARCH), k=5, dimension=2).collect()
    assert [(r.rank, r.id, r.score) for r in got] == [(1, "a", 1.0), (2, "b", 0.0), (3, "c", -1.0)]


def test_ties_go_to_smaller_id(spark):
    table = spark.createDataFrame([(i, [1.0, 1.0, 1.0], {}) for i in ["d", "b", "a", "c"]], VEC)
    got = cosine_top_k(table, spark.createDataFrame([(1, [1.0, 1.0, 1.0])], SEARCH), k=2).collect()
    assert [r.id for r in got] == ["a", "b"]


def test_upsert_is_idempotent_and_keeps_later_vector(spark):
    old = spark.createDataFrame([("a", [1.0, 0.0, 0.0], {}), ("b", [0.0, 1.0, 0.0], {})], VEC)
    new = spark.createDataFrame([("a", [5.0, 5.0, 5.0], {"k": "v"})], VEC)
    once = upsert(old, new)
    twice = upsert(once, new)
    rows = {r.id: list(r.values) for r in twice.collect()}
    assert rows == {"a": [5.0, 5.0, 5.0], "b": [0.0, 1.0, 0.0]}
    assert twice.count() == once.count() == 2


def test_reasons_for_bad_lines(spark):
    lines = [
        ('{"ID": "x", "STREAM_VALUES": [1, 2, 3], "METADATA": {"A": "b"}}', None),
        ("   ", "invalid_json"), ('{"ID": "x", "STREAM', "invalid_json"), ("[1, 2, 3]", "invalid_json"),
        ('{"STREAM_VALUES": [1, 2, 3]}', "missing_id"), ('{"ID": 5, "STREAM_VALUES": [1, 2, 3]}', "missing_id"),
        ('{"ID": "x"}', "bad_values"), ('{"ID": "x", "STREAM_VALUES": null}', "bad_values"),
        ('{"ID": "x", "STREAM_VALUES": [1, null, 3]}', "bad_values"),
        ('{"ID": "x", "STREAM_VALUES": [1, 2, 3], "METADATA": [1]}', "bad_metadata"),
        ('{"ID": "x", "STREAM_VALUES": [1, 2]}', "wrong_dimension"),
        ('{"ID": "x", "STREAM_VALUES": [1, 2, 3, 4]}', "wrong_dimension"),
        ('  {"ID": "y", "STREAM_VALUES": [0, 0, 0]}  ', None),
    ]
    df = spark.createDataFrame([("f", i, t) for i, (t, _) in enumerate(lines)], "source_file string, line_no long, line string")
    got = {r.line_no: r.reason for r in parse_vector_lines(df).collect()}
    assert [got[i] for i in range(len(lines))] == [r for _, r in lines]


def test_load_without_valid_line_fails_and_writes_nothing(spark, tmp_path):
    df = spark.createDataFrame([("f", 1, "{bad")], "source_file string, line_no long, line string")
    with pytest.raises(ValueError):
        jobs.load_vector_lines(spark, parse_vector_lines(df), str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_load_refuses_table_of_another_dimension(spark, tmp_path):
    spark.createDataFrame([("a", [1.0, 2.0], {})], VEC).write.parquet(str(tmp_path / "old"))
    df = spark.createDataFrame([("f", 1, '{"ID": "x", "STREAM_VALUES": [1, 2, 3]}')],
                               "source_file string, line_no long, line string")
    with pytest.raises(ValueError):
        jobs.load_vector_lines(spark, parse_vector_lines(df), str(tmp_path / "new"), existing=str(tmp_path / "old"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approximate_search_recall(spark, folder):
    d = tables_dir(folder)
    exact = {}
    for r in jobs.cosine_top_k(spark, d).collect():
        exact.setdefault(r.request_id, set()).add(r.id)
    approx = {}
    rows = jobs.approx_cosine_top_k(spark, d).collect()
    for r in rows:
        approx.setdefault(r.request_id, []).append(r.id)
    assert all(len(v) == len(set(v)) for v in approx.values())
    recall = sum(len(exact[q] & set(approx.get(q, []))) / len(exact[q]) for q in exact) / len(exact)
    assert recall >= 0.9


def test_load_upserts_into_an_existing_table(spark, tmp_path):
    spark.createDataFrame([("a", [1.0, 2.0, 3.0], {}), ("c", [0.0, 0.0, 1.0], {})], VEC).write.parquet(
        str(tmp_path / "v1"))
    lines = [("f1", 1, '{"ID": "a", "STREAM_VALUES": [9, 9, 9], "METADATA": {"K": 1}}'),
             ("f1", 2, '{"ID": "b", "STREAM_VALUES": [1, 1, 1]}'),
             ("f2", 1, '{"ID": "a", "STREAM_VALUES": [7, 7, 7]}'),
             ("f2", 2, "{not json")]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    table = jobs.load_vector_lines(spark, parse_vector_lines(df), str(tmp_path / "v2"), existing=str(tmp_path / "v1"),
                                   rejects_path=str(tmp_path / "rejects"))
    got = {r.id: (list(r.values), dict(r.metadata)) for r in table.collect()}
    assert got == {"a": ([7.0, 7.0, 7.0], {}), "b": ([1.0, 1.0, 1.0], {}), "c": ([0.0, 0.0, 1.0], {})}
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r.source_file, r.line_no, r.reason) for r in rejects] == [("f2", 2, "invalid_json")]


def test_compaction_keeps_the_newest_row_of_each_id(spark):
    from roomwise.plans.vectors import vector_table_compaction

    folder = tables_dir("odd")
    best, count = {}, {}
    for r in spark.read.parquet(f"{folder}/vector_log.parquet").collect():
        key = (r.published_at, r.kafka_partition, r.kafka_offset)
        count[r.id] = count.get(r.id, 0) + 1
        if r.id not in best or key > best[r.id][0]:
            best[r.id] = key, r
    want = {i: (r["values"], {k: v for k, v in (r.metadata.asDict() if r.metadata else {}).items() if v is not None},
                r.published_at, count[i]) for i, (_, r) in best.items()}
    got = {r.id: (r["values"], r.metadata, r.published_at, r.log_rows)
           for r in vector_table_compaction(spark, folder).collect()}
    assert got == want
