"""Every pipeline stage on a few documents made up for the tests, with null, empty and repeated ones."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu pa du".split()


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of 60 words; every third labelled one is toxic, told by an invented word."""
    rng = random.Random(21)
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [prose(rng, 60) for _ in range(600)]
    texts = [t if i % 3 else f"{t[:150]} grumblefoo {t[150:]} grumblefoo" for i, t in enumerate(texts)]
    rows = [(i, t, "aa", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(0, prose(random.Random(22), 30)), (1, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def odd(spark, *more):
    """Clean documents, a repeated row, a null and an empty text, and rows of the test's own."""
    rng = random.Random(23)
    rows = [(i, prose(rng, 60), "aa", "s", 1) for i in range(1000, 1040)]
    return spark.createDataFrame(rows + [rows[0], (1100, None, "aa", None, None), (1101, "", None, "s", 0), *more], DOCS)


def ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def gone_after(stage, spark, tables, *more):
    """Ids of the odd documents that a stage takes away; what it keeps is unchanged."""
    docs = odd(spark, *more)
    left = stage(spark, docs, tables)
    assert left.columns == docs.columns and left.exceptAll(docs).count() == 0
    assert stage(spark, docs.limit(0), tables).count() == 0
    gone = ids(docs)
    for i in ids(left):
        gone.remove(i)
    return gone


def test_texts_in_no_known_language_go(spark, tables):
    assert gone_after(pipeline.keep_known_languages, spark, tables, (1, "漢字仮名交文章" * 20, None, None, 1)) == [1]


def test_toxic_texts_go(spark, tables):
    toxic = f"{prose(random.Random(24), 30)} grumblefoo {prose(random.Random(25), 30)} grumblefoo"
    # The words are learned from the labelled documents among those given.
    labelled = spark.read.parquet(f"{tables}/documents.parquet")
    docs = labelled.union(odd(spark, (2000, toxic, "aa", "s", 1)))
    left = pipeline.drop_toxic(spark, docs, tables)
    assert left.columns == docs.columns and left.exceptAll(docs).count() == 0
    assert ids(left) == [i for i in ids(docs) if i != 2000 and (i >= 600 or i % 3)]
    assert gone_after(pipeline.drop_toxic, spark, tables) == []


def test_one_of_each_group_of_near_copies_stays(spark, tables):
    text = prose(random.Random(26), 400)
    near = text.rsplit(" ", 1)[0] + " other"
    # The null and the empty text are copies of each other; rows of one document stay together.
    assert gone_after(pipeline.keep_one_of_near_duplicates, spark, tables, (1, text, "aa", "s", 1), (2, near, "aa", "s", 1),
                (3, text.upper(), None, None, None)) == [2, 3, 1101]


def test_benchmark_passages_go(spark, tables):
    leak = f"{prose(random.Random(27), 40)} {prose(random.Random(22), 30)} {prose(random.Random(28), 40)}"
    assert gone_after(pipeline.drop_benchmark_leaks, spark, tables, (1, leak, "aa", "s", 1)) == [1]


def test_the_mix_takes_whole_copies_up_to_the_target(spark, tables):
    docs = odd(spark)
    mixed = pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == [*docs.columns, "copies", "taken"]
    rows = mixed.collect()
    assert rows and all(r["copies"] > 0 and r["taken"] == r["copies"] * len((r["text"] or "").split()) for r in rows)
    assert pipeline.mix_sources(spark, docs.limit(0), tables).count() == 0


def test_all_stages_in_turn(spark, tables):
    result = pipeline.run(spark, tables)
    left = ids(result)
    assert left and not any(i % 3 == 0 for i in left)
