"""Document statistics against a plain count, and the trees on texts made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomwise.llm import quality_rules
from roomwise.llm.quality_rules import COUNTS, FEATURES, BoostedTrees, apply_quality_rules, repeated_words, word_numbers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS, LABELS = "doc_id long, text string, score string, kept string", "doc_id long, quality int, text string"


def counted(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def sample_texts():
    rng = random.Random(1)
    words = "one two three café 漢字 #tag a|b <p> 5% X&Y naïve space".split(" ")
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30, "x\n" * 9]
    texts += ["".join(rng.choice(words) + rng.choice(" \n\t\x0b") for _ in range(rng.randrange(120))) for _ in range(40)]
    phrase = " ".join(rng.choice(words) for _ in range(11))
    return texts + [f"{phrase} {i} {phrase}\n{phrase}" for i in range(3)]


def test_statistics_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "PIECE", 40)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(sample_texts())]
    got = apply_quality_rules(spark.createDataFrame(rows + rows[:3], DOCS), spark.createDataFrame([], LABELS),
                              F.lit(True)).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        want = counted(rows[r["doc_id"]][1])
        assert tuple(r[c] for c in COUNTS) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        # Without labels only the fixed rules reject.
        assert r["kept"] == (not r["base_failed"])


def test_repeated_words_in_a_long_text():
    text = b" ".join(b"w%d" % (i % 50_000) for i in range(100_010))
    assert repeated_words(word_numbers(text)).sum() == 100_010


def test_trees_are_monotone_where_asked():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 3000) > 0.7).astype(float)
    free, bound = (BoostedTrees(x, y, np.array([d, 0, 0])) for d in (0, -1))
    assert ((free.probability(x) > 0.5) == y).mean() > 0.9
    line = np.tile(rng.random((50, 1, 3)), (1, 200, 1))
    line[:, :, 0] = np.linspace(0, 1, 200)
    along = lambda model: np.diff(model.probability(line.reshape(-1, 3)).reshape(50, 200), axis=1)
    assert along(bound).max() <= 1e-12 < along(free).max()


def test_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(3)
    x, y = rng.random((500, 4)), (rng.random(500) < 0.4).astype(float)
    model = BoostedTrees(x, y, np.zeros(4), trees=7)

    def walk(row):
        score = model.base
        for feature, cut, leaf in zip(model.feature, model.cut, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > cut[node])
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))

    assert np.allclose(model.probability(x), [walk(row) for row in x])


@pytest.mark.parametrize("y", [[], [1.0, 1.0]])
def test_trees_without_both_labels_are_neutral(y):
    model = BoostedTrees(np.zeros((len(y), len(FEATURES))), np.array(y), np.zeros(len(FEATURES)))
    assert len(set(model.probability(np.random.default_rng(4).random((9, len(FEATURES)))))) == 1


def test_rules_learn_what_labels_mark_and_keep_the_rest(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(3000)]
    # Made-up junk: symbols between the words.
    texts = [(i, "".join(rng.choice(words) + (" | " if i % 4 == 0 else " ") for _ in range(80)), "", "")
             for i in range(600)]
    labels = [(i, int(i % 4 != 0), "clash") for i in range(0, 600)]
    got = apply_quality_rules(spark.createDataFrame(texts, DOCS), spark.createDataFrame(labels, LABELS),
                              F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) and not r["base_failed"] for r in got)
