"""Language identification by Bayesian fusion of text, declared language, address and host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import saved, text_slices, utf8_texts

UNKNOWN = "und"
# Expected training documents per language.
SAMPLE = 600
CELLS = 1 << 16
# Bytes of a text that are counted at once.
PIECE = 1 << 20
# What every cell counts for before any text is seen.
FLOOR = 0.02
# Neighbouring letter triples say much the same, so their evidence counts in part.
TEXT_WEIGHT = 0.2
# How often a declared language agrees with the text's language.
DECLARED_RIGHT = 0.9
# Documents that the wider group counts for in a host's prior, and all documents for in that of an address ending.
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5

# Digits and ASCII signs belong to no language.
_SIGNS = bytes(c for c in range(33, 128) if not chr(c).isalpha())


def triples(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all runs of three bytes of the ASCII-lower-cased text without digits and signs, and their counts."""
    text = text.lower().translate(None, _SIGNS)
    total = np.zeros(CELLS, np.int64) if len(text) > PIECE else None
    for at in range(0, max(1, len(text) - 2), PIECE):
        codes = np.frombuffer(text[at:at + PIECE + 2], np.uint8).astype(np.uint32)
        cells = (codes[:-2] * 7919 + codes[1:-1] * 263 + codes[2:]) & (CELLS - 1)
        if total is None:
            return np.unique(cells, return_counts=True)
        total += np.bincount(cells, minlength=CELLS)
    return np.flatnonzero(total), total[total > 0]


class TextModel:
    """Letter-triple likelihoods per language; the last language is the unknown one, where all triples are alike.

    ``place``, ``cell`` and ``count`` list the triples seen in each language's training
    texts, so a language takes as much room as its texts have different triples.
    ``complete`` marks the languages whose every document was a training text.
    """

    def __init__(self, languages: list[str], complete: np.ndarray, place: np.ndarray, cell: np.ndarray,
                 count: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        self.number = {x: i for i, x in enumerate(languages)}
        self.complete = complete
        order = np.lexsort((place, cell))
        self.place, self.count = place[order].astype(np.int32), count[order].astype(np.float64)
        self.starts = np.searchsorted(cell[order], np.arange(CELLS + 1))
        self.sizes = np.bincount(place, count, len(languages)) + FLOOR * CELLS

    def log_likelihoods(self, text: bytes, declared: str | None) -> tuple[int, list[float]]:
        """The language that explains the text best (-1 for none), and the text's log-likelihood in each.

        A training text is judged by the other texts of its language.  A text speaks
        against its declared language only by being likelier in another known one.
        """
        cells, own = triples(text)
        n = int(own.sum())
        first, last = self.starts[cells], self.starts[cells + 1]
        which = np.repeat(np.arange(len(cells)), last - first)
        at = np.arange(len(which)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
        place, count, sizes = self.place[at], self.count[at], self.sizes
        i = self.number.get(declared, -1)
        if i >= 0 and self.complete[i]:
            count = np.where(place == i, np.maximum(count - own[which], 0), count)
            sizes = sizes.copy()
            sizes[i] = max(sizes[i] - n, FLOOR * CELLS)
        gain = np.bincount(place, own[which] * np.log1p(count / FLOOR), len(sizes))
        total = np.append(gain + n * np.log(FLOOR / sizes), -n * np.log(CELLS))
        if i >= 0:
            total[i] = max(total[i], total[-1])
            total[-1] = -np.inf
        return int(total.argmax()) if n else -1, (TEXT_WEIGHT * total).tolist()


def fit_text_model(documents: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Learn every declared language from about ``sample`` of its documents, or all if there are fewer.

    Tasks count the letter triples; only the sums per language and cell reach the driver.
    """
    declared = documents.where("declared is not null")
    # Language codes have two or three letters, which bounds this table.
    sizes = saved(declared.groupBy("declared").count(), "declared-languages")
    languages = {r["declared"]: r["count"] for r in sizes.orderBy("declared").collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for language, text in zip(part.column(0), utf8_texts(part.column(1))):
                cell, own = triples(text)
                yield pa.record_batch([pa.repeat(language, len(cell)), pa.array(cell.astype(np.int32)),
                                       pa.array(own.astype(np.int64))], ["declared", "cell", "n"])

    # An id hash below sample / count keeps about ``sample`` rows of a language.
    hashed = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    chosen = declared.join(F.broadcast(sizes), "declared").where(hashed < F.lit(float(sample)) / F.col("count"))
    sums = chosen.select("declared", F.col("text").cast("string")).mapInArrow(
        count, "declared string, cell int, n long").groupBy("declared", "cell").agg(F.sum("n").alias("n")).toArrow()
    number = {x: i for i, x in enumerate(languages)}
    place = np.fromiter((number[x] for x in sums["declared"].to_pylist()), np.int64, sums.num_rows)
    return TextModel(list(languages), np.array([n <= sample for n in languages.values()], bool), place,
                     sums["cell"].to_numpy().astype(np.int64), sums["n"].to_numpy())


def _groups(counted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Documents per best language of each group, as a map from the language's number."""
    return counted.groupBy(*keys, "best").agg(F.sum("count").alias("n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias(name))


def _smoothed(counts: str, prior: Column) -> Column:
    """Share of each language in a group, where the wider group's shares count for ``SMOOTHING`` documents."""
    told = F.map_filter(counts, lambda best, n: best >= 0)
    total = F.aggregate(F.map_values(told), F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(prior, lambda p, i: (F.coalesce(F.try_element_at(F.col(counts), i), F.lit(0)) + SMOOTHING * p)
                       / (total + SMOOTHING))


def identify_languages(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Name each document's language and how sure that is.

    Takes ``id``, ``text`` and the evidence that came with it, each of which may be
    null: ``declared`` (the markup's language), ``suffix`` (the address ending),
    ``host`` and ``domain`` (the host's wider group).  Returns ``id``, ``language``,
    ``confidence`` (its posterior probability) and ``accepted``.

    Texts teach every declared language, however rare.  A declaration counts by its
    language code of two or three letters (``en`` in ``en-US``); any other says nothing.
    The prior of a host counts the languages of its texts, smoothed by those of its
    domain, which are smoothed by those of all documents.  An address ending speaks for
    the languages that are more frequent under it than elsewhere.

    A text without a declaration that no known language explains better than chance is
    ``und``.  That, or a confidence below ``LEAST_CONFIDENCE``, is not accepted; if no
    document declares a language, none is known and nothing speaks against any text.
    An empty or null text is judged by its other evidence; repeated rows stay repeated;
    an empty table gives no rows.
    """
    code = F.regexp_extract(F.lower(F.trim(F.col("declared").cast("string"))), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    documents = documents.withColumn("declared", F.when(~code.isin("", UNKNOWN), code))
    model = fit_text_model(documents, sample)
    languages, n = model.languages, len(model.languages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [model.log_likelihoods(*x) for x in zip(utf8_texts(part.column(1)), part.column(2).to_pylist())]
            best, texts = zip(*found)
            yield pa.record_batch([part.column(0), pa.array(texts, pa.list_(pa.float64())), pa.array(best, pa.int32()),
                                   *part.columns[2:]], ["id", "texts", "best", "declared", "suffix", "host", "domain"])

    columns = [F.col(c).cast("string") for c in ("declared", "suffix", "host", "domain")]
    rows = saved(documents.select(F.col("id").cast("long"), "text", *columns).mapInArrow(
        read, "id long, texts array<double>, best int, declared string, suffix string, host string, domain string"),
        "text-likelihoods")

    counted = saved(rows.groupBy("suffix", "domain", "host", "best").count(), "host-counts")
    every = {r["best"]: r["n"] for r in counted.groupBy("best").agg(F.sum("count").alias("n")).collect() if r["best"] >= 0}
    seen = sum(every.values()) + SMOOTHING
    overall = F.array(*(F.lit((every.get(i, 0) + SMOOTHING / n) / seen) for i in range(n)))
    domains = _groups(counted, ["domain"], "domain_counts").select(
        F.col("domain").alias("of"), _smoothed("domain_counts", overall).alias("domain_prior"))
    hosts = saved(_groups(counted, ["domain", "host"], "host_counts").join(
        domains, F.col("domain").eqNullSafe(F.col("of"))).select(
        F.col("domain").alias("its_domain"), F.col("host").alias("its_host"),
        _smoothed("host_counts", F.col("domain_prior")).alias("prior")), "host-priors")
    endings = saved(_groups(counted.where("suffix is not null"), ["suffix"], "suffix_counts").select(
        "suffix", F.zip_with(_smoothed("suffix_counts", overall), overall, lambda p, q: F.log(p / q)).alias("ending")),
        "address-endings")

    joined = rows.join(hosts, F.col("domain").eqNullSafe(F.col("its_domain"))
                       & F.col("host").eqNullSafe(F.col("its_host"))).join(endings, "suffix", "left")
    wrong = float(np.log((1 - DECLARED_RIGHT) / max(1, n - 1)))
    names = F.array(*map(F.lit, languages))
    declared = F.transform(names, lambda x: F.when(F.col("declared").isNull(), 0.0).when(
        F.col("declared") == x, float(np.log(DECLARED_RIGHT))).otherwise(wrong))
    total = F.col("texts")
    for part in (F.transform("prior", lambda p: F.log(p)), declared,
                 F.coalesce("ending", F.transform(names, lambda x: F.lit(0.0)))):
        total = F.zip_with(total, part, lambda a, b: a + b)
    fused = joined.select("id", total.alias("total")).select("*", F.array_max("total").alias("top"))
    fused = fused.select(
        "id", F.element_at(names, F.expr("cast(array_position(total, top) as int)")).alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))).alias("confidence"))
    told = (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE)
    return fused.withColumn("accepted", told | F.lit(n == 1))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text and language evidence of web pages (``page_id``, ``url``, ``html``), as ``identify_languages`` takes it."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.select(F.col("page_id").alias("id"), F.regexp_replace("html", hidden, " ").alias("text"),
                        F.nullif(declared, F.lit("")).alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
                        F.substring_index(host, ".", -2).alias("domain"))
