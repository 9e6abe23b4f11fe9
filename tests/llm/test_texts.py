"""Operators on texts: extraction, licenses, learned scores and leaks, over rows made up for the tests."""

import json
import math
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from roomwise.llm.decontamination import find_leaks
from roomwise.llm.html_text import extract_main_text, main_text
from roomwise.llm.language_id import identify_languages
from roomwise.llm.license_scan import TEMPLATES, TemplateIndex, license_scan, scan, template_words
from roomwise.llm.quality_model import quality_scores
from roomwise.llm.toxicity import toxicity_scores
from roomwise.llm.warc_derivatives import derive_records, write_warc

DOCS = "doc_id long, text string, score string"
SYLLABLES = "ba ke li mo nu ra se ti vo zu pa du".split()


def prose(rng, words, syllables=SYLLABLES):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", "", ",", "."])
                    for _ in range(words))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><a href=/a>A</a></nav><div class="ad">Buy this now, it is cheap.</div><script>var t="</p>";</script>
<article><h1>Head &amp; line</h1><p>First   <b>bold</b>\n text.<br>More.<p>Second caf&eacute;.</p><p>To.</p>
<form>Name <input></form></article><aside>Also read this long text over there.</aside>
<div id="comments"><p>A reader's long comment about the article.</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text_leaves_page_parts_out():
    assert main_text(PAGE) == "Head & line\nFirst bold text. More.\nSecond café.\nTo."


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_every_section(around):
    long, short = ["long " * 60 + str(i) for i in range(10)], ["short " * 16 + str(i) for i in range(5)]
    sections = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in part)}</section>" for part in (long, short))
    html = (f"<body><nav><a href=/>Home</a></nav><div><a href=/a>One</a> <a href=/b>Two</a></div><{around}><p>Lead.</p>"
            f"Loose text.<div>{sections}</div><div class=ad>Buy</div></{around}><footer>me</footer></body>")
    assert main_text(html).split("\n") == ["Lead.", "Loose text.", *long, *short]


def test_main_text_keeps_every_article_and_its_heading():
    html = f"<body><h1>Head</h1><article><p>{'long ' * 90}</p></article><article><p>Short.</p></article></body>"
    assert main_text(html).split("\n") == ["Head", ("long " * 90).strip(), "Short."]


STORY = "".join(f"<p>{'word ' * 50}{i}.</p>" for i in range(6))


@pytest.mark.parametrize("wrapper", ['div class="layout sidebar-right"', 'div class="entry comments-open"', "form id=aspnetForm"])
def test_a_wrapper_keeps_its_article_whatever_its_name(wrapper):
    html = f"<body><{wrapper}><div>{STORY}</div></{wrapper.split()[0]}><footer>me</footer></body>"
    assert len(main_text(html).split("\n")) == 6


@pytest.mark.parametrize("part", ['ol class="commentlist"', 'div class="post-comments"', 'div class="leftcol"'])
def test_comments_and_side_columns_go(part):
    html = f"<body><div>{STORY}</div><{part}><p>{'mine ' * 40}</p><p>{'yours ' * 40}</p></{part.split()[0]}></body>"
    assert "mine" not in main_text(html) and len(main_text(html).split("\n")) == 6


def test_density_tells_the_article_where_no_name_does():
    thin = "<div>" + "".join(f"<div><p>Short {i}</p><p>note</p></div>" for i in range(9)) + "</div>"
    for html in (f"<body>{thin}<div>{STORY}</div></body>", f"<body><div><div>{STORY}</div>{thin}</div></body>"):
        assert "note" not in main_text(html) and len(main_text(html).split("\n")) == 6


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &lt;text", "plain <text"), ("<p>cut of", "cut of"), ("<ul><li>a<li>b", "a\nb"), ("<p", ""),
    ("<div><p>a</p><!-- x", "a"), ("<b>" * 3000 + "deep", "deep"), ("</p></div>x", "x")])
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, PAGE, 5), (2, None, PAGE, 5)],
                                  "page_id long, url string, html string, n_chars int")
    assert sorted((r["page_id"], r["n_chars"]) for r in extract_main_text(pages).collect()) == [(1, 0), (2, 51), (2, 51)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_license_places_and_blocks(spark):
    rows = [(1, "The MIT License! mit license\nReleased under the MIT License.", "x"), (2, None, "x"), (3, "", "x"),
            (4, "general public, license é", "x"), (5, "permit licensee; mit-license", "x"),
            (6, "a " * 500 + "licensed under CC BY-NC 4.0 " + "b " * 300, "x")]
    got = {r["doc_id"]: r for r in license_scan(spark.createDataFrame(rows, DOCS)).collect()}
    place = lambda i: (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"])
    assert place(1) == (10, 3, 1, 8) and place(2) == place(3) == (0, 0, None, None)
    assert place(4) == (4, 1, 0, 0) and place(5) == (4, 1, 2, 2)
    assert {m["label"] for m in got[6]["matches"]} == {"cc"} and got[6]["base_labels"] == []
    assert {m["label"] for m in got[1]["matches"]} == {"mit"}


@pytest.mark.parametrize("label, notice", [(label, t) for label, t in TEMPLATES if len(t) > 70])
def test_notices_wrapped_in_source_headers_are_found(label, notice):
    header = "".join(f" * {line}\n" for line in textwrap.wrap(notice, 40))
    for before in (0, 50, 100, 120):
        matches = scan(f"/*\n{'a ' * before}\n{header} */\n{'b ' * 90}".encode(), TemplateIndex({}))[-1]
        assert (label, 1.0) in {(m["label"], m["containment"]) for m in matches}


def test_template_index_finds_what_all_comparisons_find():
    rng = random.Random(4)
    vocabulary = sorted({w for _, t in TEMPLATES for w in template_words(t)})
    index = TemplateIndex({w: rng.randrange(1000) for w in vocabulary})
    for _ in range(600):
        template = sorted(template_words(rng.choice(TEMPLATES)[1]))
        block = rng.sample(template, rng.randint(len(template) * 3 // 4, len(template))) + rng.sample(vocabulary, 3)
        want = [i for i, (_, t) in enumerate(TEMPLATES)
                if len(template_words(t) & set(block)) >= 0.9 * len(template_words(t)) - 1e-9]
        assert sorted(i for i, _ in index.candidates(block)) == want


def test_blocks_are_those_that_a_look_at_every_window_finds():
    rng = random.Random(5)
    index = TemplateIndex({})
    vocabulary = sorted({w for _, t in TEMPLATES for w in template_words(t)})
    for _ in range(200):
        text = rng.choices(vocabulary, k=90)
        notice = rng.choice(TEMPLATES)[1].encode().lower().replace(b",", b"").replace(b"/", b" ").split()
        for word in notice:  # the notice's words with others between some of them
            text[40:40] = [word] + [b"other"] * (rng.random() < 0.1)
        want = set()
        for label, t in TEMPLATES:
            words, size = template_words(t), math.ceil(1.2 * len(re.findall(r"[0-9A-Za-z]+", t)))
            if any(len(words & set(text[i:i + size])) >= 0.9 * len(words) - 1e-9 for i in range(len(text))):
                want.add(label)
        assert {label for label, *_ in index.blocks(text)} == want


@pytest.mark.parametrize("text", [
    "All guests must respect the rights of others. A table was reserved for them.",
    "The film was released last year. Students at MIT, under the age of twenty, may drive with a license."])
def test_scattered_words_are_no_notice(text):
    assert scan(text.encode(), TemplateIndex({}))[-1] == []


def labelled(spark, bad, n=600):
    """Documents of which every fifth is spoilt by ``bad``, with a label for each."""
    rng = random.Random(9)
    rows = [(i, bad(rng, prose(rng, rng.randint(20, 80))) if i % 5 == 0 else prose(rng, rng.randint(20, 80)), "x")
            for i in range(n)]
    odd = [(n, None, "x"), (n + 1, "", "x"), (n + 2, "...", "x")]
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 5 == 0)) for i in range(n)],
                                   "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows + odd, DOCS), labels


def test_toxic_words_are_found_in_held_out_documents(spark):
    def insult(rng, text):  # made-up insults
        words = text.split()
        words[rng.randrange(len(words))] = rng.choice(["Grobnak", "snurfel", "snurfels", "snurfelig"])
        return " ".join(words)

    documents, labels = labelled(spark, insult)
    got = {r["doc_id"]: r for r in toxicity_scores(documents, labels, F.col("doc_id") % 3 != 1).collect()}
    text = dict(documents.select("doc_id", "text").collect())
    for i in range(1, 600, 3):
        assert (got[i]["score"] >= 0.7) == (i % 5 == 0), (i, got[i])
        assert [text[i][s["start"]:s["end"]].lower()[:5] in ("grobn", "snurf") for s in got[i]["spans"]] == [True] * (i % 5 == 0)
    assert all(got[i]["score"] < 0.1 and got[i]["spans"] == [] for i in (600, 601, 602))


def test_quality_of_held_out_documents(spark):
    documents, labels = labelled(spark, lambda rng, text: text.upper() if rng.random() < 0.5 else (text[:9] + " ") * 30)
    got = {r["doc_id"]: r["score"] for r in quality_scores(documents, labels, F.col("doc_id") % 3 != 1).collect()}
    right = sum((got[i] >= 0.3) == (i % 5 != 0) for i in range(1, 600, 3))
    assert right >= 195 and len(got) == 603 and all(0 <= s <= 1 for s in got.values())


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_scores_without_labels_or_documents(spark, scores):
    documents, labels = labelled(spark, lambda rng, text: text, 12)
    unlabelled = scores(documents, labels.limit(0), F.lit(True)).collect()
    assert len(unlabelled) == 15 and len({round(r["score"], 2) for r in unlabelled}) <= 2
    assert scores(documents.limit(0), labels, F.lit(True)).count() == 0


def test_languages_by_text_and_other_evidence(spark):
    rng = random.Random(6)
    tongues = {"aa": SYLLABLES, "bb": "sch ung ein tz keit ver".split()}
    rows = [(i, prose(rng, 30, tongues[t]), t if i % 4 else None, "com", f"{t}.site.com", "site.com")
            for i in range(200) for t in [("aa", "bb")[i % 2]]]
    rows += [(200, prose(rng, 40, tongues["aa"]), "bb", None, "bb.site.com", "site.com"),
             (201, None, "bb", None, "bb.site.com", "site.com"), (202, "", None, None, "aa.site.com", "site.com"),
             (203, "漢字仮名交文章" * 20, None, None, None, None)]
    evidence = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string, domain string")
    got = {r["id"]: r for r in identify_languages(evidence).collect()}
    assert all(got[i]["language"] == ("aa", "bb")[i % 2] and got[i]["accepted"] for i in range(200))
    assert [got[i]["language"] for i in range(200, 204)] == ["aa", "bb", "aa", "und"]
    assert not got[203]["accepted"]
    assert identify_languages(evidence.limit(0)).count() == 0


def test_rare_and_undeclared_languages_are_accepted(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, 30), "aa") for i in range(100)]
    rows += [(100 + i, prose(rng, 30, "漢 字 仮 名 交 文 章 語".split()), "ja") for i in range(5)]
    rows += [(105, prose(rng, 30, "ა ბ გ დ ე ვ".split()), "ka"), (106, prose(rng, 30), "ka")]
    frame = lambda rows: spark.createDataFrame([(*r, None, "host", None) for r in rows],
                                               "id long, text string, declared string, suffix string, host string, domain string")
    got = {r["id"]: r for r in identify_languages(frame(rows)).collect()}
    assert [got[i]["language"] for i in range(107)] == ["aa"] * 100 + ["ja"] * 5 + ["ka", "aa"]
    assert all(r["accepted"] for r in got.values())
    few = {r["id"]: r for r in identify_languages(frame(rows[98:106])).collect()}
    assert all(few[i]["language"] == got[i]["language"] and few[i]["accepted"] for i in range(98, 106))
    undeclared = identify_languages(frame([(i, text, None) for i, text, _ in rows])).collect()
    assert len(undeclared) == 107 and all(r["accepted"] for r in undeclared)


def test_every_declared_language_is_learned(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Invented languages, each with its own syllables and three documents; the last document declares nothing.
    tongues = {a + b: ["".join(rng.choices(letters, k=3)) for _ in range(8)] for a in letters[:12] for b in letters[:20]}
    rows = [(3 * i + k, prose(rng, 40, tongue), code.upper() + "-XX" if k < 2 else None, code, None, None)
            for i, (code, tongue) in enumerate(tongues.items()) for k in range(3)]
    evidence = "id long, text string, declared string, suffix string, host string, domain string"
    got = {r["id"]: r for r in identify_languages(spark.createDataFrame(rows, evidence)).collect()}
    assert all(got[r[0]]["language"] == r[3] and got[r[0]]["accepted"] for r in rows)


def test_address_endings_are_learned(spark):
    rng = random.Random(14)
    rows = [(i, prose(rng, 30, (SYLLABLES, "sch ung ein tz keit ver".split())[i % 2]), ("aa", "bb")[i % 2],
             ("xa", "xb")[i % 2], None, None) for i in range(200)]
    rows += [(200, "", None, "xa", None, None), (201, None, None, "xb", None, None)]
    evidence = "id long, text string, declared string, suffix string, host string, domain string"
    got = {r["id"]: r["language"] for r in identify_languages(spark.createDataFrame(rows, evidence)).collect()}
    assert (got[200], got[201]) == ("aa", "bb")


def test_leaks_and_paraphrases(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(15, 60))) for i in range(30)] + [(30, None), (31, "?!")]
    rows = [(i, prose(rng, 150), "x") for i in range(300)]
    want = set()
    for i in range(0, 300, 10):
        words = items[i // 10][1].split()
        if i % 20:  # every fourth word of all but the end is replaced
            words = [w if k % 4 or k > len(words) - 12 else "xyz" for k, w in enumerate(words)]
        rows[i] = (i, f"{prose(rng, rng.randrange(90))} {' '.join(words).upper()} {prose(rng, 40)}", "x")
        want.add((i, i // 10))
    rows += [(300, None, "x"), (301, "", "x")]
    documents, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, benchmark).collect()}
    assert found == want
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, benchmark, slice_items=11).collect()} == want
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert find_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_count_word_for_word(spark):
    items = [(1, "Yes"), (2, "The capital of France"), (3, "What is the boiling point of water at sea level in Celsius?")]
    filler = prose(random.Random(13), 60)
    texts = ["Yes, of course.", "The minister left the large capital after a week full of talks, and of all visitors only "
             "France stayed.", f"{filler} Paris is the capital of France. {filler}", "the capital of france", "water at sea",
             f"{filler} what is the boiling point of water at sea level in celsius {filler}"]
    found = find_leaks(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 2), (3, 2), (5, 3)}


def test_long_items_are_found(spark):
    rng = random.Random(12)
    items = [(i, prose(rng, (300, 700, 130, 20)[i % 4])) for i in range(40)]
    rows = [(i, prose(rng, 400), "x") for i in range(200)]
    for i in range(40):
        words = items[i][1].split()
        if i % 3 == 2:  # every fourth word of all but the end is replaced
            words = [w if k % 4 or k > len(words) - 12 else "xyz" for k, w in enumerate(words)]
        rows[5 * i] = (5 * i, f"{prose(rng, rng.randrange(90))} {' '.join(words)} {prose(rng, 40)}", "x")
    documents, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(5 * i, i) for i in range(40)}


def test_derived_records_point_to_their_source(spark, tmp_path):
    rows = [("<urn:uuid:1>", "http://a/", "2026-03-01T00:00:00Z", "sha1:X", "HTTP/1.1 200 OK\r\nA: b\r\nA: c\r\n", PAGE),
            ("<urn:uuid:2>", None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, "
                                            "http_header string, payload string")
    records = derive_records(responses)
    got = {(r["refers_to"], r["warc_type"]): r for r in records.collect()}
    assert len(got) == 4 and len({r["record_id"] for r in got.values()}) == 4
    metadata = json.loads(got["<urn:uuid:1>", "metadata"]["block"])
    assert metadata["http"] == {"status": "HTTP/1.1 200 OK", "headers": {"A": "b, c"}}
    assert metadata["html"] == {"title": "T", "links": ["/a"]} and metadata["source"]["WARC-Payload-Digest"] == "sha1:X"
    text = got["<urn:uuid:1>", "conversion"]
    assert "Second café.\nTo." in text["block"] and text["content_length"] == len(text["block"].encode())
    assert got["<urn:uuid:2>", "conversion"]["block"] == ""
    path = str(tmp_path / "records")
    write_warc(records.coalesce(1), path)
    data = b"".join(p.read_bytes() for p in (tmp_path / "records").glob("part-*"))
    read = []
    while data:  # header lines, an empty line, the block, two line breaks
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        read.append((fields["WARC-Record-ID"], data[:size].decode()))
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert sorted(read) == sorted((r["record_id"], r["block"]) for r in got.values())
