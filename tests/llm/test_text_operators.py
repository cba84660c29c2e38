"""The training-text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklens.llm import decontamination, jaccard_join, nearest, text_arrays, web_archive
from tracklens.llm.components import components, join_components
from tracklens.llm.decontamination import benchmark_hits
from tracklens.llm.html_pages import labelled_page, parse
from tracklens.llm.jaccard_join import near_duplicate_groups
from tracklens.llm.language import _separate, features, fit_language_model, identify_languages
from tracklens.llm.main_text import MAIN, block_labels, default_model, extract_main_text
from tracklens.llm.mixing import mix_sources
from tracklens.llm.nearest import nearest_neighbours
from tracklens.llm.repeated_passages import remove_repeated_passages
from tracklens.llm.token_counts import line_token_counts, section_token_counts
from tracklens.llm.token_files import Code, code_lengths, read_token_ids, write_token_files
from tracklens.llm.tokenizing import TextEncoder
from tracklens.llm.web_archive import read_archives, salvage, write_archives
from tracklens.sources.scratch import Scratch

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
_draw = random.Random(4)
WORDS = ["".join(_draw.choice("abcdeé") for _ in range(_draw.randint(1, 7))) for _ in range(300)]


def _text(n: int) -> str:
    return " ".join(_draw.choice(WORDS) for _ in range(n))


def _texts() -> list[str | None]:
    base = [_text(n) for n in (60, 80, 120, 200, 12)]
    near = [t.replace(t.split()[k], "Changed", 1) for t in base[:4] for k in (3, 30)]
    return [*base, *near, base[0], base[0].upper(), None, "", " \n\t", "one", "one", "two words", _text(5000), base[1] + " " + base[2],
            "x" * 300, "x" * 220, "\n".join([base[4]] * 5), "日本語 のテスト  、 <|endoftext|> 3,4", *(base[3] + f" {k}" for k in range(25))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_shingles string").repartition(3).cache()


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "tests")


def _groups_of_all_pairs(docs) -> dict[int, tuple[int, int]]:
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            lo, hi = sorted((group[a], group[b]))
            group = {k: lo if g == hi else g for k, g in group.items()}
    return {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_duplicate_groups_equal_all_pairs(docs, scratch):
    assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs, scratch).collect()} == _groups_of_all_pairs(docs)


def test_a_large_group_of_near_copies_and_a_common_line(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_TILE", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    base, line, texts = _text(90).split(), _text(30), []
    for _ in range(150):
        words = list(base)
        for _ in range(_draw.randint(0, 6)):
            words[_draw.randrange(90)] = _draw.choice(WORDS)
        texts.append(" ".join(words))
    texts += [f"{line} {_text(_draw.randint(1, 25))}" for _ in range(120)] + texts[:9]
    near = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = _groups_of_all_pairs(near)
    assert 20 < len({g for _, g in want.values()}) < 200
    assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(near, scratch).collect()} == want


def test_few_links_are_joined_in_few_jobs_and_as_many_links_are(spark, scratch, monkeypatch):
    draw = random.Random(5)
    links = [(k, k + 1) for k in range(200)] + [(draw.randint(300, 500), draw.randint(300, 500)) for _ in range(130)]
    table = spark.createDataFrame(links, "a long, b long")
    spark.sparkContext.setJobGroup("few-links", "components of few links")
    few = {tuple(r) for r in components(table, scratch, "few").collect()}
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) <= 8
    monkeypatch.setattr("tracklens.llm.components.FEW_LINKS", 0)
    assert few == {tuple(r) for r in components(table, scratch, "many").collect()}


def test_later_links_join_the_same_components(spark, scratch):
    draw = random.Random(9)
    links = [(draw.randint(-40, 40), draw.randint(-40, 40)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(20)]
    table = lambda rows: spark.createDataFrame(rows, "a long, b long")
    whole = {tuple(r) for r in components(table(links), scratch, "whole").collect()}
    assert len(whole) == len({n for a, b in links if a != b for n in (a, b)})
    assert all((a, c) not in whole or (b, c) in whole for a, b in links for c in range(-40, 121))
    for cut in (0, 30, 50):
        first = components(table(links[:cut]), scratch, f"first-{cut}")
        assert {tuple(r) for r in join_components(first, table(links[cut:]), scratch, f"later-{cut}").collect()} == whole


def test_repeated_passages_equal_byte_by_byte_search(docs, scratch):
    seen, want = set(), {}
    for k, text in sorted((r["doc_id"], r["text"]) for r in docs.collect()):
        raw = (text or "").encode()
        strings = [raw[p: p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen.update(strings)
        want[k] = (len(raw), len(gone), sum(q - 1 not in gone for q in gone),
                   hashlib.sha256(bytes(c for q, c in enumerate(raw) if q not in gone)).hexdigest())
    got = remove_repeated_passages(docs, scratch).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_benchmark_hits_equal_window_search(spark, docs, scratch):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    items = [(1, " ".join(texts[1].split()[5:30])), (2, "two words"), (3, "ONE"), (4, None), (5, "?!"), (1, " ".join(texts[1].split()[5:30]))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(tuple(w[k: k + 10]), i) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 9))}
    want = {}
    for k, text in texts.items():
        w, hit, named = words(text), set(), set()
        for window, i in windows:
            for p in range(len(w) - len(window) + 1):
                if tuple(w[p: p + len(window)]) == window:
                    hit.update(range(p, p + len(window)))
                    named.add(i)
        want[k] = (len(w), len(hit), sorted(named))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), scratch).collect()
    assert {r[0]: (r[1], r[2], sorted(r[3])) for r in got} == want


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_benchmark_hits_of_rows_without_or_with_repeated_ids(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", sent)
    rows = [(None, "so two Words here"), (None, None), (None, "two words, two"), (0, "so two Words here"), (0, "none"), (5, "two words"), (5, "two words"), (6, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words long")
    got = benchmark_hits(docs, spark.createDataFrame([(1, "two words")], "item_id long, text string"), scratch).select("doc_id", "n_words", "n_hit").collect()
    want = [(None, 4, 2), (None, 0, 0), (None, 3, 2), (0, 4, 2), (0, 1, 0), (5, 2, 2), (5, 2, 2), (6, 0, 0)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_mix_meets_targets_and_repeats_itself(spark, docs, scratch):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    rows = mix_sources(many, scratch).collect()
    assert len(rows) == 3000 and all(r["taken"] <= 3 * r["size"] and r["size"] == r["doc_id"] % 40 for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 40
    assert sum({r["target"] for r in rows}) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mix_sources(many, Scratch(spark, "again")).collect())
    assert mix_sources(docs, Scratch(spark, "odd")).count() == docs.count()


def test_token_files_round_trip(spark, docs, scratch):
    path = f"{scratch.root}/files"
    write_token_files(docs, path, TOKENIZER, scratch)
    tokenizer, start = TextEncoder(TOKENIZER).tokenizer, 0
    for got, doc in zip(read_token_ids(spark, path).orderBy("start").collect(), docs.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        assert (got["doc_id"], got["start"], got["n_tokens"], got["ids"]) == (doc["doc_id"], start, len(ids), ids)
        start += len(ids)


def test_length_limited_code_decodes_in_stretches():
    counts = np.array([1 << k for k in range(30)] + [0, 5])
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and lengths[30] == 0 and sum(2.0 ** -int(b) for b in lengths if b) <= 1
    code = Code(lengths)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = np.random.default_rng(n).choice(np.flatnonzero(lengths), n)
        assert (code.decode(*code.encode(ids), n) == ids).all()


def _tokens_by_line(text: str, rule: str) -> list[int]:
    """Each token charged by looking at every one of its bytes. A byte-level token spells a byte as one character."""
    raw, at = text.encode(), 0
    line_of = [raw[:k].count(b"\n") for k in range(len(raw))]
    counts = [0] * (raw.count(b"\n") + 1)
    for token in TextEncoder(TOKENIZER).tokenizer.encode(text, add_special_tokens=False).tokens:
        lines = line_of[at: at + len(token)]
        counts[lines[0] if rule == "first" else max(sorted(set(lines)), key=lines.count)] += 1
        at += len(token)
    assert at == len(raw)
    return counts


@pytest.mark.parametrize("rule", ["most", "first"])
def test_tokens_of_lines_and_sections_equal_byte_by_byte_charging(spark, rule):
    texts = [None, "", "\n", "a\n\n\n\n  b\n \n\n", "é\n日本\n\n\t語 のテスト\r\n\r\n", "x <|endoftext|>\n\n y", _text(40).replace(" ", "\n"), "\n" * 9, "end"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").coalesce(1)
    starts = lambda t: [0, *(m.end() for m in re.finditer("\n", t))]
    want = sorted((k, n, *x) for k, t in [*enumerate(texts), (3, texts[3])] for n, x in enumerate(zip(starts(t or ""), _tokens_by_line(t or "", rule))))
    assert sorted(map(tuple, line_token_counts(docs, TOKENIZER, rule).collect())) == want
    # The same lines, given as sections. One that begins where the text ends has no tokens, as the last line here.
    cut = spark.createDataFrame([(k, t, starts(t or "")) for k, t in enumerate(texts)] + [(3, texts[3], starts(texts[3]))], "doc_id long, text string, sections array<int>")
    assert sorted(map(tuple, section_token_counts(cut, TOKENIZER, rule).collect())) == want


def test_tokens_of_a_text_with_a_million_lines(spark):
    docs = spark.createDataFrame([(1, "a b\n" * 1_000_000)], "doc_id long, text string")
    assert line_token_counts(docs, TOKENIZER).agg(F.count("*"), F.max("start"), F.min("n_tokens")).first()[:2] == (1_000_001, 4_000_000)
    assert line_token_counts(docs.limit(0), TOKENIZER).isEmpty()


def test_languages_of_held_out_texts(spark, sf0001, docs):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = fit_language_model(rows.where("doc_id % 3 > 0"))
    held = identify_languages(rows.where("doc_id % 3 = 0"), model).select("lang", "lang_pred").collect()
    assert sum(r[0] == r[1] for r in held) >= 0.95 * len(held)
    assert {r["lang_pred"] for r in identify_languages(docs, model).where("text is null or trim(text) = ''").collect()} == {"und"}
    empty = fit_language_model(rows.limit(0))
    assert identify_languages(docs, empty).where("lang_pred <> 'und'").isEmpty()


def _peak(work) -> int:
    """Most bytes that `work` holds at a time."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_language_features_take_little_memory():
    texts = pa.array(["some words, again and again. " * 30] * 5000)
    assert _peak(lambda: sum(len(x) for _, x in features(texts))) < 32 << 20


def test_language_training_makes_no_copy_of_its_sample():
    x = np.random.default_rng(1).random((2000, 2048), dtype=np.float32)
    assert _peak(lambda: _separate(x, np.where(x[:, 0] > 0.5, 1, -1), rounds=1)) < x.nbytes / 4


def test_shingles_leave_little_memory_behind(monkeypatch):
    monkeypatch.setattr(text_arrays, "_POWERS", {})
    assert sum(len(h) for _, _, h in text_arrays.shingles(pa.array(["a b c d e f g"]), 5)) == 3
    assert sum(kept.nbytes for kept in text_arrays._POWERS.values()) < 20 << 20


def test_languages_of_often_repeated_texts(spark):
    # Made-up texts: two languages, one of them all copies of three texts.
    few = [f"zzyzx qorvax {w} wuxqy" for w in ("kwyjix", "vozqux", "jaxwyk")]
    rows = [(t, "xx") for t in few for _ in range(1000)] + [(_text(20), "yy") for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = identify_languages(docs.distinct(), fit_language_model(docs, per_language=20)).select("lang", "lang_pred").collect()
    assert len(found) == 63 and all(r["lang"] == r["lang_pred"] for r in found)


def test_main_text_of_pages(spark):
    html = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p>Some <b>bo</b>ld text that goes on for a while,\n as it does."
            "<p>Another part of it follows here.</article><script>'</p>'</script><section class=comments><p>Nice, I liked it a lot.</p></section><footer>c</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: "A & b Some bold text that goes on for a while, as it does. Another part of it follows here.", 2: "", 3: ""}
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_main_text_equals_the_labels_of_unseen_pages():
    unseen, right = [labelled_page(k) for k in range(9000, 9200)], 0
    for html, text in zip(unseen, default_model().texts(unseen)):
        page = parse(html)
        labels = block_labels(page)
        right += text == " ".join("".join(t if labels[b] == MAIN or len(labels) == 1 else " " for b, t, _ in page.texts).split())
    assert right >= 0.95 * len(unseen)


@pytest.mark.parametrize("inside", [
    "<nav><a href=/a>One</a> <a href=/b>Two</a></nav>", "<form>Mail me <input></form>", "<footer><p>Filed under news of today.</p></footer>",
    "<aside><p>Another story that you may like to read.</p></aside>", "<button>Share</button>", "<div id=comments><p>Nice, I liked it a lot.</p></div>",
])
def test_what_is_no_text_inside_an_article_goes(inside):
    words = "Some text that goes on for a while, as texts do."
    page = f"<html><body><nav><a href=/>Home</a></nav><article><h1>Title of it</h1><p>{words}</p>{inside}<p>{words}</p></article><footer>c</footer></body></html>"
    assert default_model().texts([page]) == [f"Title of it {words} {words}"]


@pytest.mark.parametrize("broken", [
    "<a " * 350_000, '<p title="x ' * 90_000, "<!" * 500_000, "<svg>" + "<script " * 120_000,
    "<div>" * 50_000 + "</p></span></li>" * 50_000, "<ul>" + "<div>" * 50_000 + "<li></li>" * 50_000,
])
def test_broken_pages_are_read_in_one_pass(broken):
    # Made up for the test: pages of about a megabyte, on which a reader that goes back takes hours.
    began = time.monotonic()
    assert default_model().texts([f"<p>A text.</p>{broken}"])[0] in ("", "A text.")
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("before", [
    "<head><title>T</title></head><body><script>for(i=0;i<a.length;i++)f(i);</script>",
    "<head><meta charset=utf-8><title>a <b</title><body>",
    "<body><style>a::after{content:'<b'}</STYLE ><svg><!-- </svg> --><text>no</text></svg>",
])
def test_text_after_unseen_elements_is_kept(before):
    words = "Some text that goes on for a while, as texts do."
    assert default_model().texts([f"<html>{before}<article><p>{words}</p></article><script>g()</script></body></html>"]) == [words]


def test_archives_round_trip_and_salvage(spark, scratch):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, None, long), (3, "http://b", None), (4, "u", "WARC/1.1\r\n\r\n\r\n"), (5, "u", "short"), (6, "u", "short")]
    path = f"{scratch.root}/archives"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, scratch)
    got = {r["record_id"]: r for r in read_archives(spark, path).collect()}
    assert len(got) == 6 and got["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and got["<urn:page:1>"]["record_type"] == "revisit"
    assert all(bytes(got[f"<urn:page:{i}>"]["payload"]).decode() == (html or "") for i, _, html in rows[1:])
    # Damaged on purpose: a record cut short between two whole ones.
    record = lambda name: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n".encode()
    found = list(salvage(record("a") + record("b")[:-6] + record("c")))
    assert [r.get("record_id") for r in found] == ["a", None, "c"] and found[1]["quarantined_bytes"] == len(record("b")) - 6


@pytest.mark.parametrize("digests", [0, 100])
def test_archives_of_odd_pages(spark, scratch, monkeypatch, digests):
    monkeypatch.setattr(web_archive, "BROADCAST_DIGESTS", digests)
    monkeypatch.setattr(web_archive, "RECORDS_PER_FILE", {1500: 3, 3000: 2, None: 1})
    kinds = {"a": "a" * 1000, "b": "b" * 999, "c": "c" * 2000, "d": "d" * 9000}
    rows = [(1, "a"), (None, "a"), (7, "a"), (7, "a"), (None, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "d"), (4, "d"), (5, "d")]
    pages = spark.createDataFrame([(k, "u", kinds[x], "clash") for k, x in rows], "page_id long, url string, html string, digest string").coalesce(1)
    write_archives(pages, f"{scratch.root}/odd", scratch)
    name = lambda k: f"<urn:page:{'null' if k is None else k}>"
    response = {"a": 7, "d": 5}
    want = [(name(k), len(kinds[x]), name(response[x]) if x in response and response[x] != k else None) for k, x in rows]
    got = read_archives(spark, f"{scratch.root}/odd")
    assert sorted(map(str, want)) == sorted(str((r["record_id"], r["payload_length"], r["refers_to"])) for r in got.collect())
    assert got.groupBy("file").agg(F.sum(F.length("payload")).alias("n")).where("n > 9000").isEmpty()
    write_archives(pages.limit(0), f"{scratch.root}/none", Scratch(spark, "none"))
    assert read_archives(spark, f"{scratch.root}/none").isEmpty()


def test_salvage_of_archives_damaged_at_the_start():
    record = lambda name, body: b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name, len(body), body)
    noise = np.random.default_rng(6).bytes(200_000)
    members = [gzip.compress(record(name, body)) for name, body in ((b"a", noise), (b"b", b"body"), (b"c", noise), (b"d", b""))]
    names = lambda data: [r.get("record_id") for r in salvage(data)]
    assert names(b"".join(members)) == ["a", "b", "c", "d"]
    # Damaged on purpose: zeros over the first disk block, and a wrong first byte.
    for start in (4096, 1):
        data = bytes(start) + b"".join(members)[start:]
        found = list(salvage(data))
        assert [r["record_id"] for r in found if "reason" not in r] == ["b", "c", "d"]
        assert sum(r.get("quarantined_bytes", 0) for r in found) == len(members[0])
    # A damaged plain record whose payload is compressed: the payload is no record.
    assert names(b"X" + record(b"e", gzip.compress(b"page")) + record(b"f", b"") + members[1]) == [None, "e", "f", "b"]
    assert names(record(b"e", gzip.compress(b"page"))[10:] + record(b"f", b"") + members[1]) == [None, "f", "b"]


def test_neighbours_reach_recall_on_odd_vectors(spark, scratch):
    draw = np.random.default_rng(1)
    x = np.repeat(draw.normal(size=(30, 8)), 40, axis=0) + 0.3 * draw.normal(size=(1200, 8))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] + [1.0] * 7), (2004, [])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, scratch).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1200, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        found += len(set(np.lexsort((np.arange(1200), -score))[:5]) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert len(got) == 24 * 5 and found >= 0.9 * len(got)


def test_neighbours_in_hundreds_of_lists_equal_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 40)
    monkeypatch.setattr(nearest, "PART_ROWS", 700)
    monkeypatch.setattr(nearest, "ASKED_ROWS", 50)
    x = np.random.default_rng(2).normal(size=(12_000, 64))  # no clusters: neighbours lie in any list
    x[:2000] = x[:20].repeat(100, axis=0) + 0.1 * x[:2000]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, scratch).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = unit[::100] @ unit.T
    score[np.arange(120), np.arange(0, 12_000, 100)] = -2
    assert got == {(100 * q, k + 1): i for q, row in enumerate(np.argsort(-score, axis=1)[:, :5]) for k, i in enumerate(row)}


def test_empty_tables(spark, docs, scratch):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(none, scratch).isEmpty()
    assert remove_repeated_passages(none, Scratch(spark, "e1")).isEmpty()
    assert mix_sources(none, Scratch(spark, "e2")).isEmpty()
    assert benchmark_hits(none, items, Scratch(spark, "e3")).isEmpty()
    assert benchmark_hits(docs, items, Scratch(spark, "e4")).where("n_hit > 0").isEmpty()


def test_encoding_takes_little_more_memory_than_its_pieces():
    import tracemalloc
    encoder, texts = TextEncoder(TOKENIZER), pa.array(["some words, again and again. " * 1000] * 800)
    tracemalloc.start()
    found = sum(len(ids) for _, _, ids in encoder.encode(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0 and peak < 160 << 20
