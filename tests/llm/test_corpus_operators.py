"""The corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import glob
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from newsfacets.llm import (
    embedding_dedup, exact_dedup, language_id, line_dedup, main_text, mixing, packing, quality,
    shingle_join,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, __id int"
WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "la", "me") for b in ("ra", "ne", "si", "to", "lu", "pa", "ke", "vi")]


def _texts():
    rng = random.Random(4)
    make = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "."]) for _ in range(n))
    passage, long, base = make(60), make(4000), make(120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (10, 50, 90)]
    lines = "\n".join(make(6) for _ in range(4))
    return [None, "", " \n", "!!! 123", "One  two\tthree", "One two three", "One two three", long, long + " end", *near,
            " ".join(base), f"{make(33)} {passage} {make(40)}", f"{make(9)} {passage}", make(80), make(80),
            f"start\n{lines}\nend", f"other\n{lines}\n\nlast line", "a\na\na\na\na\na"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(_texts())]
    rows += [rows[5], rows[13], (None, "no id", None, None, None, None)]
    path = tempfile.mkdtemp(prefix="docs-") + "/documents.parquet"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    path = tempfile.mkdtemp(prefix="empty-") + "/documents.parquet"
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _written(spark, rows, schema):
    path = tempfile.mkdtemp(prefix="made-") + "/rows.parquet"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _groups(texts, same):
    """Links and smallest reachable place of each text, comparing all pairs."""
    n, root = [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if same(texts[i], texts[j]):
                n[i], n[j] = n[i] + 1, n[j] + 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return n, root


def _squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(docs, empty):
    rows = [(r.doc_id, _squeezed(r.text)) for r in docs.collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    first = lambda ids: None if None in ids else min(ids)
    want = sorted(((i, first(groups[t]), len(groups[t])) for i, t in rows), key=str)
    for digest in (exact_dedup.sha256, lambda c: F.unhex(F.hex(F.length(c) % 2))):  # the second clashes on purpose
        got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == want
        assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else {()}


def test_near_duplicates(docs, empty):
    rows = docs.where("doc_id is not null").orderBy("doc_id").collect()
    sets = [_shingles(r.text) for r in rows]
    links, root = _groups(sets, lambda a, b: len(a & b) >= 0.8 * len(a | b))
    want = sorted((r.doc_id, n, rows[k].doc_id) for r, n, k in zip(rows, links, root))
    got = shingle_join.near_duplicates(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_links, r.component_id) for r in got) == want and max(links) >= 3
    assert shingle_join.near_duplicates(empty).count() == 0


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET_ROWS", 4)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join(base[:k] + [f"x{k}"] + base[k + 1:]) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shingle_join.near_duplicates(docs).collect()
    links, _ = _groups([_shingles(t) for t in texts], lambda a, b: len(a & b) >= 0.8 * len(a | b))
    assert [r.n_links for r in sorted(got)] == links and {r.component_id for r in got} == {0}


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.2, centres[:5]])
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [float("inf")] * 16]
    rows = [(i, [float(v) for v in r], 1) for i, r in enumerate(x)] + [(1000 + i, b, None) for i, b in enumerate(bad)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int"), recall=1.0).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links, root = _groups(list(unit), lambda a, b: a @ b >= 0.9)
    assert [(got[i].n_links, got[i].component_id) for i in range(len(x))] == list(zip(links, root)) and sum(links) > 60
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(bad)))


def test_vectors_of_several_lengths(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    rng = np.random.default_rng(3)
    x = [v + rng.normal(size=n) * 0.1 for n, k in ((16, 60), (9, 50), (3, 4), (1, 1)) for v in rng.normal(size=(k, n)) for _ in "ab"]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(embedding_dedup.near_duplicate_vectors(made, recall=1.0).collect())
    links, root = _groups([v / np.linalg.norm(v) for v in x], lambda a, b: len(a) == len(b) and a @ b >= 0.9)
    assert [(r.n_links, r.component_id) for r in got] == list(zip(links, root)) and sum(links[120:220]) > 60
    assert embedding_dedup.near_duplicate_vectors(made.limit(0)).count() == 0


def test_packing_round_trip(docs, empty):
    definition = packing.read_tokenizer()
    packed = packing.pack_documents(docs, definition, size=64, keep_ids=True, cache_words=10).collect()
    tokenizer, want = Tokenizer.from_str(definition), []
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        want += [(r.doc_id, k, k * 64, ids[k * 64:k * 64 + 64]) for k in range(-(-len(ids) // 64))]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids) for r in packed), key=str) == sorted(want, key=str)
    places = defaultdict(list)
    for r in packed:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        places[r.sequence_id].append((r.offset, r.length))
    for places_ in places.values():
        end = 0
        for offset, length in sorted(places_):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.05 * sum(len(w[3]) for w in want) / 64 + 1
    assert packing.pack_documents(empty, definition).count() == 0


def test_special_tokens_in_texts():
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    texts = ["a <|endoftext|> b", "x<|startoftext|>y", "Ünïcode space \x1c ſ", "don't 12 A.B!!"]
    ids, starts = packing.WordTokenizer(definition).ids([t.encode() for t in texts])
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def _planted(spark, pairs):
    """Documents of made-up words, each pair of passages in two of them, and where the passages lie."""
    rng = random.Random(8)
    other = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n)) if n else ""
    rows, places = [], []
    for passages in pairs:
        for passage in passages:
            before = other(rng.randint(1, 90)) + " "
            places.append((len(before), len(before) + len(passage)))
            rows.append((len(rows), before + passage + " " + other(rng.randint(1, 90))))
    path = tempfile.mkdtemp(prefix="planted-") + "/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    return spark.read.parquet(path), rows, places


def test_repeated_lines(docs, empty):
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[18].text == "other\n\nlast line" and got[18].n_removed == 4
    assert got[17].n_removed == 0 and got[19].text == "a\na\na" and got[0].text is None
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_mixture_meets_targets(docs, empty, spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(600)]
    made = _written(spark, rows, "doc_id long, text string, source string")
    got = mixing.mixed(made).select("row.*", "size", "target", "copies").toPandas()
    sums = got.assign(taken=got["size"] * got["copies"]).groupby(got.source.fillna("~")).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total, weights = 1.5 * sums["size"].sum(), np.array([3, 1, 2, 3])
    full = np.zeros(4, bool)
    while True:  # share what the full sources leave
        level = (total - 2 * sums["size"][full].sum()) / weights[~full].sum()
        more = full | (weights * level > 2 * sums["size"].to_numpy())
        if (more == full).all():
            break
        full = more
    assert np.allclose(sums.target, np.where(full, 2 * sums["size"], weights * level))
    assert ((sums.taken - sums.target).abs() <= 5).all() and got["copies"].max() <= 2
    assert sorted(mixing.mixture(made).toPandas().doc_id) == sorted(np.repeat(got.doc_id, got["copies"]))
    assert mixing.mixed(docs).count() == docs.count() and mixing.mixed(empty).count() == 0


def test_documents_are_drawn_by_their_words(spark):
    sizes, sources = [1, 2, 3, 5, 8, 8, 12, 20, 30, 90] * 20, 40
    rows = [(None, "w " * n, f"s{k}") for k in range(sources) for n in sizes]
    made = _written(spark, rows, "doc_id long, text string, source string")
    taken = mixing.mixed(made, weights=(1,), ratio=0.7).toPandas()
    certain, level = set(), 0.0
    while True:  # the longest documents are certain, the others share the rest
        rest = 0.7 * sum(sizes) - sum(n for n in sizes if n in certain)
        level = rest / sum(n * n for n in sizes if n not in certain)
        more = {n for n in sizes if level * n >= 1} - certain
        if not more:
            break
        certain |= more
    share = taken.groupby("size").copies.mean()
    assert certain and all(share[n] == 1 for n in certain)
    assert all(abs(share[n] - level * n) < 0.07 for n in set(sizes) - certain)
    words = (taken["size"] * taken.copies).groupby(taken.row.map(lambda r: r["source"])).sum()
    assert (words - 0.7 * sum(sizes)).abs().max() <= 15


def test_rows_without_ids_are_drawn_one_by_one(spark):
    made = _written(spark, [(None, "w " * 20, s) for s in "abc" for _ in range(200)], "doc_id long, text string, source string")
    got = mixing.mixed(made).toPandas()
    words = (got["size"] * got.copies).groupby(got.row.map(lambda r: r["source"])).sum()
    assert ((words - got.groupby(got.row.map(lambda r: r["source"])).target.first()).abs() <= 10).all()


def test_quality_is_learnt_from_long_texts(spark):
    """Labels and texts made up for the test; all texts are too long to be learnt from whole."""
    rng = random.Random(5)
    text = lambda good: " ".join(rng.choice(WORDS if good else ["$$$", "buy!!", "4U", "click>>"]) for _ in range(9000))
    rows = [(i, text(i % 2)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = quality.fit_quality(docs, labels).scores(pa.array([t for _, t in rows[40:]]))
    assert min(scores[1::2]) > max(scores[::2])
    part = docs.select(F.char_length(quality.learnt_part(F.col("text")))).distinct().collect()
    assert [r[0] for r in part] == [quality.SAMPLE_CHARS]


def test_language_and_quality_held_out(spark, sf01, docs, empty):
    found = language_id.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    mean = {r.quality: r[1] for r in scored.groupBy("quality").agg(F.avg("score")).collect()}
    assert mean[1] - mean[0] > 0.4
    told = {r.doc_id for r in language_id.recognised(docs).collect()}
    assert not told & {0, 1, 2, 3} and {4, 5, 7} <= told
    assert language_id.recognised(empty).count() == 0
    network = quality.ByteNetwork()
    alone, together = (network.scores(pa.array(t)) for t in (["b" * 5000], [None, "", "b" * 5000]))
    assert alone[0] == pytest.approx(together[2]) and together[0] == together[1]


def test_texts_in_no_language_are_rejected(spark, sf01):
    rng = random.Random(6)
    labelled = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    letters = ["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(n)) for n in (200, 3000)]
    made = spark.createDataFrame([(-k, t, None) for k, t in enumerate(letters, 1)], labelled.schema)
    kept = {r.doc_id for r in language_id.recognised(labelled.unionByName(made)).select("doc_id").collect()}
    assert kept == {r.doc_id for r in labelled.where(language_id.has_letter(F.col("text"))).collect()}


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_labels_are_kept(spark, docs, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(r["__id"] or 0 for r in kept.collect()) == sorted(
        r["__id"] or 0 for r in docs.collect() if re.search(r"[^\W\d_]", r.text or ""))


# A page made up for the test, with an element that is never closed.
PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><div id="cookie-notice">No cookies</div>
<nav><a href=/>Home</a><article class="post"><header><h1>A &amp; B</h1></header><p>First  <b>bold</b>
words of a paragraph that is long enough.<br>More.<p>Short.<div class="share">No</div><form>No</form>
<p>The last paragraph is not closed<section id="comments"><p>No comment, however long it may be, is part of the text.</p></section>
</article><aside>No</aside><footer>No</footer>"""


def test_main_text(spark):
    want = "A & B\n\nFirst bold words of a paragraph that is long enough. More.\n\nShort.\n\nThe last paragraph is not closed"
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text &lt;"), (5, "u", "<div><p>One two three four.</p></div>")]
    rows = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(rows)] == [want, "", "", "just text <", "One two three four."]
    assert all(r.n_chars == len(r.text) for r in rows)


def test_main_text_without_an_article_is_whole():
    blocks = [c * n for c, n in zip("abcdefg", (400, 30, 30, 30, 30, 30, 400))]
    divs = "".join(f"<div>{b}</div>" for b in blocks)
    assert main_text.main_text(f"<body>{divs}</body>").split("\n\n") == blocks
    links = "".join(f"<div><a href=/{k}>Link number {k}</a></div>" for k in range(8))
    got = main_text.main_text(f"<body><div>{divs}</div>{links}<div>{divs}</div></body>").split("\n\n")
    # A link next to a long paragraph counts as content like it.
    assert [b for b in got if "Link" not in b] == blocks * 2 and not {f"Link number {k}" for k in range(2, 6)} & set(got)


@pytest.mark.parametrize("page", [
    '<article class="post category-advertising">{}</article>',
    '<div class="content with-sidebar">{}<div class="sidebar"><p>No text of the article.</p></div></div>',
    '<div class="page sticky-header"><div class="header">No</div>{}</div><div class="site-footer">No</div>',
    '<div class="page has-comments">{}<ol class="comment-list">' + "<li><p>No comment is part of it.</p></li>" * 90 + "</ol></div>",
    '<div class="ad"><p>No advert that is never closed.</p><article>{}</article>',
])
def test_names_alone_do_not_remove_the_article(page):
    """Pages made up for the test."""
    blocks = ["A title", *("A paragraph of the article, with all of its words. " * k for k in (5, 1, 7))]
    html = "<h1>A title</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    got = main_text.main_text(f"<html><head><title>No</title></head><body>{page.format(html)}</body></html>").split("\n\n")
    assert got == [b.strip() for b in blocks]


def test_a_head_without_end_and_named_links_lose_no_text():
    text = "A paragraph long enough to be the text of the page. " * 4
    assert main_text.main_text(f"<html><head><title>No</title><body><div>{text}</div>") == text.strip()
    assert main_text.main_text(f"<html><head><title>No</title><p>{text}") == text.strip()
    assert main_text.main_text('<p>As <a class="related" href=/>this study</a> shows.</p>') == "As this study shows."


def test_repeated_and_very_long_pages(spark):
    long = "<article>" + "<p>word &amp; word</p>" * 50_000 + "</article>"
    made = spark.createDataFrame([(1, "u", long, 0), (1, "u", long, 0), (None, None, " ", 1)],
                                 "page_id long, url string, html string, n_chars int")
    assert sorted(r.n_chars for r in main_text.extract_main_text(made).collect()) == [0] + [13 * 50_000 - 2] * 2
    assert main_text.extract_main_text(made.limit(0)).count() == 0


def test_a_short_article_does_not_replace_the_main_text():
    teaser, text = "A short text of its own. " * 8, ["m" * 500, "n" * 40, "o" * 500]
    page = f"<main>{''.join(f'<p>{p}</p>' for p in text)}<article><p>{teaser}</p></article></main>"
    assert main_text.main_text(page).split("\n\n") == [*text, teaser.strip()]


def test_pipeline_stages_keep_the_documents(spark, docs):
    done = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = tempfile.mkdtemp(prefix="stage-") + "/docs"
        stage(spark, done, "").write.parquet(path)
        done = spark.read.parquet(path)
        assert done.columns == docs.columns
    texts = [r.text for r in done.select("text").distinct().collect()]
    assert "One two three" in texts or "One  two\tthree" in texts


def test_pipeline_from_documents_to_sequences(spark, sf001):
    got = corpus_pipeline.run(spark, sf001).collect()
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.offset + r.length <= packing.SEQUENCE_TOKENS
        ends[r.sequence_id] += r.length
    assert len({r.doc_id for r in got}) > 50


def test_blank_lines_of_any_kind_stay(spark):
    texts = ["one\r\n\r\n\r\n\r\ntwo\r\n", "three\r\n\r\n\r\n\r\nfour\r\n", "five\n\t\n\t\n\t\nsix", "seven\n\t\n\t\n\t\neight"]
    path = tempfile.mkdtemp(prefix="lines-") + "/documents.parquet"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    got = line_dedup.without_repeated_lines(spark.read.parquet(path)).collect()
    assert [r.text for r in sorted(got)] == texts
