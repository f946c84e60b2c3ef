"""Token counts and importance resampling against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from newsfacets.llm import target_sampling, token_counts
from newsfacets.llm.packing import read_tokenizer

SCHEMA = "doc_id long, text string, n_bytes string, row int, rank string"


def _odd_texts():
    rng = random.Random(7)
    marks = ["'s", "'re", " 't", "  ", "\n", "\n\n ", " \t ", " ", " 　", "<|endoftext|>", "  <|endoftext|>",
             "é", "日本", "!!!", " 12", "x" * 90, "'", " " * 40, "Ünï"]
    mixed = ["".join(rng.choice(marks + [" word", " and", "able", "."] * 4) for _ in range(n)) for n in (3, 30, 300, 900, 901)]
    return [None, "", " ", "\n", "a b", "a  b ", " lead", "y" * 700, "z " * 400, *mixed]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(name=token_counts.TOKENIZER_FILE)


@pytest.mark.parametrize("chunk, overlap", [(64, 24), (200, 60), (1 << 16, 1024)])
def test_token_counts_are_those_of_whole_texts(spark, definition, chunk, overlap):
    texts = _odd_texts()
    rows = [(k, t, "x", 1, None) for k, t in enumerate(texts)] + [(None, "no id", None, None, None), (5, "a  b ", None, None, None)]
    tokenizer = Tokenizer.from_str(definition)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), definition, chunk=chunk, overlap=overlap, cache_words=5)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark, definition):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, definition).count() == 0
    assert target_sampling.resample(none, none).count() == 0


def _features(text, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in range(1, size + 1) for k in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 500 for r in runs]


@pytest.mark.parametrize("size", [1, 3])
def test_resampling_equals_a_plain_version(spark, size):
    rng = random.Random(3)
    vocabulary = ["Ba", "ce", "di4", "É", "fo", "gu", "la-me", "ra's", "日本"]
    lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(9))) for _ in range(12)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) for _ in range(80)] + [None, "", "\n\n", "--"]
    target = ["ba ce ba", "ba\nfo gu", None, ""]
    rows = [(k, t, "x", 1, "y") for k, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None)]
    got = target_sampling.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                                   percent=30, min_words=6, ngram=size, buckets=500).collect()
    found = [(i, *_features(t, size)) for i, t, *_ in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in _features(x, size)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want = []
    for i, words, features in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        want.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    fit = sorted((w for w in want if w[4] >= 6), key=lambda w: (-w[3], w[0] is not None, w[0]))
    ranks = Counter((w[0], k + 1) for k, w in enumerate(fit[:len(fit) * 30 // 100]))
    assert Counter(tuple(r)[:4] for r in got) == Counter(w[:4] for w in want)
    assert Counter((r.doc_id, r["rank"]) for r in got if r["rank"]) == ranks and len(ranks) > 10
