"""Language identification in two steps: the language family, then the language within it.

A text's features are the hashed three-byte sequences of its letters.  Linear support
vector machines tell the families apart, one against the rest; within a family, one machine
for each pair of languages separates them.  The machines are fitted on a bounded sample of
labelled documents for each language; every whole text is classified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.words import text_bytes
from newsfacets.sources.tables import table_path

# Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
FEATURES = 2048
# Texts whose features are held at once.
RUN_TEXTS = 500
# Labelled documents of each language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
# Least score at which a text counts as being in a language. Random letters mostly score below it, but so do a few
# real texts that are very short or in two languages.
MIN_SCORE = 0.4

# Letters in lower case, anything else in ASCII as a space; bytes of other letters as they are.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: the square roots of the shares of its hashed three-byte sequences."""
    data, starts = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + (1 << 20), "right")) - 1)
        letters = LETTERS[data[starts[a]:starts[b]]]
        if len(letters) > 2:
            three = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
            row = np.repeat(np.arange(b - a), np.diff(starts[a:b + 1]))
            whole = (row[:-2] == row[2:]) & (letters[1:-1] != 32)
            place = row[:-2] * FEATURES + (three * np.uint32(2654435761) >> np.uint32(21))
            out[a:b] = np.bincount(place[whole], minlength=(b - a) * FEATURES).reshape(b - a, FEATURES)
        a = b
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss, both sides weighing alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        # No feature vector is longer than the square root of two, which bounds the curvature by four.
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / 4.01
        ahead = new + (new - w) * (k / (k + 3))
        w = new
    return w


class LanguageModel:
    """The fitted machines; ``predict`` gives a language and a score from 0 to 1 for each text."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        self.names = sorted(set(langs))
        family = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        self.family_of = [family.get(lang.lower().replace("_", "-").split("-")[0], lang) for lang in self.names]
        self.families = sorted(set(self.family_of))
        own = np.array([self.family_of[self.names.index(lang)] for lang in langs])
        self.outer = [fit_machine(x, own == f) for f in self.families] if len(self.families) > 1 else []
        self.inner = {}
        for f in self.families:
            members = [i for i, g in enumerate(self.family_of) if g == f]
            for i, j in combinations(members, 2):
                both = (langs == self.names[i]) | (langs == self.names[j])
                self.inner[i, j] = fit_machine(x[both], langs[both] == self.names[i])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = features(texts)
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        score = np.ones(len(x))
        family = np.zeros(len(x), int)
        if self.outer:
            margins = np.stack([x @ w[:-1] + w[-1] for w in self.outer], 1)
            family = margins.argmax(1)
            score = sure(margins.max(1))
        chance = np.full((len(x), len(self.names)), -1.0)
        for k, f in enumerate(self.families):
            members = [i for i, g in enumerate(self.family_of) if g == f]
            chance[np.ix_(family == k, members)] = 1.0 if len(members) == 1 else 0.0
        for (i, j), w in self.inner.items():
            rows = family == self.families.index(self.family_of[i])
            first = sure(x[rows] @ w[:-1] + w[-1])
            rivals = sum(g == self.family_of[i] for g in self.family_of) - 1
            chance[rows, i] += first / rivals
            chance[rows, j] += (1 - first) / rivals
        return np.array(self.names, object)[chance.argmax(1)], score * chance.max(1)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each language, drawn by a hash of their text; None
    without any labelled text that has a letter.  The label ``und`` counts as none."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        (F.col("lang") != UNDETERMINED) & has_letter(F.col("text")))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, per_language / n))]),
                         F.col("lang"))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, RUN_TEXTS):
                part = batch.slice(at, RUN_TEXTS)
                x = features(part.column("text"))
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))],
                                                 names=["lang", "x"])

    sample = drawn.mapInArrow(featured, "lang string, x array<float>").toArrow()
    if not sample.num_rows:  # a few copies of one text may all hash above the share
        sample = rows.limit(per_language).mapInArrow(featured, "lang string, x array<float>").toArrow()
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return LanguageModel(x, np.array(sample.column("lang").to_pylist(), object))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of the predicted ``lang`` and its ``score``; ``und`` and 0 for null or a text without letters."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            runs = [model.predict(part.slice(at, RUN_TEXTS)) for at in range(0, max(len(part), 1), RUN_TEXTS)]
            lang, score = map(np.concatenate, zip(*runs))
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.when(has_letter(text), predict(text)).otherwise(nothing)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the given one of ``parts`` parts by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def recognised(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language can be told: those with a letter in their text and a
    predicted language that scores ``min_score`` or more.

    This leaves out texts such as random letters, which resemble none of the labelled languages,
    and now and then a very short text or one in two languages; a lower ``min_score`` keeps
    more of these.  Without any label there is no classifier, and all texts with a letter stay."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(has_letter(F.col("text")))
    return (docs.select(F.struct("*").alias("row"), language(model, F.col("text")).alias("found"))
            .where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)).select("row.*"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    out = held_out(F.col("doc_id"), 3, 1)
    found = language(fit_languages(docs.where(~out)), F.col("text"))
    return (docs.select("doc_id", out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
