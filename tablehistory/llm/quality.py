"""Score text quality with a generalised additive model with pairwise interactions.

A text is described by a few numbers, such as its share of symbols or of repeated words.  Each
number is cut into bins, and the model adds one table entry per number and one per chosen pair
of numbers.  The tables are learnt by boosting: shallow trees on one feature at a time, in
cycles, then small trees on the pairs that explain most of what is left.  A fitted model
is only these tables, so scoring is a few vectorised look-ups and additions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.language_id import fold
from tablehistory.llm.shingles import word_hashes
from tablehistory.llm.texts import text_bytes, with_text_columns

FEATURES = (
    "log_bytes", "letters_upper", "digits", "exclamation", "bars", "common_marks", "other_marks", "not_ascii", "line_ends",
    "word_bytes", "repeats_last_word", "repeats_near_word", "one_word_in_all",
)
BINS, PAIR_BINS = 32, 8

#: Byte classes, in the order of the shares from ``letters_upper`` to ``line_ends``; 0 is anything else.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[33:127] = 6
BYTE_CLASS[ord("a") : ord("z") + 1] = 0
BYTE_CLASS[ord("A") : ord("Z") + 1] = 1
BYTE_CLASS[ord("0") : ord("9") + 1] = 2
BYTE_CLASS[ord("!")] = 3
BYTE_CLASS[ord("|")] = 4
BYTE_CLASS[np.frombuffer(b".,;:'\"?()-", np.uint8)] = 5
BYTE_CLASS[128:] = 7
BYTE_CLASS[10] = 8
CLASSES = 9


def describe(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text, as rows; an empty or null text has zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    n = len(size)
    of = np.repeat(np.arange(n, dtype=np.int32) * CLASSES, size)
    of += BYTE_CLASS[data]
    shares = np.bincount(of, minlength=n * CLASSES).reshape(n, CLASSES)[:, 1:] / np.maximum(size, 1)[:, None]
    words, at = word_hashes(data, offsets)
    count = np.diff(at)
    owner = np.repeat(np.arange(n), count)
    same = [np.bincount(owner[lag:][(words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])], minlength=n) for lag in (1, 2, 3)]
    per_word = np.maximum(count, 1)
    return np.column_stack(
        [np.log1p(size), shares, (size - shares[:, -1] * size) / per_word, same[0] / per_word, (same[1] + same[2]) / per_word, count == 1]
    ).astype(np.float64)


@dataclass
class QualityModel:
    """Bin edges per feature, a table per feature, and a table per chosen pair of features."""

    start: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    single: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[i], features[:, i], "right")]
        coarse = {i for a, b, _ in self.pairs for i in (a, b)}
        bins = {i: np.searchsorted(self.coarse[i], features[:, i], "right") for i in coarse}
        for a, b, table in self.pairs:
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def split_sums(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """The gain of cutting a line of bins after each bin but the last."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    return g[:-1] ** 2 / (w[:-1] + smooth) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + smooth) - g[-1] ** 2 / (w[-1] + smooth)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A step for each bin: the tree with up to ``depth`` levels of best cuts over the bins' sums."""
    if depth and len(gradient) > 1:
        gains = split_sums(gradient, weight, smooth)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > 1e-9:
            return np.concatenate([shallow_tree(g, w, depth - 1, smooth) for g, w in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + smooth))


def fit_tables(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 5, smooth: float = 2.0) -> QualityModel:
    """Boost single features in cycles, then the pairs with the largest remaining gain."""
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    width = features.shape[1]
    edges, coarse = [[cuts(features[:, i], b) for i in range(width)] for b in (BINS, PAIR_BINS)]
    bins, wide = [[np.searchsorted(e[i], features[:, i], "right") for i in range(width)] for e in (edges, coarse)]
    model = QualityModel(float(np.log(mean / (1 - mean))), edges, coarse, [np.zeros(len(e) + 1) for e in edges], [])
    total = np.full(len(labels), model.start)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(width):
            g, w = (np.bincount(bins[i], x, len(model.single[i])) for x in pull())
            step = rate * shallow_tree(g, w, 2, smooth)
            model.single[i] += step
            total += step[bins[i]]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        at = wide[a] * shape[1] + wide[b]
        return at, *(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in pull())

    def gain(pair: tuple[int, int]) -> float:
        _, g, w = cells(*pair)
        return float((g**2 / (w + smooth)).sum() - (g.sum(0) ** 2 / (w.sum(0) + smooth)).sum() - (g.sum(1) ** 2 / (w.sum(1) + smooth)).sum())

    chosen = sorted(combinations(range(width), 2), key=gain, reverse=True)[:n_pairs]
    model.pairs = [(a, b, np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))) for a, b in chosen]
    for _ in range(rounds // 5):
        for a, b, table in model.pairs:
            at, g, w = cells(a, b)
            rows = shallow_tree(g.sum(1), w.sum(1), 1, smooth)
            step = np.empty_like(table)
            for value in np.unique(rows):
                step[rows == value] = rate * shallow_tree(g[rows == value].sum(0), w[rows == value].sum(0), 2, smooth)
            table += step
            total += step.ravel()[at]
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Learn from (doc_id, quality) labels and (doc_id, text) documents.

    About ``sample`` labelled documents are used, chosen by a hash of doc_id, which bounds what
    is broadcast and what the driver receives.  Null labels and ids are left out.  Without any labelled
    document the model scores every text 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = sample / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    fields = [T.StructField("features", T.ArrayType(T.DoubleType()))]
    rows = with_text_columns(texts, "text", fields, lambda: lambda x: [pa.array(list(describe(x)), pa.list_(pa.float64()))], keep_text=False).toArrow()
    if not rows.num_rows:
        return QualityModel(0.0, [], [], [], [])
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_tables(features, rows["quality"].to_numpy().astype(np.float64))


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
    """Append the probability that a text is of good quality; null and empty texts have one too.

    A column called ``name`` is replaced, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, [T.StructField(name, T.DoubleType())], lambda: lambda x: [shared.value.score(describe(x))], keep_text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    scored = with_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
