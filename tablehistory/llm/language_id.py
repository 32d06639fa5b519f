"""Predict the language of texts by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to ``ORDER`` bytes long, holds how often each byte
followed each context in training texts.  The code length of a text under a language is the sum
over its bytes of the bits that the longest known context needs for the byte; a byte not seen
after a context costs an escape there and is then coded by the next shorter context (escape
method C: as many escapes as different bytes were seen).  The language with the shortest code
wins.  The statistics are frozen after training, so texts are scored independently.

The trees are stored as sorted arrays with one column per language, so all languages are scored
in one pass over a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.texts import slices, text_bytes, with_text_columns

ORDER = 4
#: Bytes scored at a time.
BLOCK = 1 << 18
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """For each order: sorted context-and-byte keys with their bits, sorted contexts with their escapes' bits."""

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts with the ``ORDER`` bytes before it, as one integer, and the texts' offsets.

    Line feeds stand before the start of a text.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    n = len(offsets) - 1
    padded = np.full(len(data) + n * ORDER, 10, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * ORDER, np.diff(offsets))
    padded[at] = data
    out = np.zeros(len(data), np.uint64)
    for back in range(ORDER + 1):
        out |= padded[at - back].astype(np.uint64) << np.uint64(8 * back)
    return out, offsets


def tail(keys: np.ndarray, order: int) -> np.ndarray:
    """The keys cut to contexts of ``order`` bytes."""
    return keys & np.uint64((1 << 8 * (order + 1)) - 1)


def count_grams(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """How often each full-length context and byte occurs per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            languages = batch.column(language_column)
            for language in languages.unique().to_pylist():
                keys, _ = grams(batch.column(text_column).filter(pc.equal(languages, language)))
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), found.astype(np.int64), n], ["language", "gram", "n"])

    return docs.mapInArrow(run, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


def build_model(languages: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Turn counts of full-length contexts into bits for every order; the trees are built from the root up."""
    names, which = np.unique(languages, return_inverse=True)
    model = LanguageModel(names.tolist(), [], [], [], [])
    for order in range(ORDER + 1):
        if order:
            known, at = np.unique(tail(keys, order), return_inverse=True)
        else:
            known, at = np.arange(256, dtype=np.uint64), tail(keys, 0).astype(np.int64)
        seen = np.zeros((len(known), len(names)))
        np.add.at(seen, (at, which), counts)
        contexts, of = np.unique(known >> np.uint64(8), return_inverse=True)
        total = np.zeros((len(contexts), len(names)))
        different = np.zeros_like(total)
        np.add.at(total, of, seen)
        np.add.at(different, of, seen > 0)
        escape = np.where(total > 0, -np.log2(np.maximum(different, 1) / np.maximum(total + different, 1)), 0)
        shorter = model.bits[-1][np.searchsorted(model.keys[-1], tail(known, order - 1))] if order else np.full(seen.shape, 8.0)
        bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / (total + different + (total == 0))[of]), escape[of] + shorter)
        for stored, value in ((model.keys, known), (model.bits, bits.astype(np.float32)), (model.contexts, contexts), (model.escapes, escape.astype(np.float32))):
            stored.append(value)
    return model


def found_in(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes under each language, as rows of a matrix."""
    keys, offsets = grams(texts)
    out = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(keys), BLOCK):
        part = keys[start : start + BLOCK]
        bits = np.zeros((len(part), len(model.languages)), np.float32)
        left = np.arange(len(part))
        for order in range(ORDER, -1, -1):
            wanted = tail(part[left], order)
            at, hit = found_in(model.keys[order], wanted)
            bits[left[hit]] += model.bits[order][at[hit]]
            left, wanted = left[~hit], wanted[~hit]
            at, hit = found_in(model.contexts[order], wanted >> np.uint64(8))
            bits[left[hit]] += model.escapes[order][at[hit]]
        edges = np.clip(offsets - start, 0, len(part))
        touched = np.flatnonzero(edges[1:] > edges[:-1])
        out[touched] += np.add.reduceat(bits, edges[:-1][touched], axis=0, dtype=np.float64)
    return out


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Learn from labelled texts; rows without text or language are left out.

    About ``per_language`` different texts of each language are used, all if it has no more, chosen by
    a hash of the text; this bounds the size of the model and of what the driver receives.  Copies
    of a text count once.  Without any labelled text the model knows no language.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("text is not null and language is not null")
    # Hashes stand for the texts here, so that only the chosen texts are shuffled.
    sizes = labelled.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    share = F.broadcast(sizes.select("language", (F.lit(float(per_language)) / F.col("texts")).alias("share")))
    chosen = labelled.join(share, "language").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    counts = count_grams(chosen.select("text", "language").distinct(), "text", "language").toArrow()
    if not counts.num_rows:
        return LanguageModel([], [], [], [], [])
    return build_model(
        counts["language"].to_numpy(), counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy()
    )


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``lang_pred`` and ``score``, the probability that the code lengths give the prediction.

    A null text, one without a letter, and any text if the model knows no language, is ``und`` with
    score 0.  Columns of these names are replaced, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        names = np.array(model.languages, object)

        def compute(texts: pa.Array) -> list:
            if not model.languages:
                return [pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts))]
            bits = code_lengths(model, texts)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            return [pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), np.where(letters, score, 0.0)]

        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, text_column, fields, make, keep_text)


def fold(key: Column, folds: int) -> Column:
    """A fixed fold number for each key, from the checksum of its text."""
    return F.crc32(key.cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    predicted = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")
