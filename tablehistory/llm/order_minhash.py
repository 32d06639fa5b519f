"""Fingerprints of documents that follow edit distance: order MinHash.

Every k-mer of a text is paired with its occurrence number, so repeats count.  For each of
``SKETCHES`` hash functions the ``CHOSEN`` smallest of these pairs are selected, put back in the
order in which they stand in the text, and hashed together.  Two texts agree in a sketch only if
they share the selected k-mers and their order, so moving passages lowers the likeness as edits do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.shingles import mixed
from tablehistory.llm.texts import text_bytes, with_text_columns

#: K is 8 so that a k-mer is one machine word.
K, CHOSEN, SKETCHES = 8, 2, 32
#: K-mers hashed at a time, which bounds memory for long texts.
BLOCK = 4096


MULTIPLIERS = (mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def numbered_kmers(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash for each k-mer of a text and its occurrence number, in text order."""
    n = max(1, len(data) - K + 1)
    padded = np.zeros((n // K + 2) * K, np.uint8)
    padded[: len(data)] = data
    kmers = np.empty((n // K + 1) * K, np.uint64)
    for i in range(K):
        kmers[i::K] = padded[i : i + len(kmers)].view(np.uint64)
    kmers = mixed(kmers[:n])
    # Sorting by the k-mer's upper bits and then by place numbers its occurrences.
    bits = np.uint64(max(1, int(len(kmers) - 1).bit_length()))
    ordered = np.sort((kmers >> bits << bits) | np.arange(len(kmers), dtype=np.uint64))
    places = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.ones(len(kmers), bool)
    first[1:] = (ordered[1:] >> bits) != (ordered[:-1] >> bits)
    starts = np.flatnonzero(first)
    occurrence = np.arange(len(kmers)) - np.repeat(starts, np.diff(np.append(starts, len(kmers))))
    again = occurrence > 0
    at = places[again]
    kmers[at] = mixed(kmers[at] + occurrence[again].astype(np.uint64))
    return (kmers >> np.uint64(32)).astype(np.uint32)


def sketch(data: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """The ``SKETCHES`` 32-bit values of one text, given as bytes; a text shorter than a k-mer counts as one k-mer.

    ``buffer`` is scratch space of ``SKETCHES`` x ``BLOCK`` 32-bit values, shared by many calls.
    """
    items = numbered_kmers(data)
    rows = np.arange(SKETCHES)
    best = np.full((SKETCHES, CHOSEN), np.uint64(2**64 - 1))
    for start in range(0, len(items), BLOCK):
        part = items[start : start + BLOCK]
        hashed = np.multiply(part, MULTIPLIERS[:, None], out=buffer[:, : len(part)])
        found = []
        for _ in range(min(CHOSEN, len(part))):
            at = hashed.argmin(1)
            found.append(hashed[rows, at].astype(np.uint64) << np.uint64(32) | (at + start).astype(np.uint64))
            hashed[rows, at] = np.uint32(2**32 - 1)
        best = np.sort(np.concatenate([best, np.stack(found, 1)], 1), 1)[:, :CHOSEN]
    places = np.sort(best & np.uint64(2**32 - 1), 1)
    missing = places >= len(items)
    chosen = np.where(missing, 0, items[np.where(missing, 0, places).astype(np.int64)]).astype(np.uint64)
    value = np.zeros(SKETCHES, np.uint64)
    for i in range(CHOSEN):
        value = mixed(value * np.uint64(31) + chosen[:, i] + np.uint64(i + 1))
    return value.astype(np.uint32)


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints as hex strings, eight digits a sketch; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    buffer = np.empty((SKETCHES, BLOCK), np.uint32)
    return [sketch(data[a:b], buffer).astype(">u4").tobytes().hex() for a, b in zip(offsets[:-1], offsets[1:])]


def with_fingerprints(docs: DataFrame, names: dict[str, str], keep_text: bool = True) -> DataFrame:
    """Append fingerprints: ``names`` maps each text column to the name of its fingerprint.

    Equal texts have equal fingerprints, and null counts as empty.
    """
    fields = [T.StructField(name, T.StringType()) for name in names.values()]
    return with_text_columns(docs, list(names), fields, lambda: lambda *texts: [fingerprints(x) for x in texts], keep_text)


def likeness(a: Column, b: Column) -> Column:
    """The share of sketches in which two fingerprints agree, from 0 to 1; null if either is null."""
    parts = [F.when(F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8), 1).otherwise(0) for i in range(SKETCHES)]
    return F.when(a.isNotNull() & b.isNotNull(), sum(parts[1:], parts[0]) / F.lit(float(SKETCHES)))
