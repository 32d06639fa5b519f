"""Pack documents into few token sequences of a fixed size.

Documents are tokenized, longer ones are cut, and the pieces' lengths are counted.  The packing is
planned on these counts alone, so its cost does not depend on the number of documents:

1. Lengths are put into classes, and all patterns of up to three classes that fill a sequence
   are enumerated.
2. Non-negative least squares finds how often each pattern should be used so that the patterns
   together need as many pieces of each class as there are.
3. The rounded-down patterns are carried out with exact lengths; the last piece of each is the
   longest one that still fits.
4. What is left goes, longest first, where it leaves the least room.

The plan places runs of equally long pieces, so each piece finds its sequence from its number
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.texts import column, slices, written
from tablehistory.llm.token_cache import default_vocabulary, library_cache

CLASSES = 128


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of at most ``size``; a null text is empty."""
    schema = T.StructType(
        [
            docs.select(column(id_column)).schema[0],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = library_cache(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, text_column):
            ids, offsets = cache.encode(batch.column(text_column))
            lengths = np.diff(offsets) + 1
            pieces = -(-lengths // size)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(lengths[owner] - start, size)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = []
            for a, n, of in zip((offsets[owner] + start).tolist(), length.tolist(), offsets[owner + 1].tolist()):
                last = a + n > of
                check = zlib.crc32(data[4 * a : 4 * (a + n - last)])
                sums.append(zlib.crc32(end, check) if last else check)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                schema.names,
            )

    return docs.select(column(id_column), column(text_column)).mapInArrow(run, schema)


def filling_patterns(classes: int) -> np.ndarray:
    """All ways to fill ``classes`` units with up to three parts, largest first; 0 stands for no part."""
    a, b = np.meshgrid(np.arange(1, classes + 1), np.arange(classes + 1), indexing="ij")
    c = classes - a - b
    fits = (c >= 0) & (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]], 1)


def non_negative_fit(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares with a growing set of used patterns."""
    matrix = np.zeros((len(wanted), len(patterns)))
    for part in patterns.T:
        np.add.at(matrix, (part, np.arange(len(patterns))), 1)
    matrix[0] = 0
    used = np.zeros(len(patterns), bool)
    amount = np.zeros(len(patterns))
    for _ in range(3 * len(wanted)):
        pull = np.where(used, -np.inf, matrix.T @ (wanted - matrix @ amount))
        best = int(pull.argmax())
        if pull[best] <= 1e-6 * max(1.0, wanted.max()):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            solved = np.linalg.lstsq(matrix[:, at], wanted, rcond=None)[0]
            if (solved > 0).all():
                break
            negative = solved <= 0
            now = amount[at]
            step = min(1.0, float((now[negative] / np.maximum(now[negative] - solved[negative], 1e-12)).min()))
            amount[at] = now + step * (solved - now)
            used[at[negative & (amount[at] <= 1e-9 * max(1.0, wanted.max()))]] = False
            amount[~used] = 0
            if not used.any():
                return amount
        amount[:] = 0
        amount[at] = solved
    return amount


@dataclass
class PackingPlan:
    """Runs of equally long pieces and where they go: piece ``first`` + i of a length goes into sequence
    ``sequence`` + i, at ``offset``."""

    size: int
    left: np.ndarray
    taken: np.ndarray = field(init=False)
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        self.taken = np.zeros_like(self.left)

    def put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), sequence, offset))
        self.taken[length] += n
        self.left[length] -= n

    def open(self, lengths: list[int], n: int) -> None:
        """Start ``n`` sequences that all begin with pieces of these lengths."""
        offset = 0
        for length in lengths:
            self.put(length, n, self.sequences, offset)
            offset += length
        if offset < self.size:
            self.room[self.size - offset].append((self.sequences, n))
        self.sequences += n

    def longest(self, low: int, high: int) -> int:
        """The greatest length from ``low`` to ``high`` of which pieces are left, or 0."""
        found = np.flatnonzero(self.left[low : high + 1])
        return low + int(found[-1]) if len(found) else 0

    def use(self, pattern: list[int], times: int, width: int) -> None:
        while times:
            lengths: list[int] = []
            for i, part in enumerate(pattern):
                free = self.size - sum(lengths)
                last = i == len(pattern) - 1
                found = self.longest(1 if last else (part - 1) * width + 1, free if last else min(part * width, free))
                if not found or self.left[found] <= lengths.count(found):
                    return
                lengths.append(found)
            n = min(times, *(int(self.left[x]) // lengths.count(x) for x in lengths))
            self.open(lengths, n)
            times -= n

    def fill(self) -> None:
        """Place all that is left, longest first, where it leaves the least room."""
        while length := self.longest(1, self.size):
            n = int(self.left[length])
            gap = min((g for g in self.room if g >= length), default=0)
            if not gap:
                together = self.size // length
                self.open([length] * min(together, n), max(1, n // together))
                continue
            first, there = self.room[gap].pop()
            if not self.room[gap]:
                del self.room[gap]
            n = min(n, there)
            self.put(length, n, first, self.size - gap)
            if n < there:
                self.room[gap].append((first + n, there - n))
            if gap > length:
                self.room[gap - length].append((first, n))


def plan_packing(counts: dict[int, int], size: int) -> PackingPlan:
    """Plan sequences of ``size`` for so many pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    left[list(counts)] = list(counts.values())
    plan = PackingPlan(size, left)
    if left[size]:
        plan.open([size], int(left[size]))
    classes = min(CLASSES, size)
    width = -(-size // classes)
    wanted = np.bincount(-(-np.arange(size + 1) // width), plan.left, classes + 1)
    patterns = filling_patterns(classes)
    amount = np.floor(non_negative_fit(patterns, wanted)).astype(np.int64)
    for i in np.argsort(-patterns[:, 0], kind="stable"):
        if amount[i]:
            plan.use([int(x) for x in patterns[i] if x], int(amount[i]), width)
    plan.fill()
    return plan


def packed(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Pieces of a length are numbered in several groups side by side, so a common length is no
    single task's work.  ``pieces`` is read more than once and should be a written table.
    """
    spark = pieces.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(*map(column, order)), F.lit(spread)).cast("int"))
    sizes = grouped.groupBy("length", "group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    numbered = grouped.withColumn("number", F.row_number().over(Window.partitionBy("length", "group").orderBy(*map(column, order))))
    numbered = numbered.join(sizes.select("length", "group", before.alias("before")), ["length", "group"])
    numbered = numbered.select(*map(column, pieces.columns), (F.col("before") + F.col("number") - 1).alias("number"))

    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, size)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(runs)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | number, "right") - 1
            columns = batch.columns[:-1] + [pa.array(runs[at, 2] + number - runs[at, 1]), pa.array(runs[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbered.mapInArrow(run, schema)


def packed_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, without gaps from 0."""
    pieces = written(token_pieces(docs, vocabulary, size, end_id), "pieces")
    return packed(pieces, size, ["doc_id", "piece", "ids_crc32"])


def document_sequences(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary or default_vocabulary())
