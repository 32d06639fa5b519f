"""Remove every passage of a corpus that has occurred before.

A suffix array finds repeated passages by sorting all suffixes, for instance in rounds that double the
length compared.  A row for every byte would take many times the disk of the texts, so here only sampled
positions, the anchors, are sorted, by hashes of the text around them.  Only the equality of ranks matters,
so a rank is a 64-bit hash and Spark sorts (rank, position) rows.  Three rounds suffice for passages of
``LENGTH`` bytes:

1. Suffixes are ranked by half of ``LENGTH``.  Of all positions only anchors take part: the one
   with the smallest rank in each passage.  As the passage alone decides which position that is,
   equal passages have equal anchors, and one position in 25 stands for all.  Ranks before and
   after the anchor give the rank of its whole surroundings.
2. Anchors with equal ranks in different surroundings are ranked again by blocks of ``BLOCK``
   passages, each by the bytes that its passages share and by all bytes that they cover.
3. Blocks that are equal in part are ranked by single passages.

In each round a row whose surroundings are equal to earlier ones is a repeat, one whose rank is
unique has none, and only the others go on.  Passages never cross documents.  "Earlier" means a
smaller id, or the same document and a smaller start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.shingles import BASE, mixed, powers
from tablehistory.llm.texts import column, slices, text_bytes, unused, with_text_columns, written

LENGTH, HALF, BLOCK = 100, 50, 8
REACH = LENGTH - HALF
#: Filler between documents: longer than what is read around an anchor, and a byte that UTF-8 does not have.
GAP, FILLER = 64, 255
#: Positions ranked at a time, so that the work arrays stay in the processor's cache.
CHUNK = 1 << 17
#: Text bytes within which repeats are found before anything is sent to other tasks.
TOGETHER = 8 << 20

BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
UP = powers(BASE, CHUNK + 4 * LENGTH)
DOWN = powers(pow(BASE, -1, 1 << 64), CHUNK + 4 * LENGTH)


class Ranks:
    """Ranks of all substrings of a piece of text: equal substrings have equal ranks."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * UP[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * DOWN[start] + np.uint64(length))

    def all(self, length: int) -> np.ndarray:
        """Ranks at every start."""
        return mixed((self.sums[length:] - self.sums[:-length]) * DOWN[: len(self.sums) - length] + np.uint64(length))


def spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes with filler before, between and after them, and each text's start and end there."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    starts = offsets[:-1] + GAP * np.arange(1, n + 1)
    out = np.full(len(data) + GAP * n + 4 * LENGTH, FILLER, np.uint8)
    for start, a, b in zip(starts.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        out[start : start + b - a] = data[a:b]
    return out, starts, starts + np.diff(offsets)


def chunks(data: np.ndarray) -> Iterator[tuple[int, int, int, Ranks]]:
    """Ranks for one chunk after another: first position, one past the last, where the ranked piece begins, ranks."""
    last = len(data) - 4 * LENGTH + GAP
    for start in range(GAP, last, CHUNK):
        begin = start - GAP
        yield start, min(start + CHUNK, last), begin, Ranks(data[begin : start + CHUNK + 3 * LENGTH])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: pa.Array) -> dict[str, np.ndarray]:
    """Anchors with their passages: ``text`` number, ``anchor``, ``first`` and ``last`` passage start, and ranks."""
    data, starts, ends = spaced(texts)
    edge = np.zeros(len(data) + 1, np.int8)
    long_enough = ends - starts >= LENGTH
    edge[starts[long_enough]] += 1
    edge[ends[long_enough] - LENGTH + 1] -= 1
    whole = np.cumsum(edge, dtype=np.int8).astype(bool)  # a passage may start here
    found = []
    for start, stop, begin, ranks in chunks(data):
        at = np.flatnonzero(whole[start:stop]) + (start - begin)
        if not len(at):
            continue
        half = ranks.all(HALF)
        marked = half & np.uint64(2**64 - 2**20) | np.arange(len(half), dtype=np.uint64)
        chosen = (smallest(marked, REACH + 1)[at] & np.uint64(2**20 - 1)).astype(np.int64)
        fresh = np.ones(len(at), bool)
        fresh[1:] = chosen[1:] != chosen[:-1]
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(at)) - 1
        anchor = chosen[first]
        around = mixed(half[anchor - HALF] * np.uint64(3) + half[anchor]) + half[anchor + HALF]
        found.append((anchor + begin, at[first] + begin, at[last] + begin, half[anchor], around))
    anchor, first, last, rank, around = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    text = np.searchsorted(starts, anchor, "right") - 1
    origin = starts[text] if len(text) else text
    return {"text": text, "anchor": anchor - origin, "first": first - origin, "last": last - origin, "rank": rank, "around": around}


PLACE = "id {id}, copy int, anchor int, first int, last int"


def ranked_anchors(docs: DataFrame) -> DataFrame:
    """Round 1: the anchors of all documents.

    Of equal surroundings within a slice of the input, all but the earliest are marked as ``seen``
    at once and take a rank of their own, so a passage that is everywhere is not sent everywhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", limit=TOGETHER):
            found = anchors(batch.column("text"))
            text = found["text"]
            position = document_order(batch)[text]
            order = np.lexsort((found["anchor"], position, found["around"], found["rank"]))
            rank, around = found["rank"][order], found["around"][order]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (rank[1:] != rank[:-1]) | (around[1:] != around[:-1])
            earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
            seen = np.zeros(len(order), bool)
            seen[order] = (position[order] != position[earliest]) | (found["anchor"][order] != found["anchor"][earliest])
            ids = batch.column("id").take(pa.array(text))
            rank = np.where(seen, mixed(found["rank"] + found["anchor"].astype(np.uint64) * np.uint64(7) + text.astype(np.uint64)), found["rank"])
            columns = [rank.view(np.int64), found["around"].view(np.int64), seen, ids, batch.column("copy").take(pa.array(text))]
            columns += [found[x].astype(np.int32) for x in ("anchor", "first", "last")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    schema = f"rank long, around long, seen boolean, {PLACE.format(id=docs.schema['id'].dataType.simpleString())}"
    names = ["rank", "around", "seen", "id", "copy", "anchor", "first", "last"]
    return docs.mapInArrow(run, schema)


def document_order(batch: pa.RecordBatch) -> np.ndarray:
    """Numbers that sort as (id, copy) do, nulls first; equal documents have equal numbers."""
    ids = pa.compute.rank(batch.column("id"), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    return ids << 32 | (batch.column("copy").to_numpy().astype(np.int64) + (1 << 31))


def sorted_out(rows: DataFrame) -> DataFrame:
    """Sort rows by rank; keep those that are ``seen``, or ``open`` because equal ranks differ in what is around."""
    earlier = F.rank().over(Window.partitionBy("rank", "around").orderBy("id", "copy", "anchor")) > 1
    group = Window.partitionBy("rank")
    return (
        rows.withColumn("seen", F.col("seen") | earlier)
        .withColumn("open", F.min("around").over(group) != F.max("around").over(group))
        .where("seen or open")
    )


def ranked_blocks(docs: DataFrame, open_anchors: DataFrame) -> DataFrame:
    """Round 2: the passages around open anchors, by blocks; ``passages`` has the rank of each passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts, _ = spaced(batch.column("text"))
            places = batch.column("places")
            of = np.repeat(np.arange(len(places)), pa.compute.list_value_length(places).to_numpy())
            anchor, first, last = (x.to_numpy() + starts[of] for x in places.flatten().flatten())
            order = np.argsort(anchor)
            of, anchor, first, last = of[order], anchor[order], first[order], last[order]
            for start, stop, begin, ranks in chunks(data):
                a, b = np.searchsorted(anchor, (start, stop))
                if a == b:
                    continue
                near, far = (anchor[a:b] - last[a:b]) // BLOCK, (anchor[a:b] - first[a:b]) // BLOCK
                which = np.repeat(np.arange(a, b), far - near + 1)
                block = np.arange(len(which)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + np.repeat(near, far - near + 1)
                top = anchor[which] - BLOCK * block  # the last start in the block
                low, high = np.maximum(top - BLOCK + 1, first[which]), np.minimum(top, last[which])
                shared = ranks(top - begin, LENGTH - BLOCK + 1)
                covered = ranks(top - BLOCK + 1 - begin, LENGTH + BLOCK - 1)
                size = high - low + 1
                ends = np.concatenate([[0], np.cumsum(size)])
                each = np.repeat(low - ends[:-1], size) + np.arange(ends[-1])
                passages = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ranks(each - begin, LENGTH).view(np.int64)))
                row, origin = pa.array(of[which]), starts[of[which]]
                columns = [pa.array(shared.view(np.int64)), pa.array(covered.view(np.int64)), pa.array(np.zeros(len(which), bool))]
                columns += [batch.column("id").take(row), batch.column("copy").take(row)]
                columns += [pa.array((x - origin).astype(np.int32)) for x in (top, low, high)]
                yield pa.RecordBatch.from_arrays([*columns, passages], names)

    places = open_anchors.groupBy("id", "copy").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    # Rows with equal ids and texts are one document, ranked once.
    texts = docs.join(places.withColumnsRenamed({"id": "at_id", "copy": "at_copy"}), F.col("id").eqNullSafe(F.col("at_id")) & (F.col("copy") == F.col("at_copy")))
    schema = f"rank long, around long, seen boolean, {PLACE.format(id=docs.schema['id'].dataType.simpleString())}, passages array<long>"
    names = ["rank", "around", "seen", "id", "copy", "anchor", "first", "last", "passages"]
    return texts.select("id", "copy", "text", "places").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """All passages that occurred before, as ranges of starts: id, copy, ``first``, ``last``.

    ``docs`` has the columns id, copy and text.
    """
    range_columns = ["id", "copy", "first", "last"]
    by_anchor = written(sorted_out(ranked_anchors(docs)).drop("rank", "around"), "anchors")
    blocks = written(sorted_out(ranked_blocks(docs, by_anchor.where("not seen"))).drop("rank", "around"), "blocks")
    single = blocks.where("not seen").select("id", "copy", F.posexplode("passages").alias("i", "rank"), (F.col("first") + F.col("i")).alias("first"))
    again = F.rank().over(Window.partitionBy("rank").orderBy("id", "copy", "first")) > 1
    single = single.withColumn("again", again).where("again").withColumn("last", F.col("first"))
    return by_anchor.where("seen").select(range_columns).unionAll(blocks.where("seen").select(range_columns)).unionAll(single.select(range_columns))


def with_unique_bytes(
    docs: DataFrame, fields: list[T.StructField], describe: Callable[[np.ndarray, np.ndarray], list], id_column: str, text_column: str, keep_text: bool = True
) -> DataFrame:
    """Append columns that ``describe`` computes from each text's bytes and the mask of repeated ones."""
    copy, first, last = (unused(docs, x) for x in ("copy", "first", "last"))
    id_name, copy_name = unused(docs, "at_id"), unused(docs, "at_copy")
    marked = docs.withColumn(copy, F.hash(F.coalesce(F.col(column(text_column)), F.lit(""))))
    found = repeated_passages(marked.select(F.col(column(id_column)).alias("id"), F.col(copy).alias("copy"), F.col(column(text_column)).alias("text")))
    ranges = found.groupBy(F.col("id").alias(id_name), F.col("copy").alias(copy_name)).agg(F.collect_list("first").alias(first), F.collect_list("last").alias(last))
    joined = marked.join(ranges, F.col(column(id_column)).eqNullSafe(F.col(id_name)) & (F.col(copy) == F.col(copy_name)), "left")

    def make():
        def compute(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> list:
            data, offsets = text_bytes(texts)
            edge = np.zeros(len(data) + 1, np.int32)
            origin = np.repeat(offsets[:-1], pa.compute.fill_null(pa.compute.list_value_length(firsts), 0).to_numpy())
            np.add.at(edge, origin + firsts.flatten().to_numpy(), 1)
            np.add.at(edge, origin + lasts.flatten().to_numpy() + LENGTH, -1)
            repeated = np.cumsum(edge[:-1]) > 0
            rows = [describe(data[a:b], repeated[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            return [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]

        return compute

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(f.dataType) for f in fields]
    return with_text_columns(joined.drop(copy, id_name, copy_name), text_column, fields, make, keep_text, [first, last])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without passages of ``LENGTH`` bytes or more that occurred before; every row stays.

    A character of which a part is removed goes as a whole.  A null text stays null.  Rows with
    equal ids are ordered by their texts; rows that are equal in both count as one document.
    """

    def remaining(data: np.ndarray, repeated: np.ndarray) -> list:
        return [data[~repeated].tobytes().decode("utf-8", "ignore")]

    name = unused(docs, "unique")
    out = with_unique_bytes(docs, [T.StructField(name, T.StringType())], remaining, id_column, text_column)
    text = F.when(F.col(column(text_column)).isNotNull(), F.col(name))
    return out.withColumn(text_column, text).select(*map(column, docs.columns))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurred before, and a digest of what is left."""

    def measure(data: np.ndarray, repeated: np.ndarray) -> list:
        runs = int(repeated[:1].sum() + (repeated[1:] & ~repeated[:-1]).sum())
        return [len(data), int(repeated.sum()), runs, hashlib.sha256(data[~repeated].tobytes()).hexdigest()]

    fields = [T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept_sha256", T.StringType())]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_unique_bytes(docs, fields, measure, "doc_id", "text", keep_text=False)
