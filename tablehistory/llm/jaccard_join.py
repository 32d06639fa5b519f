"""Find all documents whose word n-grams overlap enough, and the groups that they form.

Two documents are linked when the Jaccard similarity of their sets of n-grams reaches a threshold.
Then they must share one of the few rarest n-grams of each set (its prefix), so only documents
that meet in an inverted index of prefixes are compared, after filters on their lengths, on where
in the prefixes they meet, and on how the rest of their n-grams is spread.  Each pair is verified
once, exactly.

Equal sets are one node, however many documents have them.  A large group of near copies would
still give a pair for every two of its members.  To find the groups it is enough to know links
that connect them: in every list of the index a few nodes, the hubs, are compared with all others,
and what has been connected is not compared again.  Hubs leave their list when they have met the
others, and their number grows from round to round.  After the first round this goes on until the pairs that remain
between unconnected nodes are no more than a few for each row of the index; then all of them are
compared, so no two groups with a link between them stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehistory.llm.components import connected_components
from tablehistory.llm.shingles import WORD_SLICE, mixed, shingle_hashes, word_hashes
from tablehistory.llm.texts import column, slices, text_bytes, unused, written, written_for_now, written_in_parts

SIZE = 5
#: Similarity of at least PARTS / WHOLE.
PARTS, WHOLE = 3, 4
#: N-grams are counted by this many leading bits of their hashes to tell rare from common ones.
COUNT_BITS = 18
#: The spread of a set is its number of n-grams in so many ranges of the hash.
RANGES = 16
#: Counts in so many ranges, up to 127 each, also tell long sets apart that have nothing in common.
FINE_RANGES = 128
#: The remaining pairs are all compared when there are no more than this for each row of the index.
PAIRS_PER_ROW = 64
#: The index is built, and pairs are verified, in so many parts, so that only one part's shuffle files exist at a time.
INDEX_PARTS = VERIFIED_PARTS = 8
#: Fewer pairs than this are not split further.
PART_PAIRS = 5000


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted different n-gram hashes of each text, and the texts' offsets in them."""
    hashes, offsets = shingle_hashes(*word_hashes(*text_bytes(texts)), SIZE)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(offsets)))


def set_names(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """About how often n-grams occur in the corpus, by the leading ``COUNT_BITS`` of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches, "text", limit=WORD_SLICE):
            hashes, _ = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), SIZE)
            counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bits", "n"])

    total = texts.mapInArrow(run, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[total["bits"].to_numpy()] = total["n"].to_numpy()
    return counts


def described_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """For each document: id, ``node`` (its set's name), ``n`` n-grams, their ``spread`` and ``fine_spread``, and the ``prefix``, rarest first.

    A document without words has a null node.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    names = ["id", "node", "n", "spread", "fine_spread", "prefix"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in slices(batches, "text", limit=WORD_SLICE):
            hashes, offsets = ngram_sets(batch.column("text"))
            n = np.diff(offsets)
            owner = np.repeat(np.arange(len(n)), n)
            spread, fine = (
                np.bincount(owner * ranges + (hashes >> np.uint64(65 - ranges.bit_length())).astype(np.int64), minlength=len(n) * ranges)
                for ranges in (RANGES, FINE_RANGES)
            )
            rarest = np.lexsort((hashes, counts[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], owner))
            place = np.arange(len(hashes)) - np.repeat(offsets[:-1], n)
            length = np.where(n > 0, n - -(-PARTS * n // WHOLE) + 1, 0)
            prefix = hashes[rarest][place < length[owner]]
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)) for ends, values in (
                (np.arange(len(n) + 1) * RANGES, spread.astype(np.int32)),
                (np.arange(len(n) + 1) * FINE_RANGES, np.minimum(fine, 127).astype(np.int8)),
                (np.concatenate([[0], np.cumsum(length)]), prefix.view(np.int64)))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(set_names(hashes, offsets), mask=n == 0), pa.array(n), *lists], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, node long, n long, spread array<int>, fine_spread array<tinyint>, prefix array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole set of each wanted (id, node, parts), as ``node`` and ``ngrams`` in bytes, once for each ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # rows that repeat an id and its text come to one task
        for batch in slices(batches, "text", limit=WORD_SLICE):
            hashes, offsets = ngram_sets(batch.column("text"))
            nodes, sets, rows = [], [], []
            for i, (name, node) in enumerate(zip(set_names(hashes, offsets).tolist(), batch.column("node").to_pylist())):
                if name == node and node not in done:  # an id may have several texts
                    done.add(node)
                    nodes.append(node)
                    sets.append(hashes[offsets[i] : offsets[i + 1]].tobytes())
                    rows.append(i)
            parts = batch.column("parts").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary()), parts], ["node", "ngrams", "parts"])

    texts = docs.join(wanted.withColumnRenamed("id", "at"), F.col("id").eqNullSafe(F.col("at"))).select("node", "parts", "text")
    return texts.mapInArrow(run, "node long, ngrams binary, parts array<int>").select("node", "ngrams", F.explode("parts").alias("part"))


def likely_pairs(pairs: DataFrame, nodes: DataFrame, spread: str = "spread") -> DataFrame:
    """Those of the pairs (a, b) whose n-grams are spread alike over the ranges of the hash."""
    about = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col(spread).alias(f"spread_{x}"))
    apart = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    # Sets of n_a and n_b with the least overlap allowed differ in (n_a + n_b) * (WHOLE - PARTS) / (WHOLE + PARTS) n-grams.
    alike = apart * (WHOLE + PARTS) <= (F.col("n_a") + F.col("n_b")) * (WHOLE - PARTS)
    return pairs.join(about("a"), "a").join(about("b"), "b").where(alike).select("a", "b")


def similar(pairs: DataFrame, sets: DataFrame, parts: int) -> DataFrame:
    """Those of the pairs (a, b, part) whose sets are similar enough, written; ``sets`` has the sets that each part needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                keep.append(shared * WHOLE >= (len(x) + len(y) - shared) * PARTS)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verified(part: int) -> DataFrame:
        some, own = (df.where(F.col("part") == part).drop("part") for df in (pairs, sets))
        ngrams = lambda x: own.select(F.col("node").alias(x), F.col("ngrams").alias(f"set_{x}"))
        return some.join(ngrams("a"), "a").join(ngrams("b"), "b").mapInArrow(run, "a long, b long")

    return written_in_parts(verified, parts, "links")


def may_be_similar(first: str, second: str) -> Column:
    """Whether two entries of a list can belong to similar sets, by their lengths and places in the prefixes."""
    n, m, i, j = (F.col(f"{x}.{y}") for y in ("n", "place") for x in (first, second))
    overlap = F.least(n - i, m - j)  # if this is the first n-gram that they share
    return (F.least(n, m) * WHOLE >= F.greatest(n, m) * PARTS) & (overlap * (WHOLE + PARTS) >= (n + m) * PARTS)


def linked_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each document: id, ``n_ngrams`` and ``group``, the smallest id reachable by links.

    A null or empty text has no n-grams and is a group of its own.  A text shorter than an
    n-gram is one n-gram.
    """
    docs = docs.select(F.col(column(id_column)).alias("id"), F.col(column(text_column)).alias("text"))
    with written_for_now(described_sets(docs, ngram_counts(docs.select("text"))), "sets") as whole:
        described = written(whole.select("id", "node", "n"), "documents")
        first = [F.any_value(x).alias(x) for x in ("n", "spread", "fine_spread", "prefix")]
        held = ExitStack()
        prefixes = held.enter_context(written_for_now(whole.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), *first), "nodes"))
    with held:
        nodes = written(prefixes.drop("prefix"), "nodes")
        every = prefixes.select("node", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "ngram"))

        def shared_entries(part: int) -> DataFrame:
            entries = every.where(F.pmod("ngram", F.lit(INDEX_PARTS)) == part)
            # Counts combine before they are shuffled, and a join can split the rows of a common n-gram.
            return entries.join(entries.groupBy("ngram").count().where("count > 1"), "ngram", "left_semi")

        index = written_in_parts(shared_entries, INDEX_PARTS, "index")
    filled = described.where("node is not null")

    links, hubs, most_pairs = None, 1, PAIRS_PER_ROW * index.count()
    group_of = nodes.select("node", F.col("node").alias("component")).limit(0)
    last, before = False, ExitStack()
    while not last:
        now = ExitStack()  # tables that only this round and the start of the next one read
        # Lists whose nodes are all connected have nothing more to tell.
        lists = index.join(group_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_lists = lists.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        lists = lists.join(open_lists, "ngram", "left_semi")
        lists = now.enter_context(written_for_now(lists.select("ngram", F.struct("node", "n", "place", "component").alias("x")), "lists"))
        before.close()
        before = now
        sizes = lists.groupBy("ngram", "x.component").count().groupBy("ngram").agg(F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("within"))
        pairs = sizes.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2)).first()[0]
        if not pairs:
            break
        last = links is not None and pairs <= most_pairs
        # The text that near copies come from has few n-grams of its own, so common ones stand early in its prefix.
        turn = F.row_number().over(Window.partitionBy("ngram").orderBy("x.place", "x.node"))
        hub = lists if last else now.enter_context(written_for_now(lists.withColumn("turn", turn).where(F.col("turn") <= hubs).drop("turn"), "hubs"))
        met = lists.join(hub.select("ngram", F.col("x").alias("hub")), "ngram")
        met = met.where("hub.component <> x.component").where(may_be_similar("hub", "x"))
        pairs = met.select(F.least("hub.node", "x.node").alias("a"), F.greatest("hub.node", "x.node").alias("b")).distinct()
        # The short counts go with many pairs, the long ones only with those that are left.
        pairs = written(likely_pairs(likely_pairs(pairs, nodes), nodes, "fine_spread"), "pairs")
        parts = min(VERIFIED_PARTS, 1 + pairs.count() // PART_PAIRS)
        pairs = pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(parts)).cast("int"))
        members = pairs.select(F.explode(F.array("a", "b")).alias("node"), "part").groupBy("node").agg(F.collect_set("part").alias("parts"))
        # A folder for each part, so that no part reads or shuffles the sets of another.
        with written_for_now(full_sets(docs, nodes.select("id", "node").join(members, "node")), "ngrams", "part") as sets:
            found = similar(pairs, sets, parts)
        links = found if links is None else links.unionAll(found)
        group_of = connected_components(links)
        index = lists.select("x.node", "x.n", "x.place", "ngram").join(hub.select("ngram", "x.node"), ["ngram", "node"], "left_anti")
        hubs *= 4
    before.close()

    named = nodes.join(group_of, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("group"))
    groups = named.join(smallest, "component").select("node", "group")
    alone = described.where("node is null").select("id", F.col("n").alias("n_ngrams"), F.col("id").alias("group"))
    return filled.join(groups, "node").select("id", F.col("n").alias("n_ngrams"), "group").unionAll(alone)


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, and one of rows that repeat its id and text."""
    groups = linked_groups(docs, id_column, text_column)
    key = unused(docs, "kept")
    kept = groups.where(F.col("id").eqNullSafe(F.col("group"))).select(F.col("id").alias(key))
    return docs.join(kept, F.col(column(id_column)).eqNullSafe(F.col(key)), "left_semi").dropDuplicates([id_column, text_column])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity 0.75 or more."""
    found = linked_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("group").alias("component_id"))
