"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Each positive of an anchor asks for the best negatives within a window of scores that lies below its own
score.  The windows of one anchor overlap, so they are not searched one by one.  Their upper limits cut the
scores into disjoint slots; each block of rows keeps only its best few rows of every slot, and so does each
merge of blocks.  Read from its own slot downwards, the list of slots then answers every window: its
first rows are the best ones below the upper limit, and those under the lower limit are left out.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehistory.llm.block_pairs import first_rows, for_block_pairs, matrix

USABLE = "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; floating point serves where it is exact."""
    largest = [float(np.abs(x).max(initial=0)) for x in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def best(ids: np.ndarray, score: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest allowed scores, ties to smaller ids."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[score[at] >= np.partition(score[at], len(at) - count)[len(at) - count]]
    return at[np.lexsort((ids[at], -score[at]))[:count]]


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The best negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both inputs have columns id, label and vector; others are ignored.  Scores are inner products of the
    components times ``scale``, rounded down.  An anchor's positives are its ``positives`` best rows of the same
    label and another id; a negative has another label and a score within ``band``, in percent of the positive's
    score.  Ties go to the smaller id.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part, and
    only vectors of equal length are compared.  A row that stands several times counts each time, an anchor
    once per id.  Empty tables, anchors without a positive and positives with a negative score or an empty
    window give no rows.  Scores must fit a 64-bit integer.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = lambda df: (
        df.select("id", "label", "vector").where(USABLE).where("id is not null and label is not null")
        .select(F.col("id").cast("long"), F.col("label").cast("string"), F.size("vector").alias("length"), whole.alias("vector"))
    )
    vectors, anchors = usable(vectors), usable(anchors)
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "length", "vector")).alias("row")).select("id", "row.*")

    def nearest_of_label(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, found = rows["id"].to_numpy(), np.array(rows["label"], object), []
        score = scores(matrix(asked["vector"], np.int64), matrix(rows["vector"], np.int64)) if len(asked) and len(rows) else []
        for anchor, label, s in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), score):
            at = best(ids, s, (labels == label) & (ids != anchor), positives)
            found.append((np.full(len(at), anchor), ids[at], s[at]))
        return table(found, ["anchor_id", "positive_id", "positive_score"])

    schema = "anchor_id long, positive_id long, positive_score long"
    near = for_block_pairs(anchors, vectors, ["length"], nearest_of_label, schema)
    near = first_rows(near, ["anchor_id"], [F.desc("positive_score"), "positive_id"], positives, "place").where("positive_score >= 0")
    limited = near.withColumns({
        "lower": F.expr(f"({band[0]} * positive_score + 99) div 100"), "upper": F.expr(f"({band[1]} * positive_score) div 100"),
    })
    slots = limited.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min("lower").alias("lowest")
    )

    def best_of_slots(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, found = rows["id"].to_numpy(), np.array(rows["label"], object), []
        score = scores(matrix(asked["vector"], np.int64), matrix(rows["vector"], np.int64)) if len(asked) and len(rows) else []
        for anchor, label, uppers, lowest, s in zip(*(asked[x].to_pylist() for x in ("id", "label", "uppers", "lowest")), score):
            other = labels != label
            for upper, below in pairwise([*uppers, lowest - 1]):
                at = best(ids, s, other & (s <= upper) & (s > below), negatives)
                found.append((np.full(len(at), anchor), np.full(len(at), upper), ids[at], s[at]))
        return table(found, ["anchor_id", "slot", "negative_id", "negative_score"])

    schema = "anchor_id long, slot long, negative_id long, negative_score long"
    kept = for_block_pairs(anchors.join(slots, "id"), vectors, ["length"], best_of_slots, schema)
    kept = first_rows(kept, ["anchor_id", "slot"], [F.desc("negative_score"), "negative_id"], negatives)
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("negative_score")).alias("order"), "negative_id", "negative_score", "slot")))
    answers = limited.join(kept.groupBy("anchor_id").agg(in_order.alias("kept")), "anchor_id")
    from_slot = F.slice(F.filter("kept", lambda x: x["slot"] <= F.col("upper")), 1, negatives)
    return (
        answers.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(from_slot, lambda x: x["negative_score"] >= F.col("lower"))))
        .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), "col.negative_id", "positive_score", "col.negative_score")
    )


def table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in columns], names)
