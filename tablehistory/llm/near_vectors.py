"""Link all vectors that point nearly the same way, and group them.

Iterative quantisation learns a rotation after which the signs of the coordinates are balanced and change
little between near vectors; they are a vector's binary code.  The code is cut into parts, each with a hash
table of its own.  A vector stands in each table under its part, and under the parts it would have if its
least certain signs were turned; vectors that meet in a table and whose codes differ little are compared by
their cosine.

A large group of near copies would make a pair of every two of its members.  So a crowded entry of a table
first draws a ball around the mean of its vectors, small enough that all vectors in the ball are linked.  From
then on the ball is compared as a whole, and its members one by one only with what lies at its edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.llm.block_pairs import for_block_pairs, matrix
from tablehistory.llm.components import connected_components
from tablehistory.llm.texts import written
from tablehistory.llm.vector_search import USABLE

#: Bits of a code, its parts, and the entries of a vector in each part's table.  With these values, 3 of 10,000
#: random pairs at a cosine of 0.95 in 64 dimensions are missed, and none in 40,000 at 0.97.
BITS, TABLES, ENTRIES = 64, 4, 8
UNCERTAIN = 5
#: Most vectors that the rotation is learned from, and the steps of learning.
SAMPLE, STEPS = 20_000, 30
#: Different bits, at most, of the codes of two linked vectors, and what a ball adds to that for its width.
DIFFERENT, BALL_DIFFERENT = 18, 4
#: An entry is crowded if it has this many vectors, and this many times the average.
CROWD, CROWD_TIMES = 32, 8
#: Room for rounding, in radians, where angles decide for a whole ball.
ROUNDING = 1e-6


def unit(column: pa.Array) -> np.ndarray:
    values = matrix(column)
    values = values / np.abs(values).max(1, initial=0, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def learned_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and the directions whose signs lose least of the centred vectors, as columns."""
    mean = vectors.mean(0)
    centred = vectors - mean
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    seen = centred @ main
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(STEPS):
        left, _, right = np.linalg.svd(seen.T @ np.where(seen @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return mean, main @ turn


def table_entries(seen: np.ndarray) -> np.ndarray:
    """The entries of each vector in all tables, its own first in each; the number of the table is in the low bits."""
    entries = []
    for table, part in enumerate(np.array_split(seen, min(TABLES, seen.shape[1]), axis=1)):
        own = ((part > 0) << np.arange(part.shape[1])).sum(1)
        least = np.argsort(np.abs(part), 1)[:, :UNCERTAIN]
        chosen = np.arange(1 << least.shape[1])[:, None] >> np.arange(least.shape[1]) & 1
        cost = np.take_along_axis(part * part, least, 1) @ chosen.T
        turned = (1 << least) @ chosen.T
        entries.append((own[:, None] ^ np.take_along_axis(turned, np.argsort(cost, 1, kind="stable")[:, :ENTRIES], 1)) * TABLES + table)
    return np.concatenate(entries, 1)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add ``point`` (length 1), ``code`` and ``entries`` to each vector."""
    spark, count = vectors.sparkSession, vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) <= 1_000_003 * 0.9 * SAMPLE / max(count, 1)).limit(SAMPLE)
    shared = spark.sparkContext.broadcast(learned_rotation(unit(sample.orderBy("node").toArrow()["vector"])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, rotation = shared.value
        for batch in batches:
            points = unit(batch.column("vector"))
            seen = (points - mean) @ rotation
            code = ((seen > 0).astype(np.uint64) << np.arange(seen.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64).view(np.int64)
            lists = [pa.array(list(x)) for x in (points, table_entries(seen))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), lists[0], pa.array(code), lists[1]], names)

    names = ["node", "copies", "point", "code", "entries"]
    return vectors.select("node", "copies", "vector").mapInArrow(read, "node long, copies long, point array<double>, code long, entries array<long>")


def cosine(a: str, b: str) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def angle(a: str, b: str) -> F.Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine(a, b))))


def with_balls(coded: DataFrame, width: int, reach: float) -> DataFrame:
    """Add ``part_of`` to each vector: the crowded entry whose ball it lies in, or a number of its own below zero."""
    own = F.transform(F.sequence(F.lit(0), F.lit(min(TABLES, width) - 1)), lambda i: F.get("entries", i * (F.size("entries") / min(TABLES, width)).cast("int")))
    crowd = max(CROWD, CROWD_TIMES * coded.count() >> min(BITS, width) // min(TABLES, width))
    listed = coded.select("node", F.explode(own).alias("entry"))
    crowded = listed.groupBy("entry").agg(F.count("*").alias("size")).where(F.col("size") >= crowd)
    chosen = listed.join(crowded, "entry").groupBy("node").agg(F.max(F.struct("size", "entry"))["entry"].alias("entry"))
    placed = written(coded.select("node", "point").join(chosen, "node"), "crowded")
    centres = placed.groupBy("entry").agg(F.array(*(F.avg(F.col("point")[i]) for i in range(width))).alias("mean"))
    length = F.sqrt(cosine("mean", "mean"))
    centres = centres.where(length > 0.5).select("entry", F.transform("mean", lambda x: x / length).alias("centre"))
    inside = placed.join(centres, "entry").withColumn("off", angle("point", "centre")).where(F.col("off") <= reach / 2 - ROUNDING)
    return coded.join(inside.select("node", "entry", "centre", "off"), "node", "left").select(
        "node", "copies", "point", "code", "entries", F.coalesce("entry", -1 - F.col("node")).alias("part_of"),
        F.coalesce("centre", "point").alias("centre"), F.coalesce("off", F.lit(0.0)).alias("off"),
    )


def near_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Append to each row of ``vectors`` (columns id and vector) its links and its group.

    Two rows are linked if the cosine of their vectors is at least ``least`` in double precision.  ``n_links``
    counts the rows linked with this one; ``component`` is the smallest id that links lead to, its own
    included.  Columns of these names are replaced.

    Rows whose vector is null, zero, holds a null or an entry that is not finite, or has another length than
    most, link with nothing.  Repeated rows and equal vectors link with each other; null ids never name
    a group.  An empty table gives no rows.
    """
    vectors = vectors.drop("n_links", "component")
    usable = vectors.where(USABLE)
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return vectors.withColumns({"n_links": F.lit(0).cast("long"), "component": F.col("id")})
    width, reach = length["n"], float(np.arccos(least))
    different = usable.where(F.size("vector") == width).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    # Numbers are fixed by writing the table.
    different = written(different.withColumn("node", F.monotonically_increasing_id()), "vectors")
    members = written(with_balls(written(with_codes(different), "codes"), width, reach), "members")

    is_ball = F.col("part_of") >= 0
    balls = members.where(is_ball).groupBy("part_of").agg(F.sum("copies").alias("total"), F.max("off").alias("radius"), F.first("centre").alias("centre"))
    wholes = balls.unionByName(members.where(~is_ball).select("part_of", F.col("copies").alias("total"), F.lit(0.0).alias("radius"), "centre"))

    # A ball's members stand in the tables under the code of one of them.
    ball_codes = members.where(is_ball).groupBy("part_of").agg(F.min_by("code", F.struct("off", "node")).alias("ball_code"))
    own_code = F.when(~is_ball, F.col("code")).alias("code")
    entries = members.select("part_of", own_code, F.explode("entries").alias("entry")).distinct()  # a ball has few different ones
    entries = entries.join(ball_codes, "part_of", "left").select("part_of", F.coalesce("code", "ball_code").alias("code"), "entry")
    a, b = (entries.select("entry", F.col("part_of").alias(x), F.col("code").alias(f"{x}_code")) for x in "ab")
    apart = F.bit_count(F.col("a_code").bitwiseXOR(F.col("b_code")))
    allowed = DIFFERENT + BALL_DIFFERENT * ((F.col("a") >= 0).cast("int") + (F.col("b") >= 0).cast("int"))
    met = a.join(b, "entry").where((F.col("a") < F.col("b")) & (apart <= allowed)).select("a", "b").distinct()

    side = lambda x: wholes.select(F.col("part_of").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("total", "radius", "centre")))
    between = angle("a_centre", "b_centre")
    widths = F.col("a_radius") + F.col("b_radius")
    single = (F.col("a") < 0) & (F.col("b") < 0)
    linked = F.when(single, cosine("a_centre", "b_centre") >= least).when(between + widths <= reach - ROUNDING, True).when(between - widths > reach + ROUNDING, False)
    pairs = met.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_total", "b_total", linked.alias("linked"))
    pairs = written(pairs.where("linked is null or linked"), "pairs")

    sided = lambda x: pairs.where("linked is null").select("a", "b", F.col(x).alias("part_of")).join(members.select("part_of", "node", "copies", "point"), "part_of").drop("part_of")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        near = matrix(left["point"]) @ matrix(right["point"]).T >= least if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
        links = np.concatenate([near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near]).astype(np.int64)
        both = pa.concat_tables([left, right]).select(["a", "b", "node"]).append_column("links", pa.array(links))
        return both.filter(pa.array(links > 0))

    edge = written(for_block_pairs(sided("a"), sided("b"), ["a", "b"], compare, "a long, b long, node long, links long"), "edges")
    whole = pairs.where("linked")
    of_parts = whole.select(F.col("a").alias("part_of"), F.col("b_total").alias("links")).unionAll(whole.select("b", "a_total"))
    of_parts = wholes.select("part_of", F.col("total").alias("links")).unionAll(of_parts).groupBy("part_of").agg(F.sum("links").alias("links"))
    of_nodes = edge.groupBy("node").agg(F.sum("links").alias("more"))
    groups = connected_components(whole.select("a", "b").unionAll(edge.select("a", "b").distinct())).withColumnsRenamed({"node": "part_of", "component": "group"})
    counted = (
        members.select("node", "part_of").join(of_parts, "part_of").join(of_nodes, "node", "left").join(groups, "part_of", "left")
        .select("node", (F.col("links") + F.coalesce("more", F.lit(0)) - 1).alias("n_links"), F.coalesce("group", "part_of").alias("group"))
        .join(different, "node")
    )
    counted = written(counted.select("vector", "n_links", "group", "least_id"), "counted")
    named = counted.join(counted.groupBy("group").agg(F.min("least_id").alias("component")), "group").select("vector", "n_links", "component")
    found = vectors.join(named, "vector", "left")
    return found.select(*vectors.columns, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings: links, group, and whether the row stays when one of each group is kept."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = near_groups(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
