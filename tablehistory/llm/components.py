"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehistory.llm.texts import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has columns a and b.  In each round every node takes the smallest component of its
    neighbours, and then the component of that component, so paths shorten by half or more.
    """
    both = written(edges.select("a", "b").unionAll(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, F.col("a") == F.col("node")).select("node", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        beyond = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = written(nearer.join(beyond, "near").select("node", "old", F.least("near", "far").alias("component")), "components")
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
