"""Join and graph helpers that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def spread_join(big: DataFrame, small: DataFrame, on: list[str], by: Column, how: str = "inner") -> DataFrame:
    """Join ``small``, which has one row per key, to ``big``, whose keys may be very unequal.

    The rows of a key in ``big`` are dealt over :data:`SALTS` parts by a hash of ``by`` (a
    column that tells rows apart), and ``small`` is repeated for each part, so no task
    gets a hot key whole.  The parts follow from the data, so a recomputed task deals alike.
    """
    salted = big.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SALTS)))
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [*on, "_part"], how).drop("_part")


def connected(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it is linked with.

    Returns ``node, component``.  Each step takes the smallest label among a node's
    neighbours and then the label of that label, so long chains shrink by more than half.
    Labels are checkpointed after each step; nothing but a count reaches the driver.
    """
    # Many edges to the same few hubs say the same: tie each node to its smallest neighbour
    # only, and that one to the node's other smaller neighbours.
    down = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).where("a < b").distinct()
    low = down.select(F.min("a").over(Window.partitionBy("b")).alias("low"), "a", "b")
    edges, src, dst = low.select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")), "a", "b"
    both = (
        edges.select(F.col(src).alias("node"), F.col(dst).alias("other"))
        .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("other")))
        .where("node <> other")
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("to"))
        ends = labels.select(F.col("node").alias("to"), F.col("component").alias("end"))
        step = lower.join(ends, "to").select("node", F.col("end").alias("component"), (F.col("end") < F.col("component")).alias("moved"))
        step = step.checkpoint()
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels
