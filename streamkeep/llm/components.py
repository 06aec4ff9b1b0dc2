"""Connected components of links that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.operators.reuse import reuse


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node it can reach.

    Each pass gives a node the smallest label among its own, its neighbours' and its label's
    label, until no label changes. Labels are minima, which Spark combines before the shuffle, so
    a node with very many links is no hot key. Rows with a null end and links of a node to itself
    are ignored; repeated links change nothing; no links give no rows.
    """
    one_way = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = reuse(one_way.unionAll(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = reuse(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")))
    total = _total(labels)
    while total is not None:
        of_neighbour = labels.select(F.col("a").alias("b"), "label")
        of_label = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        labels = reuse(
            labels.unionByName(edges.join(of_neighbour, "b").select("a", "label"))
            .unionByName(labels.join(of_label, "label").select("a", F.col("next").alias("label")))
            .groupBy("a")
            .agg(F.min("label").alias("label"))
        )
        before, total = total, _total(labels)
        if total == before:  # labels only ever fall
            break
    return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))


def _total(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
