"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.sources.store import cut


def label_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b`` (undirected, without nulls); the result
    has ``node`` and ``label``. Every round, a node takes the smallest label among
    its own and its neighbours', then the label of that label, so paths halve and
    the number of rounds grows with the logarithm of the longest one. Neighbours are
    reduced by a minimum, which Spark combines before it shuffles: a node with
    very many links is no burden to one task.
    """
    both = cut(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = cut(labels.select("node", F.least("node", "label").alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a"), "left")
        step = step.select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = cut(step.join(jump, "label", "left").select("node", "old", F.least("label", "next").alias("label")))
        labels = step.select("node", "label")
        if step.where("old != label").isEmpty():
            return labels
