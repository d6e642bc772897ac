"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.session import work_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read again, with its true size known to the planner."""
    path = work_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _followed(offers: DataFrame) -> DataFrame:
    """Every label with the end of its chain of offers; each pass halves the chains."""
    while True:
        further = offers.select(F.col("label").alias("lower"), F.col("lower").alias("lowest"))
        offers = stored(
            offers.join(further, "lower", "left").select(
                "label", F.coalesce("lowest", "lower").alias("lower"), F.col("lowest").isNotNull().alias("moved")
            )
        )
        if offers.where("moved").isEmpty():
            return offers.select("label", "lower")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of an edge (a, b).

    Nodes start with the smallest value next to them as their label. In each
    round every label takes the smallest label that any of its nodes touches,
    followed to its end, until no edge joins two labels; at least half of the
    labels that can merge do so in a round. Every step is an aggregate or a join
    against one row per label, stored in between; Spark splits joins on labels
    that hold a large share of the nodes.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct())
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        beside = labels.select(F.col("a").alias("b"), F.col("label").alias("beside"))
        lowest = both.join(beside, "b").groupBy("a").agg(F.min("beside").alias("beside"))
        offers = stored(
            labels.join(lowest, "a").where("beside < label").groupBy("label").agg(F.min("beside").alias("lower"))
        )
        if offers.isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
        merged = labels.join(_followed(offers), "label", "left")
        labels = stored(merged.select("a", F.coalesce("lower", "label").alias("label")))
