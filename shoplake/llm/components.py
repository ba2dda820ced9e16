"""Connected components of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: long, not null) with the smallest id they reach: id, component.

    Alternates two steps until no link changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Links turn
    into stars around the smallest ids in a logarithmic number of rounds. The
    links of each round are written, so a lost executor costs one round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(handed.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = now
