"""Connected components of links between ids, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered_etl.session import stored


def connected(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that links lead to) of every id in `links` (two columns of ids).

    Each round points every id's larger neighbours, and then its smaller ones, to the smallest id it knows, until
    nothing changes.  The links of a round are written to the shared checkpoint folder.
    """
    one, other = links.columns
    edges = stored(links.select(F.greatest(one, other).alias("id"), F.least(one, other).alias("component")).where("id != component").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        larger = both.join(least, "id").where("component > id").select(F.col("component").alias("id"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").select(F.explode(F.array(F.struct("id", "least"), F.struct(F.col("component").alias("id"), "least"))).alias("e"))
        edges = stored(smaller.select("e.id", F.col("e.least").alias("component")).where("id != component").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
