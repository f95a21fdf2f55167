"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize

LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that have a link and the smallest node they reach: ``node, component``.

    ``links`` has two columns of comparable nodes, in any order and repeated at will. In
    turns, each node's larger neighbours and then its smaller ones are linked to the
    smallest node around it, until nothing changes. No node's neighbours are gathered, and
    rounds grow with the logarithm of the longest path.
    """
    a, b = links.columns
    star = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    star, before = materialize(star.distinct()), None
    # The links only get fewer; a few tasks for few links save most of the shuffles' files.
    tasks = 4 + star.count() // LINKS_PER_TASK
    star = star.coalesce(tasks)
    # A digest in whole numbers: a sum of fractions would change with the order of the rows.
    while (now := star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()) != before:
        before = now
        both = star.unionByName(star.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy(F.col("node").alias("at")).agg(F.min("component").alias("least"))
        larger = both.join(least, F.col("node") == F.col("at")).where("component > node")
        larger = materialize(larger.select(F.col("component").alias("node"), F.least("node", "least").alias("component")).coalesce(tasks))
        least = larger.groupBy(F.col("node").alias("at")).agg(F.min("component").alias("least"))
        smaller = larger.join(least, F.col("node") == F.col("at")).where("component != least")
        smaller = smaller.select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = least.select(F.col("at").alias("node"), F.col("least").alias("component"))
        star = materialize(smaller.unionByName(least).coalesce(tasks).distinct().coalesce(tasks))
    return star
