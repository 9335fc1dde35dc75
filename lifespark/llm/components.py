"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored. Returns
    ``node`` and ``component`` for the nodes that have a link to another
    node, except that a component's smallest node itself has no row.

    Alternates two steps until nothing changes: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller
    neighbours are. Chains shrink geometrically, and a hub's links are
    combined by partial aggregation before they are shuffled.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = tied.groupBy("u").agg(F.min("v").alias("m"))
        pairs = F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))
        edges = saved(
            tied.join(lowest, "u").select(F.inline(pairs)).where("u <> m").select("u", F.col("m").alias("v")).distinct(),
            "links",
        )
