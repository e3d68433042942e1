"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with a link.

    ``links`` has the columns ``a`` and ``b``, of a type that can be ordered; rows with a
    null, links of a node to itself and repeated links do no harm. Each round ties every
    node's larger neighbours to its smallest one, then its smaller neighbours, until every
    component is a star around its smallest node. Minima are summed up before they are
    shuffled, and no node's neighbours are ever gathered in a row.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = written(edges, "components")
    while True:
        both = edges.union(edges.select("v", "u"))
        lower, higher = F.count_if(F.col("v") < F.col("u")), F.count_if(F.col("v") > F.col("u"))
        if both.groupBy("u").agg(lower.alias("lower"), higher.alias("higher")).filter("lower > 1 OR lower = 1 AND higher > 0").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "components")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(lowest.select("u", "m")).distinct(), "components")
