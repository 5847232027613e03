"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollframe.session import checkpoint_root

# Links that one task handles with ease; a smaller table is not spread further.
ROWS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: ``id``, ``root``.

    ``links`` has two columns of one orderable type.  Nodes that are the
    smallest of their component, or have no link to another node, are not
    returned; links with a null end are ignored.

    Every step hangs nodes below the smallest neighbour of their neighbour, then
    below the smallest they know, until each component is a star around its
    smallest node.  Steps grow with the logarithm of the longest chain.  Each is
    written to the checkpoint folder, in as few files as its rows need.
    """
    checkpoint_root(links.sparkSession)
    one, other = (links[name] for name in links.columns)
    stars = links.where(one != other).select(F.greatest(one, other).alias("id"), F.least(one, other).alias("root"))
    stars = stars.distinct().checkpoint()
    while True:
        ends = stars.select(F.explode(F.array(
            F.struct(F.col("id").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
            F.struct(F.col("root").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")),
        )).alias("end")).select("end.*")
        nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
        state = nodes.agg(
            F.sum("above").alias("rows"), F.expr("count_if(above > 1 or (above > 0 and below > 0))").alias("unfinished")
        ).first()
        if not state["unfinished"]:
            return stars
        tasks = -(-state["rows"] // ROWS_PER_TASK)
        stars = stars.coalesce(tasks)
        lowest = stars.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("lower"))
        near = stars.join(lowest, "root", "left").select("id", F.coalesce("lower", "root").alias("root")).coalesce(tasks)
        lowest = near.groupBy("id").agg(F.min("root").alias("low"))
        near = near.join(lowest, "id").coalesce(tasks)
        stars = near.select("id", F.col("low").alias("root")).union(
            near.where("root <> low").select("root", "low")
        ).distinct().coalesce(tasks).checkpoint()
