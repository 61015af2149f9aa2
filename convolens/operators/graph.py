"""Connected components of a bipartite graph of nodes and shared values.

Two nodes are linked when they carry the same value; components are closed
transitively.  No node pairs are ever produced: each round sends every
value the smallest label among its nodes, and every node the smallest label
among its values (both are map-side-combinable aggregations), until no label
changes.  Labels converge to the smallest node id of each component.  Each
round's labels are checkpointed to the shared checkpoint folder, which cuts
the lineage and lets a lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Label of every node: the smallest node id of its component.

    `nodes` has one column `node`; `links` has (`node`, `value`) pairs.
    Nodes without links are their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    pairs = links.select(F.col(node).alias("node"), F.col(value).alias("value")).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        by_value = pairs.join(labels, "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = pairs.join(by_value, "value").groupBy("node").agg(F.min("vlabel").alias("offer"))
        updated = labels.join(offered, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("changed"),
        ).checkpoint()
        if updated.where("changed").isEmpty():
            return updated.select("node", "label")
        # A label is a node too: taking its label halves what is left of a long chain.
        further = updated.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = updated.select("node", "label").join(further, "label").select("node", F.col("further").alias("label"))
