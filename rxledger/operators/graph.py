"""Connected components, and party entity resolution on top of them.

Components are found by contraction: every node picks a representative among
itself and its neighbours, and the edges are redrawn between representatives
until none is left. Picking the smallest neighbour collapses a star in one
round however many members it has; picking by a random order, every other
round, also shortens long chains by a constant share, so the number of rounds
grows with the logarithm of the graph. Each step is written to the checkpoint
folder first. That cuts the lineage, and both sides of every join are then
plain shuffles, of which adaptive execution can split the partition of a hot
node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import party_id
from rxledger.sources.storage import materialize

_WS = "[\\s\\u00A0]+"


def _name_form(c: str):
    return F.trim(F.regexp_replace(F.lower(F.col(c)), _WS, " "))


def party_nodes(raw: DataFrame) -> DataFrame:
    """One row per (line side, node): nodes are 'kind:value' strings for the tax id,
    licence and normalised name of the supplier and of the buyer on each line."""
    def side(prefix: str):
        return F.array(
            F.when(party_id(f"{prefix}_gst_no") != "", F.concat(F.lit("gstin:"), party_id(f"{prefix}_gst_no"))),
            F.when(party_id(f"{prefix}_dl_no") != "", F.concat(F.lit("dl:"), party_id(f"{prefix}_dl_no"))),
            F.when(F.coalesce(_name_form(f"{prefix}_name"), F.lit("")) != "",
                   F.concat(F.lit("name:"), _name_form(f"{prefix}_name"))),
        )
    return raw.select(F.explode(F.array(
        F.filter(side("supplier"), lambda x: x.isNotNull()),
        F.filter(side("buyer"), lambda x: x.isNotNull()))).alias("group"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v).

    Nodes may be of any type that can be ordered; the component is its smallest
    node. Repeated edges and loops make no difference; a node that has only
    loops, or none, is not listed.
    """
    live = materialize(_undirected(edges), "components")
    steps = []
    while not live.isEmpty():
        if len(steps) % 2 == 0:
            pick = F.least(F.min("v"), F.col("u"))
        else:
            rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c), F.col(c).alias("node"))
            pick = F.least(F.min(rank("v")), rank("u"))["node"]
        step = materialize(live.groupBy("u").agg(pick.alias("rep")), "components")
        steps.append(step)
        live = materialize(_undirected(
            live.join(step, "u").select(F.col("rep").alias("a"), "v")
            .join(step.select(F.col("u").alias("v"), F.col("rep").alias("b")), "v")
            .select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    if not steps:
        return edges.select(F.col("u").alias("node"), F.col("u").alias("component")).limit(0)
    # Follow each node's representatives through the later rounds.
    label = steps[0].select(F.col("u").alias("node"), "rep")
    for step in steps[1:]:
        label = label.join(step.select(F.col("u").alias("rep"), F.col("rep").alias("next")), "rep", "left") \
            .select("node", F.coalesce("next", "rep").alias("rep"))
    label = materialize(label, "components")
    smallest = materialize(label.groupBy("rep").agg(F.min("node").alias("component")), "components")
    return label.join(smallest, "rep").select("node", "component")


def party_entity_resolution(raw: DataFrame) -> DataFrame:
    """Cluster tax ids, licences and names that appear together on the same side of a line.

    Output: kind, value, and cluster, the smallest 'kind:value' in the node's
    component.
    """
    groups = party_nodes(raw)
    nodes = groups.select(F.explode("group").alias("node")).distinct()
    # The nodes of a side are linked as a star around the smallest of them.
    edges = (groups.filter(F.size("group") > 1)
             .select(F.array_min("group").alias("u"), F.explode("group").alias("v"))
             .filter(F.col("u") != F.col("v")).distinct())
    comp = connected_components(edges)
    labelled = nodes.join(comp, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    return labelled.select(F.substring_index("node", ":", 1).alias("kind"),
                           F.expr("substring(node, instr(node, ':') + 1)").alias("value"), "cluster")
