"""Clusters of traces linked through lots.

A trace whose missing-link entry names a lot value is linked to every other
trace whose line carries that lot.  Emitting those pairs would be quadratic
in a popular lot, so the graph is kept bipartite - trace nodes and lot
nodes - and only lots that actually produce a link are kept.  A lot with
missing-side traces M and carrier traces C links all of M ∪ C together as
soon as M and C are non-empty and M ∪ C holds two traces, so its node can
stand for all those pairs.

Connected components are found by alternating star contractions on bigint
nodes.  The edges are written to the shared checkpoint folder after each
round, so lineage stays short and a lost executor does not restart the
loop.  The driver only learns, once per round, whether any edge changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.operators.ordering import number_rows
from supplylens.session import saved


def lot_links(log: DataFrame) -> DataFrame:
    """(trace, lot) edges of lots that link at least two distinct traces.

    One scan: every line gives the lots its missing-link entries name (the
    missing side) and the lot it carries (the carrier side).  Links are a
    set of (trace, lot) pairs, so redelivered copies of a line change
    nothing and need no de-duplication; the per-(lot, trace) aggregate is
    combined map-side.
    """
    prefix = dict(rules.SECTION_PREFIXES)["missing"]
    msg = F.col(rules.ERROR_MESSAGE)
    # The raw prefix decides the section, so the entry regex only runs on
    # missing-relationship messages.
    entries = F.when(msg.startswith(prefix), fx.missing_entries(fx.error_type(rules.ERROR_MESSAGE))) \
        .otherwise(F.array())
    missing = F.transform(entries, lambda e: F.struct(fx.lot_value(e["detail"]).alias("lot"),
                                                        F.lit(1).alias("m"), F.lit(0).alias("c")))
    carried = F.when(F.col(rules.LOT_NUMBER).isNotNull(), F.array(F.struct(
        F.col(rules.LOT_NUMBER).alias("lot"), F.lit(0).alias("m"), F.lit(1).alias("c")))) \
        .otherwise(F.array())
    sides = log.where(F.col(rules.TRACE_ID).isNotNull()).select(
        rules.TRACE_ID, F.explode(F.concat(missing, carried)).alias("s"))
    sides = sides.where(F.col("s.lot") != "").select(rules.TRACE_ID, "s.*")
    per_pair = sides.groupBy("lot", rules.TRACE_ID).agg(F.max("m").alias("m"), F.max("c").alias("c"))
    per_lot = per_pair.groupBy("lot").agg(
        F.sum("m").alias("n_m"), F.sum("c").alias("n_c"), F.count(F.lit(1)).alias("n"))
    active = per_lot.where((F.col("n_m") > 0) & (F.col("n_c") > 0) & (F.col("n") >= 2)).select("lot")
    return per_pair.join(active, "lot", "left_semi").select(rules.TRACE_ID, "lot")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the least node of its component.

    ``edges`` has bigint columns src, dst.  Each round hangs the greater
    neighbours of every node on its least neighbour (large star), then all
    smaller neighbours on the least one (small star), which shortens chains
    about exponentially.  It ends when a round changes no edge: every node
    then points at its component's least node.  Least neighbours come from
    partially aggregated minima and return to the edges by a join, so a node
    with most of the edges is never gathered in one task.
    """
    edges = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
        large = both.where(F.col("dst") > F.col("src")).join(least, "src") \
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(least, "src").select(
            F.explode(F.array(F.struct("src", F.col("least").alias("dst")),
                              F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("e")) \
            .select("e.*").where(F.col("src") != F.col("dst")).distinct()
        edges = saved(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))"),
                        F.expr("sum(cast(xxhash64(dst, src) as decimal(38, 0)))")).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("dst").alias("node")).distinct().withColumn("label", F.col("node"))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(roots)


def trace_lot_components(log: DataFrame) -> DataFrame:
    """(trace_id, component, size): traces linked through lots, transitively."""
    links = saved(lot_links(log), "lot-links")
    names = number_rows(links.select(rules.TRACE_ID).distinct(), [rules.TRACE_ID], "trace_node")
    # A lot is stood for by its least trace, so the graph holds traces only.
    links = links.join(names, rules.TRACE_ID)
    least = links.groupBy("lot").agg(F.min("trace_node").alias("dst"))
    edges = links.join(least, "lot").select(F.col("trace_node").alias("src"), "dst").distinct()
    labels = connected_components(edges)
    traces = names.join(labels, names["trace_node"] == labels["node"])
    sizes = traces.groupBy("label").agg(F.count(F.lit(1)).alias("size"),
                                        F.min(rules.TRACE_ID).alias("component"))
    return traces.join(sizes, "label").select(rules.TRACE_ID, "component", "size")
