"""Failed records that others wait for.

A line can report that a lot is missing, and the record that should have brought the lot
may have failed itself.  Repairing that record first clears those that wait for it.

A popular lot may be missed by many records and carried by many others, so records are not
paired.  Those that miss the same lots count as one group, those that carry the same lots as
another, and only groups are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.session import saved

LOT = ["lot", "entity"]


def missed_and_carried_lots(log: DataFrame) -> DataFrame:
    """(lot, entity, trace_id, misses, carries): how a trace stands to a lot, 1 or 0 each.

    A missed lot belongs to the entity that its link names, a carried one to the record's type.
    """
    kind = "array<struct<lot:string,entity:string,misses:int,carries:int>>"
    missed = F.flatten(F.transform(
        fx.missing_entries(fx.error_type(rules.ERROR_MESSAGE)),
        lambda e: F.transform(
            F.filter(fx.named_lots(fx.entry_text(e["edge"], e["detail"])), lambda x: x["value"] != ""),
            lambda x: F.struct(x["value"].alias("lot"), e["entity"].alias("entity"),
                               F.lit(1).alias("misses"), F.lit(0).alias("carries")))))
    carried = F.array(F.struct(F.col(rules.LOT_NUMBER).alias("lot"), F.col(rules.TRACE_TYPE).alias("entity"),
                               F.lit(0).alias("misses"), F.lit(1).alias("carries")))
    sides = log.where(F.col(rules.TRACE_ID).isNotNull()).select(
        rules.TRACE_ID, F.explode(F.concat(missed.cast(kind), carried.cast(kind))).alias("s"))
    return sides.select(rules.TRACE_ID, "s.*").where(F.col("lot").isNotNull() & F.col("entity").isNotNull()) \
        .groupBy(*LOT, rules.TRACE_ID).agg(F.max("misses").alias("misses"), F.max("carries").alias("carries"))


def _same_lots(side: str) -> Column:
    """Fingerprint (128 bits) of the set of lots that a trace misses or carries."""
    here = F.col(side) == 1
    return F.struct(F.bit_xor(F.when(here, F.xxhash64(*LOT))).alias("a"),
                    F.bit_xor(F.when(here, F.xxhash64(F.lit(1), *LOT))).alias("b"))


def blocking_traces(log: DataFrame) -> DataFrame:
    """(trace_id, waiting, lots, blocked) of every trace that another one waits for.

    ``waiting`` counts those that wait for it, ``lots`` what they miss and it carries, and ``blocked``
    tells whether it waits for another trace itself.
    """
    pairs = saved(missed_and_carried_lots(log), "missed-lots")
    both = pairs.groupBy(*LOT).agg(F.sum("misses").alias("missing"), F.sum("carries").alias("carrying")) \
        .where((F.col("missing") > 0) & (F.col("carrying") > 0))
    pairs = saved(pairs.join(both, LOT), "awaited-lots")

    misses, carries = F.col("misses") == 1, F.col("carries") == 1
    traces = saved(pairs.groupBy(rules.TRACE_ID).agg(
        F.count_if(carries & (F.col("missing") > F.col("misses"))).alias("lots"),
        F.max(misses & (F.col("carrying") > F.col("carries"))).alias("blocked"),
        F.max(misses & carries).cast("int").alias("own"),
        _same_lots("misses").alias("missed"), _same_lots("carries").alias("carried")), "awaited-traces")

    def lots_of_groups(side: str, group: str) -> DataFrame:
        """(group, size, lot, entity), read from the first trace of each group."""
        groups = traces.where(F.col(f"{group}.a").isNotNull()).groupBy(group).agg(
            F.min(rules.TRACE_ID).alias(rules.TRACE_ID), F.count(F.lit(1)).alias("size"))
        return pairs.where(F.col(side) == 1).select(rules.TRACE_ID, *LOT).join(groups, rules.TRACE_ID)

    links = lots_of_groups("carries", "carried").select("carried", *LOT).join(
        lots_of_groups("misses", "missed").select("missed", "size", *LOT), LOT).select("carried", "missed", "size").distinct()
    waiting = links.groupBy("carried").agg(F.sum("size").alias("waiting"))
    return traces.where(F.col("lots") > 0).join(waiting, "carried").select(
        rules.TRACE_ID, (F.col("waiting") - F.col("own")).alias("waiting"), "lots", "blocked")
