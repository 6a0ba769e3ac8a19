"""Records that others wait for, and products split by damaged references."""

from __future__ import annotations

from supplylens import rules
from supplylens.operators import references
from supplylens.operators.waiting import blocking_traces


def test_waiting_records_match_all_pairs(spark):
    """Made-up log: lots missed and carried by several records, some by the same one."""
    misses = {"t1": ["L1"], "t2": ["L1"], "t3": ["L1", "L2"], "t4": ["L4"], "t5": ["L5"], "t6": ["L1", "L2"]}
    carries = {"t3": ["L1"], "t4": ["L4", "L1"], "t7": ["L2", "L1"], "t8": ["L1", "L2"], "t1": ["L9"]}
    rows = [(t, "MILL", f"Missing relationship trace->MILL (LotNumber: {lot})", None) for t, ls in misses.items() for lot in ls]
    rows += [(t, "MILL", None, lot) for t, ls in carries.items() for lot in ls]
    rows += [("t9", "mill", None, "L1"), (None, "MILL", None, "L1"), ("t9", None, None, "L2")]
    log = spark.createDataFrame(rows + rows[:5], ", ".join(
        f"{c} string" for c in (rules.TRACE_ID, rules.TRACE_TYPE, rules.ERROR_MESSAGE, rules.LOT_NUMBER)))
    waits = {(a, b, lot) for a, ls in misses.items() for b, cs in carries.items() for lot in {*ls} & {*cs} if a != b}
    want = {(b, len({a for a, c, _ in waits if c == b}), len({lot for _, c, lot in waits if c == b}), b in {a for a, *_ in waits})
            for _, b, _ in waits}
    assert {tuple(r) for r in blocking_traces(log).collect()} == want and len(want) == 4


def test_spellings_of_one_product_are_reunited(spark):
    catalog = spark.createDataFrame(
        [("0012", None, "x"), ("12", "a", "y"), (" 012", "b", "z"), (" ", "blank", None), ("", None, "e"), ("000", "zero", None), ("7", "s", None)],
        f"{rules.CATALOG_KEY} string, usine string, collection string")
    feed = spark.createDataFrame([("12 ",), ("0",), ("007",), (None,), ("  ",)], f"{rules.REF} string")
    found = references.reference_spellings(catalog, [feed])
    counts = {r["reference"]: r["spellings"] for r in found.collect()}
    assert counts == {"0012": 4, " ": 1, "": 1, "000": 2, "007": 2, "  ": 1}
    rows = {tuple(r) for r in references.reunite_products(catalog, found).collect()}
    assert rows == {("0012", "b", "x"), (" ", "blank", None), ("", None, "e"), ("000", "zero", None), ("007", "s", None)}
    repaired = references.with_reference(feed, found.where("spelling != reference"), rules.REF)
    assert sorted(r[0] or "-" for r in repaired.collect()) == sorted(["0012", "000", "007", "-", "  "])
