"""Supplier and product feeds folded into the product catalog.

Steps, each a DataFrame -> DataFrame function:

* ``feed_rejects``      lines that cannot be keyed (null reference);
* ``stage_last_lines``  last line per reference in file order, nulls included;
* ``join_supplier_product`` full outer join of the two staged sides;
* ``merge_keep_existing``   upsert into the catalog keeping existing values
  where the new value is null, with insert-only columns.

All "last line wins" steps are a ``max`` over a struct that starts with the
order columns, aggregated partially before the shuffle, so a reference that
repeats a million times is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators.ordering import number_rows, number_within_groups


def feed_rejects(feeds: dict[str, DataFrame], key: str = rules.REF) -> DataFrame:
    """(kind, source_file, line_no, reason) of feed lines with a null key."""
    parts = []
    for kind, feed in feeds.items():
        parts.append(feed.where(F.col(key).isNull()).select(
            F.lit(kind).alias("kind"), "source_file", "line_no",
            F.lit(f"null {key}").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def stage_last_lines(feed: DataFrame, key: str = rules.REF,
                     order: Sequence[str] = rules.FEED_ORDER) -> DataFrame:
    """One row per non-null key: every column of its last line in ``order``.

    Copies of a line are identical, so ties on the order are harmless.
    Applying this to (previous output + new lines) equals applying it to
    all lines at once, which makes the step an idempotent upsert.
    """
    rest = [c for c in feed.columns if c != key and c not in order]
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    staged = feed.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("__last"))
    return staged.select(key, *[F.col(f"__last.{c}").alias(c)
                                for c in feed.columns if c != key])


def join_supplier_product(suppliers: DataFrame, products: DataFrame,
                          key: str = rules.REF) -> DataFrame:
    """Full outer join of staged sides; unmatched rows of both sides are kept.

    ``ref_produits`` is the supplier reference, else the product one;
    ``ref_produit`` is the product side's.  Both inputs are hash-partitioned
    on the reference by their staging aggregates, so the join reuses that
    partitioning.
    """
    s = suppliers.alias("s")
    p = products.alias("p")
    joined = s.join(p, F.col(f"s.{key}") == F.col(f"p.{key}"), "full")
    sup_attrs = [c for c in rules.SUPPLIER_ATTRIBUTES]
    prod_attrs = [c for c in rules.PRODUCT_ATTRIBUTES]
    s_cols = set(suppliers.columns)
    p_cols = set(products.columns)

    def side(prefix, cols, c):
        return F.col(f"{prefix}.{c}") if c in cols else F.lit(None).cast("string")

    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"p.{key}")).alias(rules.CATALOG_KEY),
        F.col(f"p.{key}").alias(rules.REF),
        *[side("s", s_cols, c).alias(c) for c in sup_attrs],
        side("s", s_cols, "source_file").alias("source_file_fournisseur"),
        *[side("p", p_cols, c).alias(c) for c in prod_attrs],
        side("p", p_cols, "source_file").alias("source_file"),
    )


def merge_keep_existing(catalog: DataFrame, joined: DataFrame,
                        key: str = rules.CATALOG_KEY,
                        insert_only: Sequence[str] = rules.CATALOG_INSERT_ONLY,
                        columns: Sequence[str] = rules.CATALOG_COLUMNS) -> DataFrame:
    """Upsert joined feed rows into the catalog; nothing is deleted.

    New keys are inserted (columns they lack, such as ``status``, are null).
    On an existing key each column takes the new value when it is not null
    and keeps the catalog value otherwise; ``insert_only`` columns always
    keep the catalog value.
    """
    c = catalog.alias("c")
    j = joined.withColumn("__new", F.lit(True)).alias("j")
    merged = c.join(j, F.col(f"c.{key}") == F.col(f"j.{key}"), "full")
    exists = F.col(f"c.{key}").isNotNull()
    j_cols = set(joined.columns)
    out = []
    for col in columns:
        old = F.col(f"c.{col}")
        new = F.col(f"j.{col}") if col in j_cols else F.lit(None).cast("string")
        if col == key:
            value = F.coalesce(old, new)
        elif col in insert_only:
            value = F.when(exists, old).otherwise(new)
        else:
            value = F.when(exists, F.coalesce(new, old)).otherwise(new)
        out.append(value.alias(col))
    return merged.select(*out)


def merge_days(feeds: dict[str, DataFrame], key: str = rules.REF) -> list[tuple]:
    """(day, merge day) for every calendar day whose lines reach the catalog.

    Lines wait in staging until, at the end of a day, both feeds have some; that day
    merges and empties the staging.  Only the distinct days of each feed are collected.
    """
    days: dict = {}
    for kind, feed in feeds.items():
        found = feed.where(F.col(key).isNotNull()).select(F.to_date("file_modified").alias("day")).distinct()
        for row in found.collect():
            days.setdefault(row["day"], set()).add(kind)
    merged, waiting, staged = [], [], set()
    for day in sorted(days):
        waiting.append(day)
        staged |= days[day]
        if len(staged) == len(feeds):
            merged += [(d, day) for d in waiting]
            waiting, staged = [], set()
    return merged


def backfill_catalog(catalog: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Replay the daily refresh over the whole history of both feeds, in one pass.

    All merges are folded at once: a column's value is the last one that is not null
    over the product's merges, else the catalog's.  Insert-only columns of a product
    new to the catalog come from its first merge.  ``merged_on`` is the day of the
    last merge that held a row for the product.
    """
    spark = catalog.sparkSession
    merges = F.broadcast(spark.createDataFrame(merge_days(feeds), "__day date, merged_on date"))
    sources = {"fournisseur": "source_file_fournisseur", "produit": "source_file"}
    columns = [c for c in rules.CATALOG_COLUMNS if c != rules.CATALOG_KEY]
    staged = None
    for kind in ("produit", "fournisseur"):
        lines = feeds[kind].join(merges, F.to_date("file_modified") == F.col("__day")).drop("__day")
        lines = lines.withColumn("__merge_key", F.struct("merged_on", rules.REF))
        last = stage_last_lines(lines.where(F.col(rules.REF).isNotNull()), "__merge_key")
        have = {c: F.col(c) for c in rules.FEED_ATTRIBUTES[kind] if c in last.columns}
        have[sources[kind]] = F.col("source_file")
        if kind == "produit":
            have[rules.REF] = F.col(rules.REF)
        side = last.select(F.col(rules.REF).alias(rules.CATALOG_KEY), "merged_on",
                           F.lit(kind == "fournisseur").alias("__second"),
                           *[have.get(c, F.lit(None).cast("string")).alias(c) for c in columns])
        staged = side if staged is None else staged.unionByName(side)

    def folded(c: str):
        # In a product's first merge the product line, if any, comes before the supplier line.
        if c in rules.CATALOG_INSERT_ONLY:
            return F.min(F.struct("merged_on", "__second", c))[c].alias(c)
        return F.max(F.when(F.col(c).isNotNull(), F.struct("merged_on", c)))[c].alias(c)

    news = staged.groupBy(rules.CATALOG_KEY).agg(
        F.max("merged_on").alias("merged_on"), *[folded(c) for c in columns])
    return merge_keep_existing(catalog.withColumn("merged_on", F.lit(None).cast("date")), news,
                               columns=[*rules.CATALOG_COLUMNS, "merged_on"])


def refresh_catalog(catalog: DataFrame, supplier_feed: DataFrame,
                    product_feed: DataFrame) -> dict[str, DataFrame]:
    """The whole fold: rejects, both staging tables and the new catalog."""
    sup_stage = stage_last_lines(supplier_feed)
    prod_stage = stage_last_lines(product_feed)
    joined = join_supplier_product(sup_stage, prod_stage)
    return {
        "rejects": feed_rejects({"fournisseur": supplier_feed, "produit": product_feed}),
        "staging_fournisseur": sup_stage,
        "staging_produit": prod_stage,
        "catalog": merge_keep_existing(catalog, joined),
    }


def catalog_change_log(old: DataFrame, new: DataFrame,
                       key: str = rules.CATALOG_KEY) -> DataFrame:
    """Inserted keys and every cell whose value changes between two catalogs."""
    cols = [c for c in new.columns if c != key]
    n = new.alias("n")
    o = old.withColumn("__old", F.lit(True)).alias("o")
    joined = n.join(o, F.col(f"n.{key}") == F.col(f"o.{key}"), "left")
    insert = joined.where(F.col("o.__old").isNull()).select(
        F.col(f"n.{key}").alias(key), F.lit("insert").alias("change"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"o.{c}").cast("string").alias("old_value"),
                               F.col(f"n.{c}").cast("string").alias("new_value"))
                      for c in cols if c in old.columns])
    moved = F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    update = joined.where(F.col("o.__old").isNotNull()).select(
        F.col(f"n.{key}").alias(key), F.explode(moved).alias("x")).select(
        key, F.lit("update").alias("change"), "x.column_name", "x.old_value", "x.new_value")
    return insert.unionByName(update)


def supplier_feed_conflicts(feed: DataFrame, key: str = rules.REF,
                            supplier: str = rules.SUPPLIER) -> DataFrame:
    """References the supplier feed attributes to two or more suppliers."""
    lines = feed.where(F.col(key).isNotNull() & F.col(supplier).isNotNull()).select(
        key, supplier, *rules.FEED_ORDER).distinct()
    per_pair = lines.groupBy(key, supplier).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*rules.FEED_ORDER)).alias("last"))
    per_key = per_pair.groupBy(key).agg(
        F.count(F.lit(1)).alias("suppliers"), F.sum("n").alias("lines"),
        F.max(F.struct("last", supplier)).alias("latest"))
    return per_key.where(F.col("suppliers") >= 2).select(
        key, "suppliers", "lines", F.col(f"latest.{supplier}").alias("latest"))


def supplier_assignment_history(feed: DataFrame, key: str = rules.REF,
                                supplier: str = rules.SUPPLIER) -> DataFrame:
    """Periods of uninterrupted supplier assignment per reference.

    Gaps and islands without a window per reference, so a reference that
    holds a large share of all lines is still spread over many tasks:

    * lines are numbered in (reference, file order) with the range-sorted
      numbering of ``ordering`` (``__g``) and again within (reference,
      supplier) (``__r``); ``__g - __r`` is constant along a run of one
      supplier and changes whenever another supplier intervenes;
    * each run's first line and size come from a partial aggregation;
    * a period ends where the next line of the reference starts: the line
      numbered one past the run's last, found by an equi-join.
    """
    lines = feed.where(F.col(key).isNotNull()).select(
        key, supplier, *rules.FEED_ORDER).distinct()
    numbered = number_rows(lines, [key, *rules.FEED_ORDER], "__g")
    ranked = number_within_groups(numbered, [key, supplier], list(rules.FEED_ORDER), "__r")
    runs = ranked.groupBy(key, supplier, (F.col("__g") - F.col("__r")).alias("__island")).agg(
        F.min(F.struct(*rules.FEED_ORDER)).alias("__first"), F.max("__g").alias("__last"),
        F.count(F.lit(1)).alias("lines"))
    following = numbered.select(F.col(key).alias("__next_key"), F.col("__g").alias("__next"),
                                F.col("file_modified").alias("valid_to"))
    joined = runs.join(following, (F.col("__last") + 1 == F.col("__next"))
                       & (F.col(key) == F.col("__next_key")), "left")
    return joined.select(
        key, F.col("__first.file_modified").alias("valid_from"), supplier, "valid_to", "lines",
        F.col("valid_to").isNull().alias("current"))
