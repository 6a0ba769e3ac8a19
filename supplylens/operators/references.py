"""Product references that lost leading zeros or gained spaces, put right in every table.

Two references name one product if they are equal without surrounding spaces and leading zeros.  The
longest spelling is the product's reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import rules


def _product(text: Column) -> Column:
    """What all spellings of a reference share; a blank one shares it with no other."""
    trimmed = F.trim(text)
    return F.when(trimmed == "", text).otherwise(F.concat(F.lit("#"), F.ltrim(trimmed, F.lit("0"))))


def reference_spellings(catalog: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """(spelling, reference, spellings, catalog_rows) for every reference text in the tables.

    ``spellings`` counts the texts of the product, and ``catalog_rows`` those that the catalog has.
    """
    texts = catalog.select(F.col(rules.CATALOG_KEY).alias("spelling"), F.lit(1).alias("in_catalog"))
    for feed in feeds:
        texts = texts.unionByName(feed.select(F.col(rules.REF).alias("spelling"), F.lit(0).alias("in_catalog")))
    texts = texts.where(F.col("spelling").isNotNull()).groupBy("spelling").agg(F.max("in_catalog").alias("in_catalog"))
    texts = texts.withColumn("product", _product(F.col("spelling")))
    trimmed = F.trim("spelling")
    products = texts.groupBy("product").agg(
        F.max(F.struct(F.length(trimmed), F.when(trimmed == "", F.col("spelling")).otherwise(trimmed).alias("text")))["text"]
        .alias("reference"),
        F.count(F.lit(1)).alias("spellings"), F.sum("in_catalog").alias("catalog_rows"))
    return texts.join(products, "product").select("spelling", "reference", "spellings", "catalog_rows")


def with_reference(table: DataFrame, repairs: DataFrame, column: str) -> DataFrame:
    """``table`` with the product's reference in ``column``; ``repairs`` has (spelling, reference) of damaged ones."""
    joined = table.join(repairs.select("spelling", "reference"), table[column] == repairs["spelling"], "left")
    return joined.select(*[F.coalesce("reference", table[c]).alias(c) if c == column else table[c] for c in table.columns])


def reunite_products(catalog: DataFrame, spellings: DataFrame) -> DataFrame:
    """The catalog with one row per product.

    Where it has several, each column takes the first value that is not null, from the row
    that is spelled like the reference, then from the others in the order of their spelling.
    """
    key = rules.CATALOG_KEY
    several = spellings.where(F.col("catalog_rows") > 1).select("spelling", "reference")
    split = catalog.join(several, catalog[key] == several["spelling"])
    order = F.struct((F.col(key) != F.col("reference")).alias("other"), F.col(key).alias("text"))
    rest = [c for c in catalog.columns if c != key]
    united = split.groupBy("reference").agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value"))))["value"].alias(c)
        for c in rest]).withColumnRenamed("reference", key)
    single = catalog.join(several, catalog[key] == several["spelling"], "left_anti")
    repairs = spellings.where((F.col("spelling") != F.col("reference")) & (F.col("catalog_rows") == 1))
    return with_reference(single, repairs, key).unionByName(united.select(*catalog.columns))
