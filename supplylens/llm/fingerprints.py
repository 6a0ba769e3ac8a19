"""Fingerprint texts by consistent weighted sampling.

A text is a bag of words, each weighted by the characters that it covers in the text.
For each of the fingerprint's samples every word draws, from a hash of the word and
the sample's number, two gamma variables and a uniform one that turn its
weight into a rank; the sample is the word with the least rank and its quantised
weight.  Two texts agree on a sample with a probability equal to the generalised
Jaccard similarity of their weights: the sum of the lesser weights over that of
the greater ones.

Everything is built from SQL functions: words are exploded, and samples are
minima of numbers that hold the rank in their upper bits and what was sampled in the
lower ones, which Spark aggregates in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
_LEVELS = 1 << 10
_DIGITS = 4


def _gamma_levels() -> list[float]:
    """Quantiles of the gamma distribution of shape 2 at the middles of equal slices."""
    levels, x = [], 0.0
    for level in range(_LEVELS):
        wanted = (level + 0.5) / _LEVELS
        low, high = x, x + 20.0
        for _ in range(50):
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * exp(-x) < wanted else (low, x)
        levels.append(x)
    return levels


def weighted_words(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """(keys, word, weight): hashes of the words of ``text`` and the characters each covers.

    A word is what white space separates.  A text without words, or a null one, has the one word
    ``''`` with weight 1.
    """
    words = F.explode(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\r\f", "    "), " "))
    return texts.select(*keys, words.alias("__word")) \
        .groupBy(*keys, F.xxhash64("__word").alias("word")) \
        .agg(F.sum(F.greatest(F.length("__word"), F.lit(1)) * F.when(F.col("__word") == "", 0).otherwise(1))
             .alias("weight")) \
        .withColumn("weight", F.greatest("weight", F.lit(1)))


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint): ``SAMPLES`` times ``_DIGITS`` hex digits for each distinct ``keys``.

    ``keys`` must tell rows apart.  If ``texts`` is already partitioned by some of them - after
    ``repartition``, a window or a bucketed read - no word is shuffled; else Spark shuffles
    each text's distinct words.  Equal texts have equal fingerprints.
    """
    gammas = _gamma_levels()

    def table(values: list[float]) -> Column:
        # The condition always holds; it keeps the optimizer from copying the table into every sample.
        return F.when(F.col("weight") > 0, F.array(*map(F.lit, values)))

    bag = weighted_words(texts, keys, text).select(
        *keys, "word", F.log("weight").alias("size"), table(gammas).alias("gamma"),
        table([log(g) for g in gammas]).alias("log_gamma"))

    def sample(k: int) -> Column:
        h = F.xxhash64("word", F.lit(k))
        step = F.get("gamma", h.bitwiseAND(_LEVELS - 1).cast("int"))
        log_c = F.get("log_gamma", F.shiftright(h, 10).bitwiseAND(_LEVELS - 1).cast("int"))
        shift = F.shiftright(h, 20).bitwiseAND((1 << 20) - 1) * 2.0 ** -20
        level = F.floor(F.col("size") / step + shift)
        rank = log_c - step * (level - shift + 1)
        # Ranks lie between -64 and 64; 24 bits follow the point, then come 32 bits of the choice.
        upper = F.shiftleft(((rank + 64) * (1 << 24)).cast("bigint"), 32)
        choice = F.shiftrightunsigned(h, 32).bitwiseXOR(level.bitwiseAND((1 << 32) - 1))
        return F.min(upper.bitwiseOR(choice)).alias(f"s{k}")

    samples = bag.groupBy(*keys).agg(*[sample(k) for k in range(SAMPLES)])
    digits = [F.lpad(F.lower(F.hex(F.col(f"s{k}").bitwiseAND((1 << 4 * _DIGITS) - 1))), _DIGITS, "0")
              for k in range(SAMPLES)]
    return samples.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples on which two fingerprints agree: the estimated similarity."""
    places = range(1, SAMPLES * _DIGITS, _DIGITS)
    same = [(F.substring(a, at, _DIGITS) == F.substring(b, at, _DIGITS)).cast("int") for at in places]
    return sum(same[1:], same[0]) / float(SAMPLES)
