"""Fingerprints of whole texts whose likeness is that of the texts' word counts.

A text is a set of words weighted by how often each occurs. For every sample the
weighted words draw values by consistent weighted sampling (gamma-distributed
samples), and the smallest value stays. Two texts keep the same value with the
probability of their generalised Jaccard similarity: the sum of the lesser
weights over the sum of the greater ones. The share of equal samples estimates
that similarity, with a standard error of at most 0.09 for 32 samples.

Only SQL functions are used, so all work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
DIGITS = 4  # hexadecimal digits kept of each sample
REACH = 20.0  # the smallest value exceeds REACH / words of the text with a probability of exp(-REACH)
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fingerprints(texts: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``texts`` with a column ``fingerprint`` in place of the column ``text``; the other columns must name its rows.

    Words are runs of letters, digits and non-ASCII characters, in lower case.
    Null counts as empty, and all texts without words have one fingerprint. Rows
    that are equal in all other columns give one row, for all of their words. If
    the rows are partitioned by some of the other columns, nothing is shuffled.
    """
    names = [name for name in texts.columns if name != text]
    keys = [f"key_{k}" for k in range(len(names))]
    renamed = [F.col(f"`{name}`").alias(key) for name, key in zip(names, keys)]
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), NOT_WORDS), "")
    listed = texts.select(*renamed, words.alias("words")).select(*keys, F.greatest(F.size("words"), F.lit(1)).alias("total"), F.explode_outer("words").alias("word"))
    counted = listed.groupBy(*keys, "total", F.xxhash64("word").alias("word")).agg(F.count("*").cast("double").alias("times"))
    drawn = counted.select(*keys, "word", "times", (REACH * F.col("times") / F.col("total")).alias("reach"))
    values = [F.min(sampled_value(F.col("word"), F.col("times"), F.col("reach"), k)).alias(f"sample_{k}") for k in range(samples)]
    kept = [F.right(F.hex(F.xxhash64(f"sample_{k}")), F.lit(DIGITS)) for k in range(samples)]
    return drawn.groupBy(*keys).agg(*values).select(*[F.col(key).alias(name) for key, name in zip(keys, names)], F.lower(F.concat(*kept)).alias("fingerprint"))


def sampled_value(word: Column, weight: Column, reach: Column, sample: int) -> Column:
    """The value that a word of some weight draws in a sample; of all words of a text the smallest stays.

    Consistent weighted sampling draws two variables ``c`` and ``r`` that follow the
    gamma distribution with shape 2, and a uniform one, which rounds the logarithm
    of the weight to a level of width ``r``. A word draws equal values in two texts
    if their levels are equal, the less likely the more the weights differ. Here
    the three are made from ``e``, the value at level 0 and so at weight 1, which
    needs one logarithm. Most words of a long text are far from its smallest value;
    a bound without logarithms shows it, and such a word draws null.
    """
    first, second = F.xxhash64(word, F.lit(2 * sample)), F.xxhash64(word, F.lit(2 * sample + 1))
    u, v, w = uniform(first, 0), uniform(second, 0), uniform(second, 32)
    e, c = -F.ln(u), -F.ln(u * v)
    exp_r = w * e / c  # exp(-r)
    level = F.floor(F.ln(w / weight) / F.ln(exp_r))
    heavy = F.when(c > e * weight, e).otherwise(c / w * F.pow(exp_r, level + 1))
    return F.when(weight == 1, F.when(1 - u < reach, e)).when((1 - u) * w < reach, heavy)


def uniform(bits: Column, at: int) -> Column:
    """A number between 0 and 1, both exclusive, from 32 of 64 random bits."""
    return (F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << 32) - 1)) + F.lit(0.5)) * F.lit(2.0**-32)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1."""
    same = [(F.substring(a, 1 + DIGITS * k, DIGITS) == F.substring(b, 1 + DIGITS * k, DIGITS)).cast("int") for k in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
