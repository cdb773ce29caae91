"""Fingerprints by consistent weighted sampling (Ioffe, 2010), with built-in Spark functions only.

For each sample, a term of weight w draws r and c from Gamma(2, 1) and b from Uniform(0, 1), all by
hashing. With t = floor(ln w / r + b), its cost is c / exp(r (t - b + 1)), and the sample is the
pair (term, t) with the lowest cost. The probability that two texts share a sample equals their
generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
SAMPLE_DIGITS = 4

# The minimum cost times the text's total weight is exponential with mean 1. Terms guaranteed to
# exceed this cutoff are pruned to skip the logarithms, which affects 2 samples in a billion.
_COST_CUTOFF = 20


def term_weights(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into distinct words: hash (`term`), count (`weight`) and row `total`.

    Words are counted by sorting them within the row, which avoids a shuffle. A text without words
    produces a single term with a null weight.
    """
    words = r"regexp_extract_all(lower(coalesce(string(text), '')), '\\S+', 0)"
    hashes = f"sort_array(transform({words}, word -> xxhash64(word)))"
    run_ends = (
        "filter(sequence(1, total), n -> NOT get(hashes, n) <=> get(hashes, n - 1))"
    )
    return (
        df.selectExpr(*keys, f"{hashes} AS hashes")
        .selectExpr(*keys, "hashes", "greatest(size(hashes), 1) AS total")
        .selectExpr(*keys, "hashes", "total", f"{run_ends} AS ends")
        .selectExpr("*", "posexplode_outer(ends) AS (place, stop)")
        .selectExpr(
            *keys,
            "coalesce(get(hashes, stop - 1), 0L) AS term",
            "double(coalesce(stop - get(ends, place - 1), stop)) AS weight",
            "total",
        )
    )


def _min_cost_sql(draw: str) -> str:
    """Build the SQL aggregate for one sample: log cost in the high bits, hash in the low bits."""
    u1, u2, u3, u4 = (
        f"((shiftright({draw}, {16 * n}) & 65535L) + 0.5D)" for n in range(4)
    )
    exp_minus_r, exp_minus_c = (
        f"({a} * {b} * {2.0**-32}D)" for a, b in ((u1, u2), (u3, u4))
    )
    r = f"(-ln({exp_minus_r}))"
    c = f"(-ln({exp_minus_c}))"
    b = f"(xxhash64({draw}) * {2.0**-64}D + 0.5D)"
    t = f"IF(log_weight = 0D, 0L, floor(log_weight / {r} + {b}))"
    log_cost = f"(ln({c}) - {r} * ({t} - {b} + 1D))"
    sample_hash = f"xxhash64({draw}, {t}) & {16**SAMPLE_DIGITS - 1}L"
    packed = f"shiftleft(floor({log_cost} * {2.0**36}D), {4 * SAMPLE_DIGITS}) | ({sample_hash})"
    # The cost is at least c / (w exp(r)), and c is at least 1 - exp(-c).
    return f"min(IF((1D - {exp_minus_c}) * {exp_minus_r} < hope, {packed}, NULL))"


def weighted_minhash(
    terms: DataFrame, keys: Sequence[str], samples: int = SAMPLES
) -> DataFrame:
    """Compute a `fingerprint` of the terms, grouped by `keys`. Any positive weights are allowed."""
    draws = [f"draw_{n}" for n in range(samples)]
    min_costs = (
        terms.selectExpr(
            *keys,
            "coalesce(ln(weight), 0D) AS log_weight",
            f"coalesce({_COST_CUTOFF}D * weight / total, 0D) AS hope",
            *(
                f"xxhash64(term ^ xxhash64({n})) AS {draw}"
                for n, draw in enumerate(draws)
            ),
        )
        .groupBy(*keys)
        .agg(*(F.expr(_min_cost_sql(draw)).alias(draw) for draw in draws))
    )
    hex_hash = (
        f"lpad(hex(coalesce(low, 0L) & {16**SAMPLE_DIGITS - 1}), {SAMPLE_DIGITS}, '0')"
    )
    hex_hashes = f"transform(array({', '.join(draws)}), low -> {hex_hash})"
    return min_costs.selectExpr(
        *keys, f"lower(array_join({hex_hashes}, '')) AS fingerprint"
    )


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Compute a `fingerprint` of `text`, grouped by `keys`, with four hex digits per sample.

    Terms are lower-cased words split on ASCII whitespace, weighted by their counts in the full
    text. Null, empty and blank texts share one fingerprint. Null keys are grouped like any other
    value. Rows with the same key produce one fingerprint using each word's maximum count, so
    duplicate rows have no effect. Other columns are ignored, and empty input gives empty output.
    For performance, keep the number of keys plus samples under `spark.sql.codegen.maxFields`.
    """
    key_aliases = [f"key_{n}" for n in range(len(keys))]
    terms = term_weights(
        df.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
    )
    return weighted_minhash(terms, key_aliases, samples).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    left_samples, right_samples = (
        F.regexp_extract_all(column, F.lit(f".{{{SAMPLE_DIGITS}}}"), 0)
        for column in (left, right)
    )
    matches = F.array_remove(
        F.zip_with(left_samples, right_samples, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.try_divide(F.array_size(matches), F.array_size(left_samples))
