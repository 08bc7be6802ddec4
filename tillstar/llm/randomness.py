"""Statistical randomness tests for short tokens, implemented as Spark expressions.

A generated key is uniform over the alphabet of its encoding. Words, identifiers and paths are
not: they favour vowels, repeat letters and have long runs of the same case. Each test measures
one such deviation on a chi-squared scale. Their sum yields two p-values: one under the hypothesis
that the token is a random key, and one under the hypothesis that it is ordinary text.
"""

import math
import re
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    cbrt,
    ceil,
    coalesce,
    expr,
    greatest,
    lit,
    log2,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillstar.llm.arrays import let

# Ordered by alphabet size. A token's encoding is the first that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "_-",
    "mixed": digits + ascii_letters + "+/_-",
}

# A token has fewer characters than its alphabet has symbols, so uniformity is also tested over
# these pooled categories, which have large enough expected counts.
_CHAR_POOLS = (
    "[^A-Za-z]",
    "[AEIOU]",
    "[B-DF-HJ-NP-TV-Z]",
    "[aeiou]",
    "[b-df-hj-np-tv-z]",
)

# A run is a maximal sequence of characters from one of these classes.
_RUN_CLASSES = ("[^A-Za-z]", "[A-Z]", "[a-z]")

# P-values are binned on a log scale: this many bins per factor of two, down to 2 ** -100.
_BINS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-100

# Polynomial approximation of the normal tail probability (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def assess(token: Column, effect_size: float) -> Column:
    """Run the randomness tests on a token of two or more characters from the largest alphabet.

    Args:
        effect_size: Assumed increase in the test statistic per character of ordinary text.

    Returns:
        A struct of ``encoding``, ``p_key`` and ``p_text``. ``p_key`` is the probability that a
        random key deviates at least this much from uniform. ``p_text`` is the probability that
        ordinary text of this length deviates at most this much, so it is never small for a short
        token.
    """

    def compute_p_values(encoding: Column) -> Column:
        # Only deviations towards ordinary text count, so a handwritten key that avoids all
        # repeats also passes. Each one-sided test contributes half a degree of freedom.
        z_scores = [
            test(token, encoding)
            for test in (_symbol_uniformity, _runs_test, _serial_correlation)
        ]
        one_sided_terms = (
            F.pow(greatest(z_score, lit(0.0)), 2) for z_score in z_scores
        )
        statistic = sum(one_sided_terms, _char_class_uniformity(token, encoding))
        dof = size(array_remove(encoding["pool_shares"], 0.0)) - 1 + len(z_scores) / 2
        noncentrality = effect_size * F.length(token)
        return let(
            statistic,
            lambda chi2: struct(
                encoding["name"].alias("encoding"),
                _normal_cdf(-_chi_squared_score(chi2, dof, lit(0.0))).alias("p_key"),
                _normal_cdf(_chi_squared_score(chi2, dof, noncentrality)).alias(
                    "p_text"
                ),
            ),
        )

    return let(_infer_encoding(token), compute_p_values)


def compute_fdr_cutoffs(tests: DataFrame, fdr: float) -> DataFrame:
    """Compute the Benjamini-Hochberg ``cutoff`` on ``p_value`` for each ``family``.

    P-values are rounded up into fine-grained bins, so a bounded histogram replaces a full sort.
    This is conservative: it can only reduce discoveries. Families with no discoveries are omitted.
    """
    log2_p = log2(greatest("p_value", lit(_MIN_P_VALUE)))
    binned_p = F.pow(2, ceil(log2_p * _BINS_PER_HALVING) / _BINS_PER_HALVING)
    window = Window.partitionBy("family")
    cumulative_share = F.sum("count").over(window.orderBy("cutoff")) / F.sum(
        "count"
    ).over(window)
    return (
        tests.groupBy("family", binned_p.alias("cutoff"))
        .count()
        .withColumn("allowed", fdr * cumulative_share)
        .filter("cutoff <= allowed")
        .groupBy("family")
        .agg(F.max("cutoff").alias("cutoff"))
    )


def _infer_encoding(token: Column) -> Column:
    return coalesce(
        *(
            when(
                token.rlike(f"^[{re.escape(alphabet)}]*+$"),
                _encoding_stats(name, alphabet),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def _encoding_stats(name: str, alphabet: str) -> Column:
    """Return a struct of expected statistics for uniform samples from an alphabet."""

    def class_probs(classes: tuple[str, ...]) -> list[float]:
        return [
            len(re.findall(pattern, alphabet)) / len(alphabet) for pattern in classes
        ]

    p_two_same, p_three_same = (
        sum(p**n for p in class_probs(_RUN_CLASSES)) for n in (2, 3)
    )
    variance = p_two_same * (1 - p_two_same) + 2 * (p_three_same - p_two_same**2)
    pool_shares = ", ".join(f"{p}D" for p in class_probs(_CHAR_POOLS))
    return expr(
        f"struct('{name}' AS name, '{alphabet}' AS alphabet, array({pool_shares}) AS pool_shares,"
        f" {1 - p_two_same}D AS change_rate, {variance}D AS change_variance)"
    )


def _char_class_uniformity(token: Column, encoding: Column) -> Column:
    """Compute Pearson's chi-squared statistic over the character pools present in the alphabet."""
    observed = array(*(regexp_count(token, lit(pool)) for pool in _CHAR_POOLS))
    expected = transform(encoding["pool_shares"], lambda share: share * F.length(token))
    terms = zip_with(
        observed, expected, lambda obs, exp: try_divide(F.pow(obs - exp, 2), exp)
    )
    return _array_sum(array_compact(terms))


def _symbol_uniformity(token: Column, encoding: Column) -> Column:
    """Compute Pearson's chi-squared statistic over individual symbols, as a z-score."""
    length = F.length(token)
    num_symbols = F.length(encoding["alphabet"])
    squares = transform(
        split(encoding["alphabet"], ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    return _chi_squared_score(
        _array_sum(squares) * num_symbols / length - length, num_symbols - 1, lit(0.0)
    )


def _runs_test(token: Column, encoding: Column) -> Column:
    """Compute a z-score that is positive when character class transitions are below expected."""
    transitions = (
        regexp_count(token, lit("|".join(f"{run}+" for run in _RUN_CLASSES))) - 1
    )
    num_pairs = F.length(token) - 1
    return (num_pairs * encoding["change_rate"] - transitions) / sqrt(
        num_pairs * encoding["change_variance"]
    )


def _serial_correlation(token: Column, encoding: Column) -> Column:
    """Compute the lag-1 autocorrelation of symbol values, as a z-score."""
    num_symbols = F.length(encoding["alphabet"])
    num_pairs = F.length(token) - 1
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, encoding["alphabet"]) - (num_symbols + 1) / 2,
    )
    products = let(
        centred,
        lambda values: zip_with(
            F.slice(values, 1, num_pairs),
            F.slice(values, 2, num_pairs),
            lambda x, y: x * y,
        ),
    )
    return _array_sum(products) / ((F.pow(num_symbols, 2) - 1) / 12 * sqrt(num_pairs))


def _chi_squared_score(statistic: Column, dof: Column, noncentrality: Column) -> Column:
    """Convert a noncentral chi-squared statistic to a z-score by cube-root approximation."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * F.pow(mean, 2))
    return (cbrt(statistic / mean) - 1 + variance) / sqrt(variance)


def _normal_cdf(z_score: Column) -> Column:
    def approximate_cdf(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, coef: (acc + coef) * t, reversed(_TAIL_COEFFICIENTS), lit(0.0)
        )
        tail = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return when(z < 0, tail).otherwise(1 - tail)

    return let(z_score, approximate_cdf)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
