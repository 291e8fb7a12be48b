"""Statistical tests that distinguish random strings from words, names and paths.

Three statistics are computed over the alphabet of the string's encoding:

- Chi-squared uniformity. Text has a skewed symbol distribution, so its statistic is high.
- The number of runs of digits, uppercase, lowercase and punctuation. Text has few, long runs.
- Lag-1 serial correlation, which is high for counters and alphabetical sequences.

Each has a known mean and variance for a random string of the same length. Only deviations towards
text count against a string, since shuffled or hand-typed keys often deviate the other way. This
check alone has little power for short strings, so each statistic is also compared with a model of
ordinary text. The p-value is the probability that text of the same length looks at least as random.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist, fmean
from typing import NamedTuple

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Character classes of common encodings, ordered by ascending alphabet size.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "hex_upper": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "base36_upper": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS, _UPPER, _LOWER, "+/"),
    "base64url": (_DIGITS, _UPPER, _LOWER, "-_"),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}

# Parameters of the text model: the effective fraction of the alphabet (which sets the probability
# that two symbols are equal), the rate of character class transitions relative to a random string,
# and the correlation between adjacent symbols.
_TEXT_ALPHABET_SHARE = 0.35
_TEXT_CHANGE_RATIO = 0.5
_TEXT_CORRELATION = 0.1

# Threshold for the sum of three squared z-scores. Fewer than 1 in 10,000 random strings exceed it.
_MAX_DEVIATION = 21.1


class Moments(NamedTuple):
    """The mean and variance of a statistic."""

    mean: float
    variance: float

    def deviations(self, value: float) -> float:
        """Return the z-score of `value`."""
        return (value - self.mean) / math.sqrt(self.variance)


class ObservedStatistic(NamedTuple):
    """An observed test statistic and its moments under the random and text models."""

    statistic: float
    random: Moments
    text: Moments


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers `token`, or None."""
    return next(
        (name for name, symbols in _ALPHABETS.items() if symbols.issuperset(token)),
        None,
    )


def uniformity_test(token: str, classes: Sequence[str]) -> ObservedStatistic:
    """Compute Pearson's chi-squared, using exact moments because most symbol counts are 0 or 1."""
    length = len(token)
    n_symbols = sum(map(len, classes))
    statistic = (
        n_symbols / length * sum(count**2 for count in Counter(token).values()) - length
    )

    def compute_moments(p_equal: float) -> Moments:
        mean = n_symbols - length + n_symbols * (length - 1) * p_equal
        return Moments(
            mean, 2 * n_symbols**2 * (length - 1) / length * p_equal * (1 - p_equal)
        )

    return ObservedStatistic(
        statistic,
        compute_moments(1 / n_symbols),
        compute_moments(1 / (n_symbols * _TEXT_ALPHABET_SHARE)),
    )


def runs_test(token: str, classes: Sequence[str]) -> ObservedStatistic:
    """Count the runs of consecutive symbols from the same character class."""
    class_of = {symbol: symbols for symbols in classes for symbol in symbols}
    n_runs = 1 + sum(class_of[a] is not class_of[b] for a, b in pairwise(token))
    n_pairs = len(token) - 1
    p_two_same, p_three_same = (
        sum((len(c) / len(class_of)) ** n for c in classes) for n in (2, 3)
    )
    variance = n_pairs * p_two_same * (1 - p_two_same) + 2 * (n_pairs - 1) * (
        p_three_same - p_two_same**2
    )
    p_text_change = _TEXT_CHANGE_RATIO * (1 - p_two_same)
    return ObservedStatistic(
        n_runs,
        Moments(1 + n_pairs * (1 - p_two_same), variance),
        Moments(
            1 + n_pairs * p_text_change, n_pairs * p_text_change * (1 - p_text_change)
        ),
    )


def serial_correlation_test(token: str, classes: Sequence[str]) -> ObservedStatistic:
    """Compute the lag-1 autocorrelation of the symbols' alphabet indices, or 1 if all are equal."""
    indices = list(map("".join(classes).index, token))
    mean, length = fmean(indices), len(token)
    centred = [index - mean for index in indices]
    sum_squares = sum(x * x for x in centred)
    correlation = (
        sum(a * b for a, b in pairwise(centred)) / sum_squares if sum_squares else 1.0
    )
    return ObservedStatistic(
        correlation,
        Moments(-1 / length, 1 / length),
        Moments(_TEXT_CORRELATION - 1 / length, 1 / length),
    )


def p_value(token: str, encoding: str) -> float:
    """Return the probability that text of the same length looks at least as random as `token`.

    Returns 1 if `token` deviates too far towards text to be random. The tests are combined with
    Stouffer's method, weighted by how well each separates random strings from text for this length
    and encoding.
    """
    tests = (uniformity_test, runs_test, serial_correlation_test)
    results = [test(token, ENCODINGS[encoding]) for test in tests]
    weights = [r.text.deviations(r.random.mean) for r in results]
    z_scores = [r.random.deviations(r.statistic) for r in results]
    if (
        sum(z * z for z, weight in zip(z_scores, weights) if z * weight < 0)
        > _MAX_DEVIATION
    ):
        return 1.0
    weighted_z = sum(
        weight * r.text.deviations(r.statistic) for weight, r in zip(weights, results)
    )
    return NormalDist().cdf(-weighted_z / math.hypot(*weights))


def benjamini_hochberg(
    p_values: Sequence[float], weights: Sequence[float], fdr: float
) -> list[bool]:
    """Return a mask of the p-values that are significant at false discovery rate `fdr`.

    Uses the Benjamini-Hochberg procedure with prior `weights` (Genovese, Roeder and Wasserman,
    "False discovery control with p-value weighting", 2006).
    """
    n_tests = len(p_values)
    total_weight = sum(weights)
    weighted = [
        p * total_weight / (n_tests * weight) for p, weight in zip(p_values, weights)
    ]
    passing = (
        p
        for rank, p in enumerate(sorted(weighted), start=1)
        if p <= fdr * rank / n_tests
    )
    cutoff = max(passing, default=-1.0)
    return [p <= cutoff for p in weighted]
