"""Statistical randomness tests that distinguish generated keys from words, names and paths.

A token is interpreted in the smallest encoding that contains all its characters. Chi-squared tests on symbols
and symbol classes, a runs test and a serial-correlation test each check whether it is consistent with
independent, uniform draws from that alphabet. Their p-values are combined using Fisher's method.
"""

import itertools
import math
import statistics
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Common key encodings, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}

# Natural text deviates from randomness by a z-score of at least this factor times sqrt(length).
_NATURAL_TEXT_DEVIATION = 0.65

_STANDARD_NORMAL = statistics.NormalDist()
_SMALLEST_P = 1e-300
_LARGEST_P = math.nextafter(1, 0)


class RandomnessAssessment(NamedTuple):
    """A token's encoding, and the probability that natural text of the same length would look at least as random."""

    encoding: str
    p_value: float


def assess_randomness(token: str) -> RandomnessAssessment | None:
    """Run all tests on a token of at least three characters. Return None if it matches no known encoding.

    Passing the tests is weak evidence for a short token and strong evidence for a long one. The null
    hypothesis is therefore reversed: the token is natural text, whose deviation from randomness grows with length.
    """
    symbols = set(token)
    encoding = next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )
    if encoding is None:
        return None
    tests = symbol_uniformity, class_uniformity, class_runs, serial_correlation
    fisher_statistic = -2 * sum(
        math.log(max(test(token, ENCODINGS[encoding]), _SMALLEST_P)) for test in tests
    )
    combined_p = chi_squared_sf(fisher_statistic, 2 * len(tests))
    z_score = (
        -_STANDARD_NORMAL.inv_cdf(min(combined_p, _LARGEST_P))
        if combined_p > _SMALLEST_P
        else math.inf
    )
    return RandomnessAssessment(
        encoding,
        _STANDARD_NORMAL.cdf(z_score - _NATURAL_TEXT_DEVIATION * math.sqrt(len(token))),
    )


def benjamini_hochberg(
    p_values: Sequence[float], false_discovery_rate: float
) -> list[bool]:
    """Return whether the Benjamini-Hochberg procedure rejects each null hypothesis."""
    ranked = enumerate(sorted(p_values), 1)
    cutoff = max(
        (p for rank, p in ranked if p <= false_discovery_rate * rank / len(p_values)),
        default=-1.0,
    )
    return [p <= cutoff for p in p_values]


def symbol_uniformity(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test that all symbols are equally likely."""
    statistic = len(alphabet) * sum(
        count**2 for count in Counter(token).values()
    ) / len(token) - len(token)
    return chi_squared_sf(statistic, len(alphabet) - 1)


def class_uniformity(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test on symbol classes, which has power even when each symbol is rare."""
    classes, class_probs = _classify_symbols(token, alphabet)
    counts = Counter(classes)
    statistic = sum(
        counts[class_id] ** 2 / (prob * len(token))
        for class_id, prob in class_probs.items()
    ) - len(token)
    return chi_squared_sf(statistic, len(class_probs) - 1)


def class_runs(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of a runs test on symbol classes."""
    classes, class_probs = _classify_symbols(token, alphabet)
    n_pairs = len(token) - 1
    n_same_class = sum(a == b for a, b in itertools.pairwise(classes))
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs.values()) for power in (2, 3)
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return chi_squared_sf((n_same_class - n_pairs * p_same_pair) ** 2 / variance, 1)


def serial_correlation(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of the lag-1 autocorrelation of symbol values."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    product_sum = sum(
        a * b
        for a, b in itertools.pairwise(
            alphabet.index(symbol) - mean for symbol in token
        )
    )
    return chi_squared_sf((product_sum / variance) ** 2 / (len(token) - 1), 1)


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half, is_odd = statistic / 2, dof % 2
    powers = (k + is_odd / 2 for k in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half)))


def _classify_symbols(token: str, alphabet: str) -> tuple[list[int], dict[int, float]]:
    """Return the class of each symbol in the token, and each class's proportion of the alphabet.

    The classes are lowercase, uppercase and other, or 0-4 and 5-9 for the decimal alphabet.
    """

    def classify(symbol: str) -> int:
        return (
            int(symbol) // 5
            if alphabet == string.digits
            else symbol.islower() + 2 * symbol.isupper()
        )

    class_sizes = Counter(map(classify, alphabet))
    return [*map(classify, token)], {
        class_id: size / len(alphabet) for class_id, size in class_sizes.items()
    }
