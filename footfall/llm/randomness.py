"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common secret key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper-hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper-base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Per-symbol counts are sparse for short tokens, but bias still shows across character classes.
_CHAR_CLASSES = ["+/-_" + digits, ascii_uppercase, ascii_lowercase, "AEIOUaeiou"]
_CHAR_CLASS_BY_SYMBOL = {
    symbol: class_id
    for class_id, symbols in enumerate(_CHAR_CLASSES)
    for symbol in symbols
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    symbols = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests using Simes' method.

    The result is approximately uniform for random tokens and near 0 for others.
    """
    alphabet = ALPHABETS[encoding]
    values = [alphabet.index(symbol) for symbol in token]
    p_values = [
        uniformity_p_value(token, alphabet),
        char_class_p_value(token, alphabet),
        runs(values, len(alphabet)),
        serial_correlation_p_value(values, len(alphabet)),
    ]
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))


def uniformity_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely."""
    counts = Counter(token)
    expected = len(token) / len(alphabet)
    statistic = sum((counts[symbol] - expected) ** 2 for symbol in alphabet) / expected
    return chi_squared_tail(statistic, len(alphabet) - 1)


def char_class_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of a likelihood-ratio test (G-test) on character class frequencies.

    This is more sensitive to a missing class than Pearson's test.
    """
    counts, class_sizes = (
        Counter(map(_CHAR_CLASS_BY_SYMBOL.get, symbols))
        for symbols in (token, alphabet)
    )
    scale = len(token) / len(alphabet)
    statistic = 2 * sum(
        n * math.log(n / (class_sizes[class_id] * scale))
        for class_id, n in counts.items()
    )
    return chi_squared_tail(statistic, len(class_sizes) - 1)


def runs(values: list[int], n_symbols: int) -> float:
    """Return the runs test p-value. Random values switch alphabet halves with probability 1/2."""
    is_high = [2 * value >= n_symbols for value in values]
    n_pairs = len(values) - 1
    n_changes = sum(prev != curr for prev, curr in pairwise(is_high))
    return _two_sided_normal_p_value(
        max(abs(2 * n_changes - n_pairs) - 1, 0) / math.sqrt(n_pairs)
    )


def serial_correlation_p_value(values: list[int], n_symbols: int) -> float:
    """Return the p-value of a test for lag-1 autocorrelation."""
    mean = (n_symbols - 1) / 2
    variance = (n_symbols**2 - 1) / 12
    product_sum = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_normal_p_value(
        abs(product_sum) / variance / math.sqrt(len(values) - 1)
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper tail probability with ``dof`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    orders = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in orders
    )
    return min(series + dof % 2 * math.erfc(math.sqrt(half)), 1.0)


def _two_sided_normal_p_value(z: float) -> float:
    return math.erfc(z / math.sqrt(2))
