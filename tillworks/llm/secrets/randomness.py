"""Statistical tests of whether a token was drawn uniformly at random from its encoding's alphabet.

All tests use that as their null hypothesis, so p-values are roughly uniform for generated keys and
near zero for words, paths and identifiers.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.common.texts import bind_once


class Encoding(NamedTuple):
    """An encoding's token regex (`shape`) and its alphabet, split into three character classes."""

    shape: str
    lower: str
    upper: str
    other: str


# A token is assigned the first encoding whose regex matches. Letters-only tokens fall through to base62,
# where missing digits or uppercase letters count as evidence against randomness.
ENCODINGS = {
    "hex": Encoding("[0-9a-f]+", "abcdef", "", digits),
    "upper hex": Encoding("[0-9A-F]+", "", "ABCDEF", digits),
    "base32": Encoding("(?=.*[2-7])[2-7A-Z]+", "", ascii_uppercase, "234567"),
    "base36": Encoding("(?=.*[0-9])[0-9a-z]+", ascii_lowercase, "", digits),
    "upper base36": Encoding("(?=.*[0-9])[0-9A-Z]+", "", ascii_uppercase, digits),
    "base62": Encoding("[0-9A-Za-z]+", ascii_lowercase, ascii_uppercase, digits),
    "base64": Encoding(".+", ascii_lowercase, ascii_uppercase, digits + "+/"),
}

_MIN_P_VALUE = 1e-300


def randomness_p_value(token: Column) -> Column:
    """Combine the p-values from `randomness_tests` using Brown's method.

    The runs and serial correlation tests are strongly correlated, and the two uniformity tests partly so.
    The four are therefore treated as three independent tests: the combined statistic is scaled by 3/4 and
    has six degrees of freedom instead of eight.
    """

    def combine_p_values(p_values: Column) -> Column:
        statistic = -sum(
            F.log(F.greatest(p_values[name], F.lit(_MIN_P_VALUE))) for name in _TESTS
        )
        return bind_once(
            0.75 * statistic,
            lambda x: F.least(F.exp(-x) * (1 + x + x**2 / 2), F.lit(1.0)),
        )

    return bind_once(randomness_tests(token), combine_p_values)


def randomness_tests(token: Column) -> Column:
    """Return a struct of the inferred `encoding` and the p-values `symbols`, `classes`, `runs` and `serial`.

    The token must consist of at least two letters, digits or base64 symbols, including the URL-safe ones.
    """

    def run_tests(sample: Column) -> Column:
        return F.struct(
            sample.code.encoding.alias("encoding"),
            *(test(sample).alias(name) for name, test in _TESTS.items()),
        )

    def build_sample(text: Column, encoding: Column) -> Column:
        ranks = F.transform(
            F.split(text, ""), lambda symbol: F.position(symbol, encoding.alphabet) - 1
        )
        fields = {
            "text": text,
            "code": encoding,
            "ranks": ranks,
            "n": F.length(text).cast("double"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    normalized = F.translate(token, "-_", "+/")
    return bind_once(
        bind_once(
            normalized,
            lambda text: bind_once(
                _encoding(text), lambda encoding: build_sample(text, encoding)
            ),
        ),
        run_tests,
    )


def _encoding(text: Column) -> Column:
    candidates = []
    for name, (pattern, lower, upper, other) in ENCODINGS.items():
        alphabet = other + upper + lower
        fields = {
            "encoding": name,
            "alphabet": alphabet,
            "k": len(alphabet),
            "lower": len(lower),
            "upper": len(upper),
        }
        candidates.append(
            F.when(
                text.rlike(f"^{pattern}$"),
                F.struct(*(F.lit(v).alias(n) for n, v in fields.items())),
            )
        )
    return F.coalesce(*candidates)


def _symbol_uniformity_test(sample: Column) -> Column:
    """Chi-squared test that all symbols of the alphabet are equally frequent."""

    def add_squared_count(acc: Column, rank: Column) -> Column:
        symbol = F.substring(sample.code.alphabet, rank + 1, 1)
        return acc + (sample.n - F.length(F.replace(sample.text, symbol))) ** 2

    sum_of_squares = F.aggregate(
        F.array_distinct(sample.ranks), F.lit(0.0), add_squared_count
    )
    return _chi_squared_tail(
        sum_of_squares * sample.code.k / sample.n - sample.n, sample.code.k - 1
    )


def _class_uniformity_test(sample: Column) -> Column:
    """Chi-squared test over character classes (lowercase, uppercase, other), which retains power on short tokens."""
    encoding = sample.code
    class_sizes = {
        "[a-z]": encoding.lower,
        "[A-Z]": encoding.upper,
        "[^A-Za-z]": encoding.k - encoding.lower - encoding.upper,
    }
    counts = [F.regexp_count(sample.text, F.lit(pattern)) for pattern in class_sizes]
    cells = [
        count**2 / F.greatest(size, F.lit(1))
        for count, size in zip(counts, class_sizes.values())
    ]
    num_classes = sum((size > 0).cast("int") for size in class_sizes.values())
    return _chi_squared_tail(
        sum(cells) * encoding.k / sample.n - sample.n, num_classes - 1
    )


def _runs_test(sample: Column) -> Column:
    """Runs test that consecutive symbols switch between halves of the alphabet with probability 1/2."""
    midpoint = sample.code.k / 2
    transitions = _sum_adjacent_pairs(
        sample.ranks,
        lambda left, right: ((left < midpoint) != (right < midpoint)).cast("double"),
    )
    return _two_sided_p_value((2 * transitions - (sample.n - 1)) / F.sqrt(sample.n - 1))


def _serial_correlation_test(sample: Column) -> Column:
    """Test that the alphabet positions of consecutive symbols are uncorrelated."""
    mean = (sample.code.k - 1) / 2
    variance = (sample.code.k**2 - 1) / 12
    sum_of_products = _sum_adjacent_pairs(
        sample.ranks, lambda left, right: (left - mean) * (right - mean)
    )
    return _two_sided_p_value(sum_of_products / variance / F.sqrt(sample.n - 1))


_TESTS = {
    "symbols": _symbol_uniformity_test,
    "classes": _class_uniformity_test,
    "runs": _runs_test,
    "serial": _serial_correlation_test,
}


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = F.size(values) - 1
    terms = F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), pair_fn
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper tail (Wilson-Hilferty): the cube root of a chi-squared variable is nearly normal."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _two_sided_p_value(z_score: Column) -> Column:
    return F.least(2 * _normal_tail(F.abs(z_score)), F.lit(1.0))


def _normal_tail(z_score: Column) -> Column:
    """Approximate P(Z > `z_score`) for a standard normal Z (Abramowitz and Stegun, formula 26.2.16)."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_probability = (
            0.3989423
            * F.exp(-z * z / 2)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.937298))
        )
        return F.abs((z < 0).cast("double") - tail_probability)

    return bind_once(z_score, approximate_tail)
