"""License families, restriction scores and a parser for SPDX expressions like ``MIT OR GPL-2.0``."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Reuse restriction score per license family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "unknown": 0.95,
    "reserved": 1.0,
}
# SPDX identifiers that are not named after their family.
_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# Multiplier applied to a license's restriction score when it has a WITH exception.
_EXCEPTION_SCORE_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")


@dataclass(frozen=True)
class LicenseTerms:
    """The license families in an expression, and the lowest restriction score that satisfies it."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier, e.g. ``cc-by-nc`` for ``cc-by-nc-4.0``."""
    parts = re.split(r"[-+.]", identifier)
    for n_parts in (3, 2, 1):
        prefix = "-".join(parts[:n_parts])
        if prefix in RESTRICTION_SCORES or prefix in _ALIASES:
            return _ALIASES.get(prefix, prefix)
    return "unknown"


def parse_spdx_expression(text: bytes, start: int = 0) -> tuple[LicenseTerms, int]:
    """Parse the lowercase SPDX expression at ``start`` and return its terms and end offset.

    Parsing stops at the end of the line or before the first unexpected token. Operator precedence
    is ``with``, then ``and``, then ``or``. An incomplete expression returns ``unknown`` terms.
    """
    tokens = list(_tokenize(text, start))
    lexemes = [lexeme for lexeme, _ in tokens]
    end = tokens[-1][1] if tokens else start
    if (
        not lexemes
        or lexemes[-1] in _PRECEDENCE
        or lexemes.count("(") > lexemes.count(")")
    ):
        return _get_family_terms("unknown"), end
    return _evaluate_postfix(_to_postfix(lexemes)), end


def _tokenize(text: bytes, position: int) -> Iterator[tuple[str, int]]:
    """Yield each token and its end offset, as long as operands and operators alternate."""
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1].decode(), match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or expects_operand == (token in _PRECEDENCE or token == ")"):
            return
        expects_operand = token in _PRECEDENCE or token == "("
        yield token, position


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)


def _evaluate_postfix(postfix: Iterator[str]) -> LicenseTerms:
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(_get_family_terms(get_license_family(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseTerms(left.families, left.restriction * _EXCEPTION_SCORE_FACTOR)
            )
        else:
            restriction = (min if token == "or" else max)(
                left.restriction, right.restriction
            )
            stack.append(LicenseTerms(left.families | right.families, restriction))
    return stack.pop()


def _get_family_terms(family: str) -> LicenseTerms:
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])
