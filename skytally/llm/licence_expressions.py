"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``, evaluated by shunting-yard.

WITH binds tightest, then AND, then OR. The value is how much the terms restrict use: OR leaves the choice of the
milder side, AND imposes the stricter, and an exception softens copyleft to weak copyleft.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
ATOM_PRECEDENCE = 4
UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "all-rights-reserved"
WEAK_COPYLEFT, COPYLEFT = 0.4, 0.6

# Restriction score per licence family. Higher is more restrictive.
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd"], 0.1),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache", "cc-by"], 0.2),
    **dict.fromkeys(["lgpl", "mpl", "epl"], WEAK_COPYLEFT),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "cc-by-sa"], COPYLEFT),
    **dict.fromkeys(["cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"], 0.8),
    UNKNOWN: 0.9,
    ALL_RIGHTS_RESERVED: 1.0,
}

TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[0-9A-Za-z]+(?:[-.:][0-9A-Za-z]+)*\+?)")
VERSION_PATTERN = re.compile(r"(-\d.*|v\d.*|\+)$")


class LicenceTerms(NamedTuple):
    """An evaluated expression, with the ``precedence`` of its outermost operator."""

    text: str
    restriction: float
    families: frozenset[str]
    precedence: int = ATOM_PRECEDENCE

    def operand(self, precedence: int) -> str:
        return self.text if self.precedence >= precedence else f"({self.text})"


def tokenize_expression(text: str, start: int = 0) -> tuple[list[str], int]:
    """Return the tokens and end offset of the expression at ``start``, stopping at a line break or trailing prose."""
    tokens: list[str] = []
    while match := TOKEN_PATTERN.match(text, start):
        if (
            tokens
            and tokens[-1].upper() not in ("(", *PRECEDENCE)
            and match[1].upper() not in (")", *PRECEDENCE)
        ):
            break
        tokens.append(match[1])
        start = match.end()
    return tokens, start


def is_exception(identifier: str) -> bool:
    return "exception" in identifier.lower() or identifier.lower().endswith("-note")


def evaluate(tokens: Sequence[str]) -> LicenceTerms:
    """Evaluate a tokenized licence expression. Raises ``ValueError`` if it is malformed."""
    operands: list[LicenceTerms] = []
    operators: list[str] = []
    expects_operand = True
    for token in ["(", *tokens, ")"]:
        symbol = token.upper()
        if expects_operand == (symbol in PRECEDENCE or symbol == ")") or (
            operands and not operators
        ):
            raise ValueError(f"unexpected {token!r} in a licence expression")
        if symbol == "(":
            operators.append(symbol)
        elif expects_operand:
            operands.append(_get_licence_terms(token))
            expects_operand = False
        else:
            while operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE.get(
                symbol, 0
            ):
                operands[-2:] = [_combine(operators.pop(), *operands[-2:])]
            if symbol == ")":
                operators.pop()
            else:
                operators.append(symbol)
                expects_operand = True
    if operators:
        raise ValueError("a licence expression leaves a bracket open")
    return operands[0]


def evaluate_or_unknown(tokens: Sequence[str]) -> LicenceTerms:
    try:
        return evaluate(tokens)
    except ValueError:
        return _get_licence_terms(UNKNOWN)


def combine_statements(statements: Sequence[LicenceTerms]) -> LicenceTerms:
    """Deduplicate licence statements and combine them with AND.

    "All rights reserved" is ignored alongside a licence, as it covers only the rights that the licence does not grant.
    """
    terms_by_text = {terms.text: terms for terms in statements}
    combined, *remaining = [
        terms
        for text, terms in terms_by_text.items()
        if text != ALL_RIGHTS_RESERVED or len(terms_by_text) == 1
    ]
    for terms in remaining:
        combined = _combine("AND", combined, terms)
    return combined


def _get_licence_terms(identifier: str) -> LicenceTerms:
    family = VERSION_PATTERN.sub("", identifier.lower())
    family = family if family in RESTRICTION_SCORES else UNKNOWN
    return LicenceTerms(identifier, RESTRICTION_SCORES[family], frozenset([family]))


def _combine(operator: str, left: LicenceTerms, right: LicenceTerms) -> LicenceTerms:
    precedence = PRECEDENCE[operator]
    text = f"{left.operand(precedence)} {operator} {right.operand(precedence)}"
    if operator != "WITH":
        restriction = (min if operator == "OR" else max)(
            left.restriction, right.restriction
        )
        return LicenceTerms(
            text, restriction, left.families | right.families, precedence
        )
    if left.precedence != ATOM_PRECEDENCE or right.precedence != ATOM_PRECEDENCE:
        raise ValueError("WITH must stand between one licence and one exception")
    has_copyleft_exception = left.restriction == COPYLEFT and is_exception(right.text)
    return LicenceTerms(
        text,
        WEAK_COPYLEFT if has_copyleft_exception else left.restriction,
        left.families,
        precedence,
    )
