"""Extract the trigrams that a text must contain to match a regular expression (based on Cox, "Regular Expression
Matching with a Trigram Index", 2012).

Trigrams are lowercase ASCII. Unsupported syntax is treated as matching anything, so a query may produce false
positives but never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

_MAX_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Matching runs in Java, which differs from Python on nested character classes, \v, comments and Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[xu]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _combine(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _as_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _combine(
        AnyOf,
        (
            _combine(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyze_char_class(items: list) -> set[str] | Query:
    ranges = [(value, value) if op is syntax.LITERAL else value for op, value in items]
    if any(op not in (syntax.LITERAL, syntax.RANGE) for op, _ in items) or any(
        high > 127 for _, high in ranges
    ):
        return MATCH_ALL
    chars = {
        chr(code_point).lower()
        for low, high in ranges
        for code_point in range(low, high + 1)
    }
    return chars if len(chars) <= _MAX_STRINGS // 2 else MATCH_ALL


def _analyze_item(op, value) -> set[str] | Query:
    """Return the strings a parsed regex item can match if there are few, otherwise a query all its matches satisfy."""
    if op is syntax.LITERAL:
        return _analyze_char_class([(op, value)])
    if op is syntax.IN:
        return _analyze_char_class(value)
    if op is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if op in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if op is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if (
            all(isinstance(branch, set) for branch in branches)
            and sum(map(len, branches)) <= _MAX_STRINGS
        ):
            return set().union(*branches)
        return _combine(AnyOf, map(_as_query, branches))
    if op in _REPEATS:
        min_count, max_count, body = value
        if (min_count, max_count) == (0, 1) and isinstance(
            body_matches := _analyze_sequence(body), set
        ):
            return body_matches | {""}
        prefix = _analyze_sequence(list(body) * min(min_count, 3))
        return prefix if min_count == max_count <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_sequence(items: Iterable) -> set[str] | Query:
    required, strings = [], {""}
    for part in (_analyze_item(*item) for item in items):
        if not isinstance(part, set):
            required, strings = [*required, strings, part], {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required, strings = [*required, strings], part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return (
        _combine(AllOf, map(_as_query, [*required, strings])) if required else strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def collect_trigrams(*queries: Query) -> set[str]:
    return set().union(
        *(
            {query} if isinstance(query, str) else collect_trigrams(*query.parts)
            for query in queries
        )
    )
