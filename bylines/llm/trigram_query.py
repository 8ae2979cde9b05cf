"""Build boolean queries over the trigrams that a text must contain to match a regular expression.

Based on R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII. A query may
produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings tracked for a pattern fragment. Exceeding it only makes the query less selective.
_MAX_EXACT_STRINGS = 12

# Patterns are parsed in Python but run on the JVM. The two differ on nested and intersected character classes, the
# escapes \v and \0, and the flags u and x.
_JVM_SPECIFIC_SYNTAX = re.compile(
    r"&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z-]*[ux]"
)


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) that matches if every subquery matches."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) that matches if any subquery matches."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern. Return ``MATCH_ALL`` if no trigram is required or the syntax is JVM-specific."""
    if _JVM_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _combine_queries(
    query_type: type[AllOf] | type[AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


# Analysis result for a pattern fragment: the exact set of strings it matches, or a query that every match satisfies.
_PatternInfo = set[str] | Query


def _as_query(known: _PatternInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyse_sequence(items: Iterable[tuple]) -> _PatternInfo:
    conjuncts, exact_strings = [], {""}
    for info in (fragment for item in items for fragment in _analyse_item(*item)):
        if not isinstance(info, set):
            conjuncts += [exact_strings, info]
            exact_strings = {""}
            continue
        if len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            suffixes = {text[-2:] for text in exact_strings}
            exact_strings = (
                suffixes if len(suffixes) * len(info) <= _MAX_EXACT_STRINGS else {""}
            )
        exact_strings = {prefix + suffix for prefix in exact_strings for suffix in info}
    return (
        _combine_queries(AllOf, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_item(opcode, argument) -> list[_PatternInfo]:
    """Analyse one item of a parsed pattern, returning a result for each of its consecutive fragments."""
    match opcode:
        case syntax.LITERAL:
            return [_analyse_char_class([(opcode, argument)])]
        case syntax.IN:
            return [_analyse_char_class(argument)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            return [
                fragment for item in argument[-1] for fragment in _analyse_item(*item)
            ]
        case syntax.BRANCH:
            return [
                _analyse_alternation(
                    [_analyse_sequence(branch) for branch in argument[1]]
                )
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return [_analyse_alternation([{""}, _analyse_sequence(body)])]
            required = [_analyse_sequence(body)] * min(min_repeats, 3)
            return (
                required
                if len(required) == max_repeats
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _analyse_alternation(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries(AnyOf, map(_as_query, branches))


def _analyse_char_class(members: list[tuple]) -> _PatternInfo:
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if last > 127:
            return MATCH_ALL
        chars.update(chr(code).lower() for code in range(first, last + 1))
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL
