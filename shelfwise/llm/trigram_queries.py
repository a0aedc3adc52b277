"""Extract the trigrams that a lowercased text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. Unsupported constructs add
no constraints, so a query may return false positives but never false negatives.
"""

import re
from re import _parser as regex_syntax

# An OR of ANDs: a text matches if it contains all trigrams of at least one alternative.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset({frozenset()})

# The branches of a subpattern, each as (required trigrams, suffix of up to two known characters).
_Branches = set[tuple[frozenset[str], str]]

_MAX_BRANCHES = 256
_MAX_CLASS_SIZE = 8
_MAX_REPEATS = 3
# Spark uses Java regex syntax, and Python's parser would misinterpret these constructs.
_JAVA_ONLY_SYNTAX = re.compile(r"\\[v0]|&&|\[[^\]]*\[|\(\?[a-zA-Z-]*x")


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that all matching texts satisfy; ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        tree = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    clauses = {trigrams for trigrams, _ in _analyze_sequence({(frozenset(), "")}, tree)}
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _analyze_sequence(branches: _Branches, sequence: list) -> _Branches:
    for operator, argument in sequence:
        extended = _analyze_node(branches, operator.name, argument)
        branches = (
            extended if len(extended) <= _MAX_BRANCHES else _reset_suffixes(branches)
        )
    return branches


def _analyze_node(branches: _Branches, operator: str, argument) -> _Branches:
    match operator:
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return branches
        case "SUBPATTERN":
            return _analyze_sequence(branches, argument[-1])
        case "BRANCH":
            return set().union(
                *(_analyze_sequence(branches, option) for option in argument[-1])
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = argument
            for _ in range(n_unrolled := min(min_count, _MAX_REPEATS)):
                branches = _analyze_sequence(branches, body)
            if max_count == n_unrolled:
                return branches
            return (
                branches | _analyze_sequence(branches, body)
                if max_count == n_unrolled + 1
                else _reset_suffixes(branches)
            )
        case "LITERAL" | "IN" if characters := _expand_characters(operator, argument):
            extended = (
                (trigrams, suffix + char)
                for trigrams, suffix in branches
                for char in characters
            )
            return {
                (required | {gram} if len(gram) == 3 else required, gram[-2:])
                for required, gram in extended
            }
    return _reset_suffixes(branches)


def _expand_characters(operator: str, argument) -> set[str]:
    """Expand a literal or small ASCII class to lowercase characters; otherwise return none."""
    code_points = set()
    items = [(operator, argument)] if operator == "LITERAL" else argument
    for kind, value in items:
        if str(kind) not in ("LITERAL", "RANGE"):
            return set()
        low, high = value if str(kind) == "RANGE" else (value, value)
        code_points.update(range(low, high + 1))
    is_expandable = len(code_points) <= _MAX_CLASS_SIZE and max(code_points) < 128
    return {chr(code).lower() for code in code_points} if is_expandable else set()


def _reset_suffixes(branches: _Branches) -> _Branches:
    return {(trigrams, "") for trigrams, _ in branches}
