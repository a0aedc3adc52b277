"""Detect credentials in documents using a trigram inverted index. No Python runs on executors.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields the
candidate documents to run the regex on. A rule with no required trigrams runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfwise.llm.documents import to_keyed_texts, broadcast_if_small, replace_text
from shelfwise.llm.expressions import bind_once, prefix_scan, with_computed_columns
from shelfwise.llm.spans import sort_spans, mask_spans
from shelfwise.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query

_BLOCK_BYTES = 1024


class SecretRule(NamedTuple):
    """A Java regex and the ``kind`` of secret it detects. It must not match the empty string.

    A match is discarded, and its text not rescanned, if capture ``group`` is shorter than
    ``min_chars``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used tokens and key files.
FORMAT_RULES = (
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row, sorted by start, then rule order.

    Each span has a ``kind``, and ``start`` and exclusive ``end`` offsets in code points. Each
    rule's matches are leftmost and non-overlapping. ``index`` is the persisted output of
    ``build_trigram_index`` for the same documents; if omitted, only the required postings are built.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved.
    Other columns are ignored.
    """
    return _with_spans(docs, rules, index).select("key.doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each contiguous run of secret spans with ``marker``, keeping all rows and columns."""
    annotated = _with_spans(docs, rules, None)
    redacted = with_computed_columns(
        annotated, redacted=mask_spans(col("text"), col("spans"), marker)
    )
    return replace_text(redacted, "redacted")


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from each byte ``trigram`` of the lowercased text to document ``key``."""

    def split_into_overlapping_blocks(text_bytes: Column) -> Column:
        starts = sequence(lit(1), length(text_bytes) + 1, lit(_BLOCK_BYTES))
        return transform(
            starts, lambda start: substring(text_bytes, start, _BLOCK_BYTES + 2)
        )

    blocks = explode(
        bind_once(lower("text").cast("binary"), split_into_overlapping_blocks)
    )
    postings = (
        to_keyed_texts(docs)
        .select("key", blocks.alias("block"))
        .where(length("block") >= 3)
        .select("*", explode(sequence(lit(1), length("block") - 2)).alias("start"))
        .select(
            substring("block", col("start"), 3).cast("string").alias("trigram"), "key"
        )
    )
    if only is not None:
        postings = postings.where(col("trigram").isin(*sorted(only)))
    return postings.distinct()


def find_candidates(index: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each ``key`` that satisfies any query, with the matching query ids in ``passed``."""

    def matches_query(query: TrigramQuery) -> Column:
        alternatives = lit(sorted(map(sorted, query)))
        return exists(
            alternatives, lambda required: size(array_except(required, "held")) == 0
        )

    matched_ids = array(
        *(when(matches_query(query), query_id) for query_id, query in queries.items())
    )
    return (
        index.where(col("trigram").isin(*_collect_trigrams(queries)))
        .groupBy("key")
        .agg(collect_set("trigram").alias("held"))
        .select("key", array_compact(matched_ids.cast("array<int>")).alias("passed"))
        .where(size("passed") > 0)
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    rule_queries = enumerate(build_trigram_query(rule.pattern) for rule in rules)
    queries = {rule_id: query for rule_id, query in rule_queries if query != MATCH_ALL}
    if index is None:
        index = build_trigram_index(docs, _collect_trigrams(queries))
    texts = to_keyed_texts(docs).join(
        broadcast_if_small(find_candidates(index, queries)), "key", "left"
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("passed", rule_id) if rule_id in queries else lit(True)
        )
        return when(is_candidate, _find_rule_spans(rule, col("text")))

    spans_per_rule = array_compact(
        array(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    return with_computed_columns(
        texts, spans=sort_spans(flatten(spans_per_rule), [rule.kind for rule in rules])
    )


def _find_rule_spans(rule: SecretRule, text: Column) -> Column:
    """Return a rule's spans, or null if no match. Offsets are prefix sums of gap and match lengths."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group)

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(
            lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")
        )

    def keep_if_long_enough(span: Column, secret: Column) -> Column:
        return when(length(secret) >= rule.min_chars, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(offset_deltas, operator.add), build_span)
        valid_spans = array_compact(
            zip_with(spans, extract_group(rule.group), keep_if_long_enough)
        )
        return when(size(matches) > 0, valid_spans)

    return bind_once(extract_group(0), locate_matches)


def _collect_trigrams(queries: dict[int, TrigramQuery]) -> list[str]:
    return sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
