"""Quality filtering: drop lines that violate a rule, then filter documents by the share removed.

All logic uses row-level column expressions, so there is no shuffle and no Python on executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.documents import to_keyed_texts, replace_text
from shelfwise.llm.expressions import bind_once, total, with_computed_columns

LINE_RULES = ("navigation", "punctuation", "boilerplate")

# Common phrases in website banners, footers and legal notices.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign in to continue",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches a symbol, or a ! or ? after another. A single leading character class is much faster.
_NOISE_PATTERN = r"[#*$%&|<>!?](?<![^!?][!?])"
_MENU_SEPARATOR_PATTERN = r"[|>·•›]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_WINDOW_WORDS = 3
_MAX_POSITIONS = 2**31


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is *navigation* if it reaches ``menu_separators_per_word``. It violates the *punctuation*
    rule if it has no sentence terminator, or if it has at least three symbols or repeated ``!``/``?``
    marks and exceeds ``max_noise_per_word``. It is *boilerplate* if it is short and contains one of
    the ``notices``, or duplicates an earlier line and has at least ``min_repeated_line_words`` words.
    """

    menu_separators_per_word: float = 0.25
    max_noise_per_word: float = 0.25
    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    min_repeated_line_words: int = 4
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a verdict for each row, including duplicate rows and null ids.

    Words are split on ASCII whitespace. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in a repeated
    trigram) are computed on the original text. ``base_failed`` is true if the text is too short or
    too repetitive, which includes null and empty texts. ``clean_text`` omits lines that violate a
    rule, counted in ``n_<rule>_lines``; blank lines are preserved. A document is ``kept`` unless
    ``base_failed`` is true or ``lost_share``, the fraction of characters removed, is too high.
    Other columns are ignored.
    """
    return _with_quality_verdicts(docs, rules).select(
        "key.doc_id",
        "n_words",
        length(array_join("words", "")).cast("long").alias("word_chars"),
        _count_matches(col("text"), _SYMBOL_PATTERN).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(_count_violating_lines(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        "lost_share",
        "clean_text",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns and cleaned text."""
    return replace_text(_with_quality_verdicts(docs, rules).where("kept"), "clean_text")


def _with_quality_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def flag_violation(line: Column) -> Column:
        return line.withField(
            "broken", _first_violated_rule(line["text"], line["is_repeat"], rules)
        )

    parsed = with_computed_columns(
        to_keyed_texts(docs),
        words=regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        lines=transform(_flag_duplicate_lines(col("text")), flag_violation),
    )
    removed_lines = F.filter("lines", lambda line: line["broken"].isNotNull())
    valid_lines = F.filter("lines", lambda line: line["broken"].isNull())
    duplicate_lines = F.filter(
        "lines", lambda line: line["is_repeat"] & line["text"].rlike(_WORD_PATTERN)
    )
    removed_chars = total(transform(removed_lines, lambda line: length(line["text"])))
    with_metrics = with_computed_columns(
        parsed,
        n_words=size("words").cast("long"),
        n_repeat_words=_count_repeated_words(col("words")),
        n_dup_lines=size(duplicate_lines).cast("long"),
        lost_share=removed_chars / greatest(length("text"), lit(1)),
        clean_text=array_join(valid_lines["text"], "\n"),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fails_base_checks = (col("n_words") < rules.min_words) | is_repetitive
    should_keep = ~fails_base_checks & (col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns(
        {"base_failed": fails_base_checks, "kept": should_keep}
    )


def _first_violated_rule(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    """Return the first rule a line violates, or null. Words are only counted when needed."""
    n_words = _count_matches(line, _WORD_PATTERN)
    is_menu = bind_once(
        _count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n: (n > 0) & (n >= rules.menu_separators_per_word * n_words),
    )
    is_noisy = bind_once(
        _count_matches(line, _NOISE_PATTERN),
        lambda n: (n >= 3) & (n > rules.max_noise_per_word * n_words),
    )
    notices = lit(list(rules.notices)).cast("array<string>")
    is_notice = (length(line) <= rules.max_notice_chars) & bind_once(
        lower(line),
        lambda lowercased: exists(notices, lambda notice: lowercased.contains(notice)),
    )
    return (
        when(~line.rlike(_WORD_PATTERN), None)
        .when(is_menu, "navigation")
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        .when(
            is_notice | (is_duplicate & (n_words >= rules.min_repeated_line_words)),
            "boilerplate",
        )
    )


def _flag_duplicate_lines(text: Column) -> Column:
    """Split text into ordered line structs of ``place`` (line index), ``text`` and ``is_repeat``."""

    def flag_duplicates(sorted_lines: Column) -> Column:
        return transform(
            sorted_lines,
            lambda line, i: struct(
                line["place"].alias("place"),
                line["value"].alias("text"),
                line["value"]
                .eqNullSafe(get(sorted_lines, i - 1)["value"])
                .alias("is_repeat"),
            ),
        )

    lines = transform(
        split(text, "\n"), lambda line, i: struct(line.alias("value"), i.alias("place"))
    )
    return sort_array(bind_once(sort_array(lines), flag_duplicates))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only those with equal hashes are compared as text.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def encode_ngram(_: Column, position: Column) -> Column:
        return xxhash64(*ngram_at(position)).bitwiseAND(-_MAX_POSITIONS) + position

    def decode_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(_MAX_POSITIONS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("text"), position.alias("place")
        )

    def count_covered_words(positions: Column) -> Column:
        def count_newly_covered(position: Column, i: Column) -> Column:
            return least(position - get(positions, i - 1), lit(_WINDOW_WORDS))

        return total(transform(positions, count_newly_covered))

    candidates = _find_prefix_collisions(
        transform(words, encode_ngram),
        lambda packed: packed.bitwiseAND(-_MAX_POSITIONS),
    )
    repeated = _find_prefix_collisions(
        transform(candidates, decode_ngram), lambda entry: entry["text"]
    )
    return bind_once(sort_array(repeated["place"]), count_covered_words)


def _find_prefix_collisions(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix with another, by sorting and comparing neighbors."""

    def filter_collisions(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (get_prefix(entry) == prev_prefix) | (
                get_prefix(entry) == next_prefix
            )

        return F.filter(sorted_entries, matches_neighbor)

    return bind_once(sort_array(entries), filter_collisions)


def _count_violating_lines(rule: str) -> Column:
    return size(F.filter("lines", lambda line: line["broken"] == rule)).cast("long")


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
