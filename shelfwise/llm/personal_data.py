"""Detect personal data (PII) with fixed rules and context patterns bootstrapped from their matches.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. The words before and
after a mention are its context patterns, and patterns and distinct identifiers form a bipartite
graph. Each iteration scores patterns by the known identifiers they match, then propagates the
confidence of trusted patterns to unknown identifiers, which may in turn support new patterns
(Agichtein and Gravano, "Snowball", 2000).

Patterns are also matched against the raw text. Any token that fills a pattern's slot is added to
the graph, unless its corpus frequency indicates that it is an ordinary word.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    split,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.documents import (
    KEY_TYPE,
    to_keyed_texts,
    broadcast_if_small,
    replace_text,
    skew_join,
)
from shelfwise.llm.expressions import with_computed_columns
from shelfwise.llm.identifiers import (
    PII_KINDS,
    Mention,
    find_mentions,
    find_plain_tokens,
    token_values,
)
from shelfwise.llm.spans import sort_spans, mask_spans
from shelfwise.llm.words import (
    AT_PUNCTUATION,
    NgramBloomFilter,
    TokenizedTexts,
    iter_chunks,
    count_ngrams,
    hash_ngrams,
)
from shelfwise.shipping import broadcast_with_code, register_pickle_by_value
from shelfwise.storage.scratch import IterationCheckpointer, materialize

PATTERN_WORDS = 3

_BATCH_ROWS = 10_000
_CONTEXT_CHARS = 100
_MENTIONS_SCHEMA = (
    f"key {KEY_TYPE}, kind string, start int, end int, value string,"
    " patterns array<struct<side: string, phrase: string>>"
)
_PATTERN_COLUMNS = ["side", "phrase"]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds that determine when a pattern is trusted.

    A pattern's confidence is the summed confidence of its known identifiers divided by the weighted
    count of its slot fillers in the corpus: those identifiers, every ordinary word, unknown
    candidates at ``unknown_weight`` each, plus one as a prior. Each identifier counts once, however
    often it occurs. ``rounds`` caps the number of hops from a seed to limit semantic drift.

    A plain word or short number is a candidate if at least ``min_slot_share`` of its occurrences
    match promising patterns: those that would be trusted if ordinary words had ``unknown_weight``.
    Only email patterns count for words without digits, since the other kinds are numeric.
    """

    min_known: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    rounds: int = 4
    min_slot_share: float = 0.25


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, sorted by start, then ``PII_KINDS`` order.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
    ``confidence`` and an ``is_seed`` flag. A discovered identifier is tagged at every occurrence
    and takes the most common kind of its highest-scoring pattern, with ties broken alphabetically.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved, and nothing is
    discovered without seeds. Other columns are ignored.
    """
    return _with_spans(docs, settings).select("key.doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    marker: str = "[PERSONAL]",
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each contiguous run of PII spans with ``marker``, keeping all rows and columns."""
    annotated = _with_spans(docs, settings)
    redacted = with_computed_columns(
        annotated, redacted=mask_spans(col("text"), col("spans"), marker)
    )
    return replace_text(redacted, "redacted")


def discover_identifiers(
    texts: DataFrame, rule_mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Find each new ``value`` that matches a trusted pattern, with its ``kind`` and ``confidence``.

    The second DataFrame returned contains ``rule_mentions`` plus the mentions added by patterns.
    """
    seeds = materialize(
        rule_mentions.where(col("kind").isNotNull())
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    edges, patterns = _build_pattern_graph(texts, rule_mentions, settings)
    mentions, applied = rule_mentions, None
    checkpointer = IterationCheckpointer()
    discovered = seeds.limit(0)
    n_discovered = 0
    n_applied = 0
    for _ in range(settings.rounds):
        scored = materialize(
            _score_patterns(edges, patterns, seeds.union(discovered), settings)
        )
        promising = scored.select(*_PATTERN_COLUMNS, "kind")
        applied = promising if applied is None else applied.union(promising).distinct()
        if n_applied < (n_applied := applied.count()):
            candidates = _find_plain_candidates(texts, applied, settings.min_slot_share)
            if not candidates.isEmpty():
                mentions = rule_mentions.unionByName(
                    materialize(_find_occurrences(texts, candidates))
                )
                edges, patterns = _build_pattern_graph(texts, mentions, settings)
                scored = _score_patterns(
                    edges, patterns, seeds.union(discovered), settings
                )
        trusted = scored.where(col("confidence") >= settings.min_confidence)
        discovered = checkpointer.advance(
            skew_join(
                edges,
                trusted.select(*_PATTERN_COLUMNS, "kind", "confidence"),
                _PATTERN_COLUMNS,
                "value",
            )
            .groupBy("value")
            .agg(F.min(struct(-col("confidence"), "kind"))["kind"], F.max("confidence"))
            .toDF(*seeds.columns)
            .join(seeds, "value", "left_anti")
        )
        if n_discovered == (n_discovered := discovered.count()):
            break
    return discovered, mentions


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the value-to-pattern edges and the per-pattern counts."""
    contexts = mentions.select("value", inline("patterns"))
    edges = materialize(contexts.groupBy("value", *_PATTERN_COLUMNS).count())
    return edges, materialize(_count_patterns(texts, edges, settings.min_known))


def _score_patterns(
    edges: DataFrame,
    patterns: DataFrame,
    known_identifiers: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return ``kind`` and ``confidence`` for promising patterns, a superset of the trusted ones."""
    n_unknown = col("n_values") - col("n_known")
    n_fillers = col("n_known") + settings.unknown_weight * n_unknown
    confidence, upper_bound = (
        F.round(col("support") / (n_fillers + weight * col("n_ordinary") + 1), 6)
        for weight in (1, min(1, settings.unknown_weight))
    )
    return (
        skew_join(edges, known_identifiers, ["value"], "phrase")
        .groupBy(*_PATTERN_COLUMNS)
        .agg(
            count("*").alias("n_known"),
            F.sum("confidence").alias("support"),
            mode("kind", deterministic=True).alias("kind"),
        )
        .join(patterns, _PATTERN_COLUMNS)
        .where(
            (col("n_known") >= settings.min_known)
            & (upper_bound >= settings.min_confidence)
        )
        .select(*_PATTERN_COLUMNS, "kind", confidence.alias("confidence"))
    )


def _find_plain_candidates(
    texts: DataFrame, patterns: DataFrame, min_share: float
) -> DataFrame:
    """Return each plain ``value`` with at least ``min_share`` of its occurrences in pattern slots."""
    fillers = materialize(_find_slot_fillers(texts, patterns))
    if fillers.isEmpty():
        return fillers.select("value")
    counts = (
        _find_occurrences(texts, fillers, with_patterns=False).groupBy("value").count()
    )
    meets_min_share = col("n_slots") >= min_share * col("count")
    return materialize(
        fillers.join(counts, "value").where(meets_min_share).select("value")
    )


def _find_slot_fillers(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each plain ``value`` adjacent to a pattern, with its match count in ``n_slots``."""
    bloom_broadcast = broadcast_with_code(
        texts.sparkSession, NgramBloomFilter(_with_ngram_hashes(patterns))
    )

    def find_candidate_tokens(chunk: pa.Array) -> Iterator[list[Mention]]:
        words = TokenizedTexts(chunk, AT_PUNCTUATION)
        has_phrase = np.zeros(len(chunk), bool)
        for ngram_starts, _ in bloom_broadcast.value.sift(words):
            has_phrase[np.searchsorted(words.bounds, ngram_starts, "right") - 1] = True
        for text, is_hit in zip(chunk, has_phrase):
            yield find_plain_tokens(text.as_py()) if is_hit else []

    # Assign a unique id so that mentions from duplicate rows are counted separately.
    tokens = _scan_mentions(texts, find_candidate_tokens).withColumn(
        "mention", monotonically_increasing_id()
    )
    contexts = tokens.select("mention", "value", inline("patterns"))
    return (
        skew_join(contexts, patterns, _PATTERN_COLUMNS, "mention")
        .where((col("kind") == "email") | col("value").rlike(r"\p{Nd}"))
        .groupBy("value")
        .agg(count_distinct("mention").alias("n_slots"))
    )


def _find_occurrences(
    texts: DataFrame, values: DataFrame, with_patterns: bool = True
) -> DataFrame:
    """Find all mentions of the given plain values in the corpus."""
    value_hash = arrow_udf(_hash_values, "long")("value").alias("gram")
    bloom_filter = NgramBloomFilter(
        values.select(value_hash, lit(1).alias("gram_words"))
    )
    bloom_broadcast = broadcast_with_code(texts.sparkSession, bloom_filter)

    def find_candidate_tokens(chunk: pa.Array) -> Iterator[list[Mention]]:
        strings = chunk.to_pylist()
        tokens_per_text = list(map(token_values, strings))
        vocabulary = list(set().union(*tokens_per_text))
        hashes = _hash_values(pa.array(vocabulary, pa.string())).to_numpy()
        candidates = set(compress(vocabulary, bloom_broadcast.value.may_hold(hashes)))
        for text, text_tokens in zip(strings, tokens_per_text):
            plain_tokens = (
                [] if candidates.isdisjoint(text_tokens) else find_plain_tokens(text)
            )
            yield [
                token
                for token in plain_tokens
                if text[token.start : token.end].lower() in candidates
            ]

    mentions = _scan_mentions(texts, find_candidate_tokens, with_patterns)
    return skew_join(mentions, values.select("value"), ["value"], "key")


def _with_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    texts = to_keyed_texts(docs)
    rule_mentions = materialize(
        _scan_mentions(texts, lambda chunk: map(find_mentions, chunk.to_pylist()))
    )
    identifiers, mentions = discover_identifiers(texts, rule_mentions, settings)
    seeds = mentions.where(col("kind").isNotNull()).withColumn("confidence", lit(1.0))
    discovered = skew_join(mentions.drop("kind"), identifiers, ["value"], "key")
    span = struct("kind", "start", "end", "confidence", "is_seed")
    spans = (
        seeds.withColumn("is_seed", lit(True))
        .unionByName(discovered.withColumn("is_seed", lit(False)))
        .groupBy("key")
        .agg(sort_spans(collect_set(span), PII_KINDS).alias("spans"))
    )
    annotated = texts.join(broadcast_if_small(spans), "key", "left")
    return annotated.withColumn("spans", coalesce("spans", array()))


def _scan_mentions(
    texts: DataFrame,
    detect: Callable[[pa.Array], Iterable[list[Mention]]],
    with_patterns: bool = True,
) -> DataFrame:
    """Return one row per mention from ``detect``, with its lowercased ``value`` and ``patterns``."""
    schema = to_arrow_schema(StructType.fromDDL(_MENTIONS_SCHEMA))
    extract_patterns = _extract_context_patterns if with_patterns else lambda *_: []

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys, strings = chunk["key"].to_pylist(), chunk["text"].to_pylist()
            rows = (
                (
                    key,
                    kind,
                    start,
                    end,
                    text[start:end].lower(),
                    extract_patterns(text, start, end),
                )
                for key, text, mentions in zip(keys, strings, detect(chunk["text"]))
                for kind, start, end in mentions
            )
            while batch_rows := list(islice(rows, _BATCH_ROWS)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(batch_rows, pa.struct(schema))
                )

    return texts.select("key", "text").mapInArrow(scan_partition, _MENTIONS_SCHEMA)


def _extract_context_patterns(text: str, start: int, end: int) -> list[tuple[str, str]]:
    """Return the n-grams of 1 to ``PATTERN_WORDS`` words directly before and after a mention."""
    contexts = (
        text[max(0, start - _CONTEXT_CHARS) : start],
        text[end : end + _CONTEXT_CHARS],
    )
    before, after = (
        side.encode().translate(AT_PUNCTUATION).split() for side in contexts
    )
    lengths = range(1, PATTERN_WORDS + 1)
    phrases = [("before", before[-n:]) for n in lengths if n <= len(before)]
    phrases += [("after", after[:n]) for n in lengths if n <= len(after)]
    return [(side, b" ".join(words).decode()) for side, words in phrases]


def _count_patterns(texts: DataFrame, edges: DataFrame, min_values: int) -> DataFrame:
    """For patterns with at least ``min_values`` values, count occurrences not next to a mention."""
    frequent = (
        edges.groupBy(*_PATTERN_COLUMNS)
        .agg(count("*").alias("n_values"), F.sum("count").alias("n_mentions"))
        .where(col("n_values") >= min_values)
    )
    hashed = _with_ngram_hashes(frequent)
    n_ordinary = greatest(col("n_occurrences") - col("n_mentions"), lit(0))
    pattern_counts = hashed.join(count_ngrams(texts, hashed), "gram", "left")
    return pattern_counts.select(
        *_PATTERN_COLUMNS, "n_values", n_ordinary.alias("n_ordinary")
    )


def _with_ngram_hashes(patterns: DataFrame) -> DataFrame:
    with_lengths = patterns.withColumn("gram_words", size(split("phrase", " ")))
    return materialize(
        with_lengths.withColumn("gram", arrow_udf(_hash_phrases, "long")("phrase"))
    )


def _hash_values(values: pa.Array) -> pa.Array:
    hashes = map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_pylist())
    return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = TokenizedTexts(phrases, AT_PUNCTUATION)
    word_hashes = words.hashes()
    hashes_by_length = np.stack(
        [hash_ngrams(word_hashes, n + 1) for n in range(PATTERN_WORDS)]
    )
    return pa.array(
        hashes_by_length[words.counts - 1, words.bounds[:-1]].view(np.int64)
    )
