"""Column expressions for arrays of span structs with ``kind``, ``start`` and exclusive ``end``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfwise.llm.expressions import bind_once, prefix_scan


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""

    def sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def mask_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each contiguous range covered by the sorted ``spans`` with a single ``marker``."""

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            # Unlike substring, array indexing avoids rescanning the text for each span.
            gap = transform(
                sequence(prev_end, span.start - 1), lambda j: get(characters, j)
            )
            gap_with_marker = concat(array_join(gap, ""), lit(marker))
            return when(span.start > prev_end, gap_with_marker).when(i == 0, marker)

        tail = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    inputs = struct(
        split(text, "").alias("text"), prefix_scan(spans.end, greatest).alias("reach")
    )
    masked = bind_once(inputs, lambda bound: build_masked_text(bound.text, bound.reach))
    return when(size(spans) > 0, masked).otherwise(text)
