"""Detect licenses by joining on digests of normalized text. No Python runs on executors.

Each document is looked up as a whole, by paragraph and by line, so headers and notices are also
found inside longer texts. A text unit matches only if it equals a known license, or if it belongs
to a run of consecutive paragraphs that matches all paragraphs of a license in order.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.documents import to_keyed_texts, broadcast_if_small, text_or_empty
from shelfwise.llm.expressions import with_computed_columns
from shelfwise.llm.known_licenses import iter_license_texts

# Spellings that the SPDX matching guidelines treat as equivalent, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a full copyright notice or a list number at the start of a line, after any comment markers.
_COPYRIGHT_PATTERN = (
    r"(?:copyright[\x20:]*(?:\(c\)|©|[0-9<\[])|\(c\)\x20*[0-9]{4}|©)[^\n]*"
)
_LINE_PREFIX_PATTERN = (
    rf"(?md)^[\x20\t#*/;%!<>-]*+(?:{_COPYRIGHT_PATTERN}|\(?[0-9]{{1,2}}[.)]\x20)"
)
_PUNCTUATION_PATTERN = r"[^a-z\n&\p{L}\p{N}]+"
# Blank lines inside a comment block still contain comment markers.
_BLANK_LINE_PATTERN = r"\n[\x20\t\r#*/;%!<>-]*+\n"


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses as ``license_id`` and ``text``, to use as is or extend."""
    license_ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the widest match ``scope`` per row of ``docs``.

    Matching ignores case, whitespace, punctuation, list numbers, copyright lines and the variants
    in ``EQUIVALENT_SPELLINGS``. The scope is "text", "paragraph" (one or more consecutive
    paragraphs) or "line". If the full text matches, paragraph and line matches are not reported.
    A text listed under several IDs in ``catalog`` matches all of them.

    Rows without a match, including null and empty texts, get an empty ``licenses`` array and a null
    scope. Duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    if catalog is None:
        catalog = load_builtin_catalog(docs.sparkSession)
    texts = to_keyed_texts(docs)
    matches = (
        _match_licenses(
            _with_digests(_split_text_units(texts)),
            broadcast_if_small(_build_license_digests(catalog)),
        )
        .groupBy("key")
        .agg(
            collect_set(when(col("scope") == "text", col("license_id"))).alias(
                "entire"
            ),
            collect_set("license_id").alias("anywhere"),
            # Scope names sort alphabetically from narrowest to widest, so max picks the widest.
            F.max("scope").alias("scope"),
        )
    )
    licenses = when(col("scope") == "text", col("entire")).otherwise(col("anywhere"))
    return texts.join(broadcast_if_small(matches), "key", "left").select(
        "key.doc_id", sort_array(coalesce(licenses, array())).alias("licenses"), "scope"
    )


def _match_licenses(units: DataFrame, license_digests: DataFrame) -> DataFrame:
    """Find where all parts of a license variant match. Consecutive parts share a start index."""
    start = (col("place") - col("part")).alias("start")
    return (
        units.join(license_digests, "digest")
        .where((col("n_parts") == 1) | (col("scope") == "paragraph"))
        .groupBy("key", "scope", "license_id", "wording", "n_parts", start)
        .agg(size(collect_set("part")).alias("n_found"))
        .where(col("n_found") == col("n_parts"))
    )


def _build_license_digests(catalog: DataFrame) -> DataFrame:
    """Compute digests for two variants of each license: the full text, and split by paragraph."""
    parsed = _with_paragraphs(
        catalog.select("license_id", text_or_empty(catalog).alias("text"))
    )
    full_text = array(array_join("paragraphs", ""))
    variants = parsed.select(
        "license_id", explode(array(full_text, "paragraphs")).alias("parts")
    )
    parts = variants.select(
        "license_id",
        xxhash64("parts").alias("wording"),
        size("parts").alias("n_parts"),
        posexplode("parts").alias("part", "unit"),
    )
    return _with_digests(parts).drop("unit").distinct()


def _split_text_units(texts: DataFrame) -> DataFrame:
    """Explode texts into normalized units: the full text, its paragraphs and its distinct lines.

    A unit that occurs at several scopes is emitted only at the widest.
    """

    def tag_with_scope(scope: str, units: Column) -> Column:
        scope_col = lit(scope).alias("scope")
        return transform(
            units,
            lambda unit, index: struct(
                scope_col, index.alias("place"), unit.alias("unit")
            ),
        )

    lines = flatten(transform("bare", lambda paragraph: split(paragraph, "\n")))
    paragraph_units = when(size("paragraphs") > 1, col("paragraphs")).otherwise(array())
    units = concat(
        tag_with_scope("text", array(array_join("paragraphs", ""))),
        tag_with_scope("paragraph", paragraph_units),
        tag_with_scope("line", array_except(lines, "paragraphs")),
    )
    return _with_paragraphs(texts).select("key", inline(units))


def _with_paragraphs(texts: DataFrame) -> DataFrame:
    """Add ``bare`` (normalized paragraphs) and ``paragraphs`` (non-empty, newlines removed)."""
    parsed = with_computed_columns(
        texts, bare=transform(split("text", _BLANK_LINE_PATTERN), _normalize_text)
    )
    return with_computed_columns(
        parsed, paragraphs=array_remove(transform("bare", _remove_newlines), "")
    )


def _with_digests(units: DataFrame) -> DataFrame:
    canonical = col("unit")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return with_computed_columns(
        units.where(col("unit") != ""), digest=sha2(canonical, 256)
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase and strip copyright lines, list numbers, spaces and punctuation except ``&``."""
    return regexp_replace(
        regexp_replace(lower(text), _LINE_PREFIX_PATTERN, ""), _PUNCTUATION_PATTERN, ""
    )


def _remove_newlines(text: Column) -> Column:
    return replace(text, lit("\n"), lit(""))
