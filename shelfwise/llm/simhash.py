"""Near-duplicate document detection with SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The
index keys fingerprints by byte position and value, counts the matching bytes for each pair in a
posting list, and verifies the Hamming distance of the pairs that reach this minimum.

A posting list keyed by a single byte would hold 1/256 of the corpus. Lists are therefore keyed by
sets of byte positions, chosen so that every qualifying pair still shares at least one list.
"""

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.llm.documents import (
    KEY_TYPE,
    document_key,
    to_keyed_texts,
    broadcast_if_small,
    skew_join,
    exclude_documents,
)
from shelfwise.llm.words import (
    AT_BLANKS,
    TokenizedTexts,
    iter_chunks,
    count_remaining_words,
)
from shelfwise.operators.graph import connected_components
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Longer posting lists are split into blocks of about this size, which are compared pairwise.
LIST_BLOCK = 1024

_HASH_SEED = 42
_N_BYTES = 8
_BYTES_PER_LIST = 4

register_pickle_by_value(__name__)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half of the text's shingles. Fingerprints within Hamming distance
    ``max_distance`` are linked, and each connected component's id is its smallest ``doc_id``.

    A text shorter than a shingle counts as one shingle. Null and empty texts have fingerprint 0
    and are linked like any other. Duplicate rows are preserved, and sharing an id does not link
    rows. ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    labelled = _label_components(docs, shingle_words, max_distance)
    return labelled.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with the smallest ``doc_id``, preserving all columns."""
    is_first = col("key") == struct("first.doc_id", "first.text_hash")
    duplicate_keys = materialize(
        _label_components(docs, shingle_words, max_distance)
        .groupBy("key", is_first.alias("is_first"))
        .count()
        .where("NOT is_first OR count > 1")
    )
    tied_keys = broadcast_if_small(duplicate_keys.where("is_first").select("key"))
    if tied_keys.isEmpty():
        return exclude_documents(docs, duplicate_keys)
    tied_rows = to_keyed_texts(
        docs.join(tied_keys, document_key(docs) == tied_keys["key"], "left_semi")
    )
    deduplicated = (
        tied_rows.groupBy("key").agg(any_value("row").alias("row")).select("row.*")
    )
    return exclude_documents(docs, duplicate_keys).union(deduplicated)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``key`` and SimHash ``fingerprint`` of each row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            simhashes = _compute_simhashes(
                TokenizedTexts(chunk["text"], AT_BLANKS), shingle_words
            )
            yield pa.record_batch(
                {"key": chunk["key"], "fingerprint": simhashes.view(np.int64)}
            )

    texts = to_keyed_texts(docs).select("key", "text")
    return texts.mapInArrow(hash_batches, f"key {KEY_TYPE}, fingerprint long")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``id_a``, ``id_b``) that connect near-duplicate ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``,
    but a task emits at most one edge per posting, regardless of how many pairs match.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, fingerprints in _rebatch_by_tile(batches):
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                tiles, fingerprints.view(np.uint64), max_distance
            ):
                roots = _union_pairs(roots, node_indices[left], node_indices[right])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"id_a": nodes[roots[non_roots]], "id_b": nodes[non_roots]}
            )

    postings = _tile_postings(_build_postings(distinct_fingerprints, max_distance))
    sorted_postings = postings.repartition("tile").sortWithinPartitions("tile")
    return sorted_postings.mapInArrow(build_edges, "id_a long, id_b long").distinct()


def get_byte_position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose byte position sets so any ``max_distance`` changed bytes miss at least one."""
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_N_BYTES - 1}")
    candidates = list(
        combinations(range(_N_BYTES), min(_BYTES_PER_LIST, _N_BYTES - max_distance))
    )
    uncovered = [
        set(changed) for changed in combinations(range(_N_BYTES), max_distance)
    ]
    position_sets = []
    while uncovered:
        best = max(
            candidates,
            key=lambda positions: sum(map(set(positions).isdisjoint, uncovered)),
        )
        uncovered = [changed for changed in uncovered if not changed.isdisjoint(best)]
        position_sets.append(best)
    return position_sets


def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each row with its fingerprint and the smallest key in its component (``first``).

    Rows with identical fingerprints share one graph node.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(
        isnull("key.doc_id").alias("lacks_id"), "key.doc_id", "key.text_hash"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    edges = materialize(
        link_fingerprints(distinct_fingerprints, max_distance).selectExpr(
            "string(id_a)", "string(id_b)"
        )
    )
    nodes = edges.select(explode(array("id_a", "id_b")).alias("id")).distinct()
    components = connected_components(nodes, edges).selectExpr(
        "bigint(id) AS fingerprint", "bigint(component) AS component"
    )
    clustered = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .where("n_rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys = clustered.groupBy("component").agg(F.min("first").alias("first"))
    labels = skew_join(clustered.drop("first"), min_keys, ["component"], "fingerprint")
    labelled = skew_join(
        fingerprints, labels.drop("component"), ["fingerprint"], "key", "left"
    )
    return labelled.withColumn("first", coalesce("first", sort_key))


def _compute_simhashes(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    shingle_sizes = np.minimum(words.counts, shingle_words)
    size_per_word = np.repeat(shingle_sizes, words.counts)
    shingle_starts = np.flatnonzero(
        count_remaining_words(words.counts) >= size_per_word
    )
    shingles = words.phrases(
        shingle_starts, shingle_starts + size_per_word[shingle_starts]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )

    has_words = words.counts > 0
    n_shingles = (words.counts - shingle_sizes + 1)[has_words]
    text_offsets = np.cumsum(n_shingles) - n_shingles
    fingerprints = np.zeros(len(words.counts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), text_offsets)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles).astype(
            np.uint64
        ) << bit
    return fingerprints


def _build_postings(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one posting ``list`` per position set, keyed by those bytes."""
    list_keys = []
    for positions in get_byte_position_sets(max_distance):
        mask_bytes = bytes(
            255 * (position in positions) for position in range(_N_BYTES)
        )
        mask = lit(int.from_bytes(mask_bytes, signed=True)).cast("long")
        list_keys.append(xxhash64(mask, col("fingerprint").bitwiseAND(mask)))
    return distinct_fingerprints.select(
        "fingerprint", explode(array(*list_keys)).alias("list")
    )


def _tile_postings(postings: DataFrame) -> DataFrame:
    """Replicate postings into bounded-size tiles so that every pair in a list shares a ``tile``."""
    block_counts = postings.groupBy("list").agg(
        ceil(F.count("*") / LIST_BLOCK).alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1)).cast("int")
    with_counts = skew_join(
        postings, block_counts.where("n_blocks > 1"), ["list"], "fingerprint", "left"
    )
    replicated = with_counts.select(
        "*",
        hash_bucket(n_blocks, "fingerprint").alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("partner"),
    )
    tile = xxhash64("list", least("block", "partner"), greatest("block", "partner"))
    return replicated.select(tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into ``[tiles, fingerprints]`` arrays without splitting a tile."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of same-tile pairs within ``max_distance``, one row offset at a time."""
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < len(tiles)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        if not len(rows):
            return
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        n_shared_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_shared_bytes >= _N_BYTES - max_distance)
        verified = rows[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield verified, verified + offset


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given node pairs with union-find and return each node's root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
