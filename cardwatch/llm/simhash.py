"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, so its cost does not grow with the number of exact duplicates.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from cardwatch.llm.batches import (
    chunked_column,
    flatten_bytes,
    split_lowercase_words,
    expand_ranges,
)
from cardwatch.llm.groups import with_component_minimum
from cardwatch.llm.hamming_links import hamming_links
from cardwatch.llm.texts import sanitize_text
from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed

_SEED = 42
# Small enough to avoid overflowing 16-bit counters and to keep the hash bits in the CPU cache.
_SHINGLES_PER_STEP = 4_096


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the XXH64 hashes of all shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are space-joined word n-grams,
    including duplicates; a text with fewer than `shingle_words` words is a single shingle. Returns
    zero for a text with no words.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return chunked_column(
        partial(_compute_fingerprints, width=shingle_words),
        sanitize_text(text),
        "BIGINT",
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1_000,
) -> DataFrame:
    """Return each document's `doc_id`, signed `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest `doc_id` in the connected component. Null, empty and blank texts have fingerprint zero
    and are linked normally. Each input row yields one output row, including duplicates and rows
    with a null id; `component_id` is null only if all ids in the component are null. `shard_size`
    does not affect the results.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance, shard_size)
    return grouped.select(
        "identity.doc_id", "fingerprint", col("minimum.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1_000,
) -> DataFrame:
    """Deduplicate to exactly one row per `simhash_groups` component, preserving all columns.

    Keeps the row with the smallest id. Null ids sort last, and ties are broken by text hash.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance, shard_size)
    canonical_keys = grouped.filter(col("identity") == col("minimum")).select(
        "identity"
    )
    keyed_docs = documents.select(_row_key(), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    distinct_docs = keyed_docs.withColumn("repetition", row_number).filter(
        col("repetition") == 1
    )
    return distinct_docs.join(canonical_keys, "identity", "left_semi").select("row.*")


def _row_key() -> Column:
    """Build a sortable composite key that distinguishes rows even with null or duplicate ids."""
    is_id_null = isnull("doc_id").alias("lacks_id")
    digest = xxhash64("text").alias("digest")
    return struct(is_id_null, "doc_id", digest).alias("identity")


def _assign_groups(
    documents: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = checkpointed(documents.select(_row_key(), fingerprint))
    vertices = checkpointed(
        hashed_docs.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges = checkpointed(hamming_links(vertices, radius, shard_size))
    components = with_component_minimum(vertices, "fingerprint", "first", edges).drop(
        "first"
    )
    return salted_join(hashed_docs, components, "fingerprint", row_id="identity")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, word_offsets = split_lowercase_words(texts.cast(pa.string()))
    data, byte_offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    text_bytes = data.tobytes()
    n_words = np.diff(word_offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    rows, first_word_idx = expand_ranges(
        word_offsets[:-1], word_offsets[:-1] + n_shingles
    )
    starts = byte_offsets[first_word_idx]
    stops = byte_offsets[np.minimum(first_word_idx + width, word_offsets[rows + 1])] - 1

    bit_counts = np.zeros((len(texts), 64), np.int32)
    for batch_start in range(0, len(rows), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        shingles = [
            text_bytes[start:stop]
            for start, stop in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        row_starts = np.flatnonzero(np.diff(rows[batch], prepend=-1))
        # Sum four 16-bit counters at once by packing them into a 64-bit integer (SWAR).
        packed_counts = np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), row_starts
        )
        bit_counts[rows[batch][row_starts]] += packed_counts.view(np.uint16)
    majority = np.packbits(
        bit_counts > n_shingles[:, None] // 2, axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())
