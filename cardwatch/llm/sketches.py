"""Scaled MinHash (FracMinHash) fingerprints for comparing documents of very different lengths.

A sketch keeps every distinct shingle hash that falls in a fixed lowest fraction of the hash range.
Shingles are sampled independently of their document, so a short text's sketch is a subset of the
sketch of any text that contains it, and the sketch of several texts is the union of their sketches.
This module uses only built-in Spark expressions.

A fingerprint is a struct of the sorted `hashes` and a `digest` of all shingles. The digest provides
an exact-match fallback for texts that are too short to have any sampled hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    conv,
    explode,
    least,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from cardwatch.functions.planning import let
from cardwatch.llm.texts import shingle_hashes


def fingerprint(text: Column | str, scale: int = 8, shingle_words: int = 5) -> Column:
    """Compute the fingerprint of a text, sampling about one in `scale` of its shingles.

    Case and whitespace are normalised. A text of fewer than `shingle_words` words is one shingle.
    Null, empty and blank texts all have the same fingerprint, with no hashes.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be positive")
    max_hash = (1 << 63) // scale - 1

    def build_sketch(hashes: Column) -> Column:
        sampled = sort_array(
            array_distinct(F.filter(hashes, lambda value: value <= max_hash))
        )
        return struct(xxhash64(hashes).alias("digest"), sampled.alias("hashes"))

    return let(shingle_hashes(text, shingle_words), build_sketch)


def fingerprint_documents(
    documents: DataFrame, scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids."""
    sketch = fingerprint("text", scale, shingle_words)
    return documents.select("doc_id", sketch.alias("fingerprint"))


def containment(query: Column, target: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `target`.

    If `query` has no hashes, return 1 for identical texts and 0 otherwise.
    """
    return _overlap_ratio(
        _intersection_size(query, target), size(query.hashes), query, target
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' shingle sets.

    If neither has hashes, return 1 for identical texts and 0 otherwise.
    """
    overlap = _intersection_size(left, right)
    return _overlap_ratio(
        overlap, size(left.hashes) + size(right.hashes) - overlap, left, right
    )


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the union of two fingerprints. The merge is order-independent and idempotent."""
    hashes = sort_array(array_union(left.hashes, right.hashes))
    return struct(
        least(left.digest, right.digest).alias("digest"), hashes.alias("hashes")
    )


def merge_fingerprints_by_key(fingerprints: DataFrame, key: str) -> DataFrame:
    """Merge sketches by `key`, including null keys, and return one row per `key` and `hash`.

    Hashes are exploded because of skew: a source with a third of the corpus has a very large sketch.
    """
    hashes = explode("fingerprint.hashes").alias("hash")
    return fingerprints.select(col(key).alias("key"), hashes).distinct()


def serialize_fingerprint(value: Column) -> Column:
    """Serialize a fingerprint as space-separated hexadecimal numbers, digest first."""
    return array_join(transform(array_prepend(value.hashes, value.digest), F.hex), " ")


def parse_fingerprint(text: Column) -> Column:
    """Parse a fingerprint written by `serialize_fingerprint`."""

    def parse_hex(digits: Column) -> Column:
        return conv(digits, 16, -10).cast("bigint")

    def to_struct(numbers: Column) -> Column:
        hashes = F.slice(numbers, 2, size(numbers))
        return struct(numbers[0].alias("digest"), hashes.alias("hashes"))

    return let(transform(split(text, " "), parse_hex), to_struct)


def _intersection_size(left: Column, right: Column) -> Column:
    return size(array_intersect(left.hashes, right.hashes))


def _overlap_ratio(
    overlap: Column, total: Column, left: Column, right: Column
) -> Column:
    return coalesce(
        try_divide(overlap, total), (left.digest == right.digest).cast("double")
    )
