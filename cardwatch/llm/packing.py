"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document fills as many full windows as possible, and its remainder is added to a pool. A
subset-sum search over the pooled lengths then selects the pieces that best fill each window. Each
task tokenises and packs its own partition with a bounded pool, so the corpus is read once and
never shuffled.
"""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
)

from cardwatch.llm.batches import iter_chunks, broadcast_model, use_small_batches
from cardwatch.llm.library_encoder import LibraryEncoder
from cardwatch.llm.slack import Piece, PiecePool
from cardwatch.llm.spans import ID_TYPE, CachedSpanEncoder
from cardwatch.llm.texts import sanitize_text

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT"
)
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 8,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`; null or empty text yields only
    `end_id`. Every token belongs to exactly one piece. Returns one row per piece with `doc_id`,
    `start` (token offset in the document), `length`, `ids` (little-endian uint32), `doc_tokens`,
    `sequence_id` and `offset` in that sequence. Duplicate rows and rows with a null `doc_id` are
    packed normally.

    Only the last sequence of a partition can need more than `max_padding` padding tokens. Raising
    `max_padding` or `pool_tokens` splits fewer documents. Sequence ids are unique but not
    consecutive, and depend only on each partition's rows, so task retries are deterministic.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    use_small_batches(documents.sparkSession)
    get_encoder = broadcast_model(CachedSpanEncoder(LibraryEncoder(tokenizer_path)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenized_docs = _tokenize_batches(batches, get_encoder(), end_id)
        windows = fill_windows(tokenized_docs, capacity, max_padding, pool_tokens)
        indexed_windows = enumerate(windows, TaskContext.get().partitionId() << 32)
        return map(
            _to_record_batch,
            batched(indexed_windows, max(1, _TOKENS_PER_BATCH // capacity)),
        )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `capacity` and the piece `lengths`."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_TYPE.itemsize, lit(struct.pack("<I", pad_id))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_padding: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, buffering about `pool_tokens` tokens."""
    pool = PiecePool(capacity)

    def drain_pool(target_tokens: int) -> Iterator[list[Piece]]:
        yield from pool.exact_windows()
        while pool.tokens > target_tokens:
            yield pool.closest_window(max_padding)

    for document in documents:
        remainder = document.length % capacity
        for start in range(0, document.length - remainder, capacity):
            yield [document.part(start, capacity)]
        if remainder:
            pool.add(document.part(document.length - remainder, remainder))
        if pool.tokens >= max(pool_tokens, 2 * capacity):
            # Drain only partially: leftover pieces may form an exact fit with later documents.
            yield from drain_pool(max(pool_tokens // 2, capacity))
    yield from drain_pool(0)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], memory: CachedSpanEncoder, end_id: int
) -> Iterator[Piece]:
    end_bytes = struct.pack("<I", end_id)
    for chunk in iter_chunks(batches, "text"):
        ids, offsets = memory.encode(chunk["text"])
        bounds = offsets.tolist()
        for doc_id, start, stop in zip(chunk["doc_id"].to_pylist(), bounds, bounds[1:]):
            length = stop - start + 1
            yield Piece(
                doc_id, 0, length, ids[start:stop].tobytes() + end_bytes, length
            )


def _to_record_batch(windows: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    names = [*Piece._fields, "sequence_id", "offset"]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.record_batch(list(map(pa.array, zip(*rows), types)), names=names)
