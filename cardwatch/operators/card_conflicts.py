"""Find all conflicts between a user's cards, without the live rule's bounded state and resets."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from cardwatch.functions import geo
from cardwatch.functions.times import HOUR, SECOND, period_number
from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.folders import checkpointed
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

_FRAME_KEYS = ["user_id", "frame"]
_PAYMENT_COLUMNS = ["micros", "card_id", "latitude", "longitude"]
_CHUNK_ROWS = 250
_Z_ORDER_BITS = 20
# Safety margin in radians, so that rounding errors cannot flip a bounding-box check.
_MARGIN = 1e-7

_Chunk = dict[str, np.ndarray]


def find_card_conflicts(
    payments: DataFrame,
    within_seconds: int = 300,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return payments made too far from a recent payment on another of the user's cards.

    Each row has its conflict count and earliest conflicting payment. Payments are grouped into
    size-limited chunks by location and time. Bounding boxes often show that none or all of two
    chunks' payments conflict; only the remaining pairs need a vectorized comparison in a task.
    Payment pairs are never materialized as rows. Neither a hot card's own payments nor duplicates
    add comparisons.
    """
    period = within_seconds * SECOND
    candidates = checkpointed(_filter_multi_card_frames(payments, period))
    deduped = candidates.groupBy(*_FRAME_KEYS, *_PAYMENT_COLUMNS).agg(
        F.min("seq").alias("seq"), count("*").alias("copies")
    )
    speed = limits.multi_card_kmh / geo.EARTH_RADIUS_KM / HOUR
    pairs = _chunk_pairs(_numbered(checkpointed(deduped), period, speed), period, speed)

    entry_type = pairs.schema["own"].dataType.elementType.simpleString()
    compare = partial(_compare_chunks, period, speed)
    schema = (
        f"user_id BIGINT, frame BIGINT, own {entry_type}, other {entry_type}, n BIGINT"
    )
    conflicts = (
        pairs.mapInArrow(compare, schema)
        .groupBy(
            *_FRAME_KEYS, *(col("own")[name].alias(name) for name in _PAYMENT_COLUMNS)
        )
        .agg(F.sum("n").alias("n_conflicts"), F.min("other").alias("other"))
    )
    return candidates.join(conflicts, [*_FRAME_KEYS, *_PAYMENT_COLUMNS]).select(
        "seq",
        "user_id",
        "card_id",
        timestamp_micros("micros").alias("ts"),
        "n_conflicts",
        col("other.seq").alias("other_seq"),
        col("other.card_id").alias("card_id_2"),
        geo.distance_km(geo.geo_point(), col("other")).alias("distance_km"),
    )


def _filter_multi_card_frames(payments: DataFrame, period: int) -> DataFrame:
    """Keep payments in frames (a period plus the previous one) where a user used multiple cards."""
    period_id = period_number("ts", period)
    exploded = payments.withColumn("micros", unix_micros("ts")).select(
        "seq",
        "user_id",
        *_PAYMENT_COLUMNS,
        explode(array(period_id, period_id + 1)).alias("frame"),
    )
    frames = exploded.groupBy(_FRAME_KEYS).agg(
        (F.min("card_id") < F.max("card_id")).alias("contested")
    )
    # Spark only splits a skewed join if the other side is materialized, not just aggregated.
    return exploded.join(checkpointed(frames.filter("contested")), _FRAME_KEYS, "semi")


def _numbered(deduped: DataFrame, period: int, radians_per_micro: float) -> DataFrame:
    """Add each payment's chunk `number` and the count of chunks to compare that chunk against."""
    n_mixed = col("n_mixed")
    n_main = col("n_main")
    is_hot_card = (col("card_id") == col("main")) & (n_main > 0)
    with_plan = deduped.join(checkpointed(_plan_chunks(deduped)), _FRAME_KEYS)
    sort_key = struct(_z_order(period, radians_per_micro).alias("z"), "seq")
    multi_chunk = with_plan.filter(n_mixed + n_main > 1).withColumns(
        {"side": xxhash64(*_FRAME_KEYS, is_hot_card), "along_curve": sort_key}
    )
    ranked = (
        Timelines.of(multi_chunk, "side", "along_curve")
        .scan({"rank": running.count()})
        .rows
    )
    single_chunk = with_plan.filter(n_mixed + n_main == 1).withColumn("rank", lit(0))
    chunk_id = floor(col("rank") / _CHUNK_ROWS) + when(is_hot_card, n_mixed).otherwise(
        0
    )
    n_to_compare = when(is_hot_card, n_mixed).otherwise(n_mixed + n_main)
    combined = single_chunk.union(ranked.select(single_chunk.columns))
    return combined.withColumns({"number": chunk_id, "n_to_meet": n_to_compare})


def _z_order(period: int, radians_per_micro: float) -> Column:
    """Compute a Z-order index over location and time, with time scaled to reachable distance."""
    time_degrees = F.degrees(
        (col("micros") - (col("frame") - 1) * period) * radians_per_micro
    )
    axes = (col("latitude") + 90, col("longitude") + 180, time_degrees)
    cells = [
        floor(pmod(degrees, lit(360.0)) / 360 * 2**_Z_ORDER_BITS) for degrees in axes
    ]

    def interleave_bits(acc: Column, bit: Column) -> Column:
        return 8 * acc + sum(
            getbit(cell, bit) * 2**axis for axis, cell in enumerate(cells)
        )

    bits = sequence(lit(_Z_ORDER_BITS - 1), lit(0))
    return aggregate(bits, lit(0).cast("bigint"), interleave_bits)


def _chunk_pairs(
    chunked_payments: DataFrame, period: int, radians_per_micro: float
) -> DataFrame:
    """Return candidate (`own`, `other`) chunks; `is_certain` if all cross-card pairs conflict."""
    entry = struct("micros", "seq", "card_id", "latitude", "longitude", "copies")
    axes = dict(zip("xyz", geo.unit_vector(geo.geo_point()))) | {"t": col("micros")}
    bbox = struct(
        *(F.min(value).alias(f"{axis}0") for axis, value in axes.items()),
        *(F.max(value).alias(f"{axis}1") for axis, value in axes.items()),
    )
    chunks = chunked_payments.groupBy(*_FRAME_KEYS, "number", "n_to_meet")
    entries = sort_array(collect_list(entry)).alias("entries")
    chunks = checkpointed(chunks.agg(entries, bbox.alias("box")))

    def select_chunks(id_alias: str, **columns: str) -> DataFrame:
        renamed = (col(old).alias(new) for new, old in columns.items())
        return chunks.select(*_FRAME_KEYS, col("number").alias(id_alias), *renamed)

    def central_angle(deltas: Iterator[Column]) -> Column:
        return 2 * asin(
            least(sqrt(sum(delta * delta for delta in deltas)) / 2, lit(1.0))
        )

    a, b = col("a"), col("b")
    bounds = [
        (a[f"{axis}0"], a[f"{axis}1"], b[f"{axis}0"], b[f"{axis}1"]) for axis in "xyz"
    ]
    min_angle = (
        central_angle(greatest(a0 - b1, b0 - a1, lit(0.0)) for a0, a1, b0, b1 in bounds)
        - _MARGIN
    )
    max_angle = (
        central_angle(greatest(a1 - b0, b1 - a0) for a0, a1, b0, b1 in bounds) + _MARGIN
    )
    min_gap, max_gap = a.t0 - b.t1, a.t1 - b.t0
    is_possible = (
        (max_gap > 0) & (min_gap <= period) & (max_angle >= min_gap * radians_per_micro)
    )
    is_certain = (
        (min_gap > 0) & (max_gap <= period) & (min_angle >= max_gap * radians_per_micro)
    )
    return (
        select_chunks("own_number", a="box", n_to_meet="n_to_meet")
        .filter(a.t1 >= col("frame") * period)
        .withColumn("other_number", explode(sequence(lit(0), col("n_to_meet") - 1)))
        .join(select_chunks("other_number", b="box"), [*_FRAME_KEYS, "other_number"])
        .filter(is_possible)
        .join(
            select_chunks("other_number", other="entries"),
            [*_FRAME_KEYS, "other_number"],
        )
        .join(select_chunks("own_number", own="entries"), [*_FRAME_KEYS, "own_number"])
        .select(*_FRAME_KEYS, "own", "other", is_certain.alias("is_certain"))
    )


def _plan_chunks(deduped: DataFrame) -> DataFrame:
    """Return each frame's most frequent card (`main`) and its dedicated and mixed chunk counts.

    A main card that fills a chunk gets dedicated chunks, which are not compared with each other.
    """
    n_hot_rows = when(F.max("count") >= _CHUNK_ROWS, F.max("count")).otherwise(0)
    card_counts = deduped.groupBy(*_FRAME_KEYS, "card_id").count()
    return card_counts.groupBy(_FRAME_KEYS).agg(
        F.max(struct("count", "card_id"))["card_id"].alias("main"),
        ceil(n_hot_rows / _CHUNK_ROWS).alias("n_main"),
        ceil((F.sum("count") - n_hot_rows) / _CHUNK_ROWS).alias("n_mixed"),
    )


def _compare_chunks(
    period: int, radians_per_micro: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield conflicts with the `other` chunk for each `own` payment in the frame's later period."""
    for batch in batches:
        pair_results = []
        frames = batch["frame"].to_numpy()
        is_certain = batch["is_certain"].to_pylist()
        for row, (own, other) in enumerate(
            zip(_unpack_chunks(batch["own"]), _unpack_chunks(batch["other"]))
        ):
            later_period = slice(
                np.searchsorted(own["micros"], frames[row] * period), None
            )
            own = {name: values[later_period] for name, values in own.items()}
            if is_certain[row]:
                n, first_idx = _count_other_card_payments(own, other)
            else:
                n, first_idx = _count_distance_conflicts(
                    own, other, period, radians_per_micro
                )
            pair_results.append(
                np.array(
                    [np.full_like(n, row), own["index"], other["index"][first_idx], n]
                )
            )
        row_indices, own_indices, other_indices, counts = np.hstack(pair_results)
        result = (
            batch.select(_FRAME_KEYS)
            .take(row_indices)
            .append_column("own", batch["own"].flatten().take(own_indices))
            .append_column("other", batch["other"].flatten().take(other_indices))
            .append_column("n", pa.array(counts))
        )
        yield result.filter(counts > 0)


def _count_distance_conflicts(
    own: _Chunk, other: _Chunk, period: int, radians_per_micro: float
) -> tuple:
    """Return each `own` payment's conflict count and the index of its first conflict in `other`."""
    elapsed = own["micros"][:, None] - other["micros"]
    chord = np.sqrt(sum((own[axis][:, None] - other[axis]) ** 2 for axis in "xyz"))
    conflict_mask = (
        (own["card_id"][:, None] != other["card_id"])
        & (elapsed > 0)
        & (elapsed <= period)
        & (2 * np.arcsin(np.minimum(chord / 2, 1)) >= elapsed * radians_per_micro)
    )
    return conflict_mask @ other["copies"], conflict_mask.argmax(axis=1)


def _count_other_card_payments(own: _Chunk, other: _Chunk) -> tuple:
    """Fast path for `_count_distance_conflicts` when all cross-card pairs are known to conflict."""
    _, card_codes = np.unique(
        np.concatenate([own["card_id"], other["card_id"]]), return_inverse=True
    )
    own_codes, other_codes = np.split(card_codes, [len(own["card_id"])])
    card_counts = np.zeros(len(card_codes), np.int64)
    np.add.at(card_counts, other_codes, other["copies"])
    first_idx = np.where(
        own_codes == other_codes[0], (other_codes != other_codes[0]).argmax(), 0
    )
    return card_counts.sum() - card_counts[own_codes], first_idx


def _unpack_chunks(column: pa.ListArray) -> Iterator[_Chunk]:
    """Yield each row's entries as NumPy arrays, with unit-sphere coordinates and a flat `index`."""
    entries = column.flatten()
    fields = {
        name: entries.field(name).to_numpy() for name in ("micros", "card_id", "copies")
    }
    lat = np.radians(entries.field("latitude"))
    lon = np.radians(entries.field("longitude"))
    fields |= {
        "x": np.cos(lat) * np.cos(lon),
        "y": np.cos(lat) * np.sin(lon),
        "z": np.sin(lat),
    }
    fields["index"] = np.arange(len(entries))
    for start, end in pairwise([0, *np.cumsum(column.value_lengths())]):
        yield {name: values[start:end] for name, values in fields.items()}
