"""Column expressions on documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from cardwatch.functions.planning import let


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the key cast to string, modulo `n_folds`."""
    return crc32(col(key).cast("string")) % n_folds


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return a non-negative 63-bit hash per shingle of `width` words, ignoring case and spacing.

    A shorter text produces one shingle, and a text without words produces none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(width)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    return let(
        array_remove(split(lower(sanitize_text(text)), r"\s+"), ""), hash_shingles
    )
