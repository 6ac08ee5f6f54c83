"""Convert between typed profiles and key-value store hashes, in which every field is a string.

A field that fails to parse becomes null; the profile itself is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    forall,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    regexp_substr,
    size,
    to_json,
    try_element_at,
    when,
)

from cardwatch.functions import strict_json
from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.times import from_epoch_seconds_or_null, to_epoch_seconds

_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def card_profiles(store: DataFrame) -> DataFrame:
    """Parse the `card:ID` hashes into card profiles."""
    return _filter_hashes(store, "card").select(
        "card_id",
        _parse_integer("user_id").alias("user_id"),
        _parse_decimal("avg_value").alias("avg_value"),
        _parse_decimal("std_dev").alias("std_dev"),
        _parse_decimal("limit").alias("credit_limit"),
        _parse_decimal("available_limit").alias("available_limit"),
        _parse_decimal("last_lat").alias("last_lat"),
        _parse_decimal("last_lon").alias("last_lon"),
        from_epoch_seconds_or_null(_parse_decimal("last_transaction_time")).alias(
            "last_ts"
        ),
        _parse_integer("transaction_count").alias("transaction_count"),
    )


def user_profiles(store: DataFrame) -> DataFrame:
    """Parse the `user:ID` hashes into user profiles; `cards` is null unless an integer array."""
    card_ids = strict_json.parse(
        strict_json.tag_strings(_get_entry("cards")), "ARRAY<BIGINT>"
    )
    users = _filter_hashes(store, "user").withColumn("listed", card_ids)
    return users.select(
        "user_id",
        when(forall("listed", isnotnull), col("listed")).alias("cards"),
        _parse_decimal("last_lat").alias("last_lat"),
        _parse_decimal("last_lon").alias("last_lon"),
    )


def as_hashes(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Serialize profiles as key-value store rows, omitting null fields from each hash."""
    card_fields = {
        "id": col("card_id"),
        "user_id": col("user_id"),
        "avg_value": col("avg_value"),
        "std_dev": col("std_dev"),
        "limit": col("credit_limit"),
        "available_limit": col("available_limit"),
        "last_lat": col("last_lat"),
        "last_lon": col("last_lon"),
        "last_transaction_time": to_epoch_seconds("last_ts"),
        "transaction_count": col("transaction_count"),
    }
    user_fields = {
        "id": col("user_id"),
        "cards": to_json(array_compact("cards")),
        "last_lat": col("last_lat"),
        "last_lon": col("last_lon"),
    }
    return _as_hashes(cards, "card", card_fields).union(
        _as_hashes(users, "user", user_fields)
    )


def _as_hashes(
    profiles: DataFrame, entity: str, fields: dict[str, Column]
) -> DataFrame:
    string_values = array(*(value.cast("string") for value in fields.values()))
    entries = map_from_arrays(lit(list(fields)), string_values)
    return profiles.select(
        concat(lit(f"{entity}:"), f"{entity}_id").alias("store_key"),
        map_filter(entries, lambda _, value: value.isNotNull()).alias("entries"),
    )


def _filter_hashes(store: DataFrame, entity: str) -> DataFrame:
    """Select non-empty hashes of one entity type, taking the ID from the key, not the hash."""
    id_from_key = regexp_substr("store_key", lit(rf"(?<=^{entity}:)(0|[1-9][0-9]*)\z"))
    hashes = store.filter(
        col("store_key").startswith(f"{entity}:") & (size("entries") > 0)
    )
    return hashes.withColumn(f"{entity}_id", id_from_key.try_cast("bigint")).dropna(
        subset=f"{entity}_id"
    )


def _get_entry(name: str) -> Column:
    return try_element_at("entries", lit(name))


def _parse_integer(name: str) -> Column:
    return when(
        _get_entry(name).rlike(_INTEGER_PATTERN), _get_entry(name).try_cast("bigint")
    )


def _parse_decimal(name: str) -> Column:
    return when(
        _get_entry(name).rlike(_DECIMAL_PATTERN),
        finite_or_null(_get_entry(name).try_cast("double")),
    )
