"""Jobs that create and maintain the profile store: the `cards`, `users` and `counters` tables."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    exists,
    lit,
    size,
    when,
)

from cardwatch import schemas
from cardwatch.functions.planning import nested_literal
from cardwatch.operators import applications as opening
from cardwatch.operators import profiles
from cardwatch.operators.validation import valid_payments
from cardwatch.sources import folders, profile_hashes
from cardwatch.sources.tables import read_files, replace_table, table_exists

_SNAPSHOT_NAME = re.compile(r"from_(-?\d+)_through_(-?\d+)")

_log = logging.getLogger(__name__)


def initialize_store(
    users: DataFrame, applications: DataFrame, store_dir: str, force: bool = False
) -> bool:
    """Create a store from users and their card applications; return whether it was created.

    An existing store is left unchanged unless `force` is set, which overwrites it entirely. The
    counters are written last, so a partially failed first run is not treated as an existing store.
    """
    if table_exists(users.sparkSession, f"{store_dir}/counters") and not force:
        _log.warning(
            "A profile store exists at %s; it is kept, since force is not set.",
            store_dir,
        )
        return False
    cards = opening.build_card_profiles(
        opening.validate_applications(applications, users)
    )
    cards = replace_table(cards, f"{store_dir}/cards")
    users_with_cards = profiles.with_owned_cards(users, cards).withColumn(
        "cards", col("owned")
    )
    _write_users_and_counters(cards, users_with_cards.drop("owned"), store_dir)
    return True


def read_users(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_files(spark, f"{store_dir}/users", schemas.USER_PROFILES)


def read_counters(spark: SparkSession, store_dir: str) -> dict[str, int]:
    counters = read_files(
        spark, f"{store_dir}/counters", "card_count BIGINT, user_count BIGINT"
    )
    return counters.first().asDict()


def open_cards(
    cards: DataFrame, users: DataFrame, applications: DataFrame, store_dir: str
) -> DataFrame:
    """Merge accepted applications into the cards and users, write both, and return the cards.

    New cards have `is_new` set, and rejected applications go to the `refused_applications` table.
    Applications for existing cards are rejected, so merging them again adds no duplicates.
    """
    validated = opening.validate_applications(applications, users, cards)
    replace_table(
        opening.get_rejected_applications(validated),
        f"{store_dir}/refused_applications",
    )
    new_cards = opening.build_card_profiles(validated).withColumn("is_new", lit(True))
    merged = cards.withColumn("is_new", lit(False)).unionByName(new_cards)
    merged = replace_table(merged, f"{store_dir}/cards")

    existing_ids = coalesce("cards", array())
    merged_ids = concat(existing_ids, array_except("owned", existing_ids))
    users_with_cards = profiles.with_owned_cards(
        users, merged.filter("is_new")
    ).withColumn("cards", when(size("owned") > 0, merged_ids).otherwise(col("cards")))
    _write_users_and_counters(merged, users_with_cards.drop("owned"), store_dir)
    return merged


def apply_payments(cards: DataFrame, payments: DataFrame, output_dir: str) -> DataFrame:
    """Apply payments to the latest card snapshot in `output_dir` and return the new snapshot.

    Starts from `cards` if no snapshot exists. Each snapshot is named after the `seq` range it
    applied, and payments in those ranges are skipped, so batches may repeat or overlap. Raises
    ValueError if the batch has payments that an earlier batch missed, since they can no longer be
    applied in order.
    """
    spark, seq = cards.sparkSession, col("seq")
    matches = filter(
        None, map(_SNAPSHOT_NAME.fullmatch, folders.list_child_names(spark, output_dir))
    )
    snapshots = {
        (int(match[1]), int(match[2])): f"{output_dir}/{match[0]}"
        for match in matches
        if table_exists(spark, f"{output_dir}/{match[0]}")
    }
    if snapshots:
        _, high_watermark = max(snapshots)
        applied_ranges = nested_literal(list(snapshots), "ARRAY<ARRAY<BIGINT>>")
        is_applied = exists(
            applied_ranges, lambda bounds: seq.between(bounds[0], bounds[1])
        )
        if not payments.filter((seq <= high_watermark) & ~is_applied).isEmpty():
            raise ValueError(
                f"the batch has payments before seq {high_watermark} that were not applied"
            )
        cards = read_files(spark, snapshots[max(snapshots)], schemas.CARD_PROFILES)
        payments = payments.filter(seq > high_watermark)
    updated = profiles.apply_payments_to_profiles(cards, valid_payments(payments))
    min_seq, max_seq = payments.agg(F.min(seq), F.max(seq)).first()
    snapshot_path = f"{output_dir}/from_{min_seq}_through_{max_seq}"
    return updated if max_seq is None else replace_table(updated, snapshot_path)


def refit_cards(cards: DataFrame, payments: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `refitted_cards` table, which can be used as profiles for detection."""
    refitted = profiles.refit_profiles(cards, valid_payments(payments))
    return replace_table(refitted, f"{output_dir}/refitted_cards")


def export_hashes(cards: DataFrame, users: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `hashes` table for services that look up profiles by key."""
    return replace_table(profile_hashes.as_hashes(cards, users), f"{output_dir}/hashes")


def _write_users_and_counters(
    cards: DataFrame, users: DataFrame, store_dir: str
) -> None:
    users = replace_table(users, f"{store_dir}/users")
    replace_table(profiles.profile_counts(cards, users), f"{store_dir}/counters")
