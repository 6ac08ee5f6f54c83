"""Plans that create, update and audit card and user profiles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwatch.jobs import profile_store
from cardwatch.operators import audits, profiles
from cardwatch.plans.data_folder import DataFolder
from cardwatch.streaming import detection

PROFILES_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def initialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a profile store from users and applications; return its users and counters."""
    data = DataFolder(spark, data_dir)
    store_path = data.new_output("store")
    profile_store.initialize_store(
        data.users(), data.table("card_applications"), store_path
    )
    counters = profile_store.read_counters(spark, store_path)
    counter_columns = {
        name: lit(count).cast("bigint") for name, count in counters.items()
    }
    return profile_store.read_users(spark, store_path).withColumns(counter_columns)


def open_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cards for accepted applications and return the updated card profiles."""
    data = DataFolder(spark, data_dir)
    applications = data.table("card_applications")
    store_path = data.new_output("store")
    return profile_store.open_cards(
        data.cards(), data.users(), applications, store_path
    )


def user_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's card list from the owners recorded in the card profiles."""
    data = DataFolder(spark, data_dir)
    users_with_cards = profiles.with_owned_cards(data.users(), data.cards())
    return users_with_cards.select("user_id", col("owned").alias("cards"))


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card and user profiles."""
    data = DataFolder(spark, data_dir)
    return profiles.profile_counts(data.cards(), data.users())


def profile_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card profiles after a stream writes back the latest window means and start times."""
    data = DataFolder(spark, data_dir)
    job = data.new_job("writeback")
    return detection.write_back_profiles(
        data.stream("payments"), data.cards(), job
    ).final()


def card_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's profile as of its last archived payment, in arrival order."""
    data = DataFolder(spark, data_dir)
    output_path = data.new_output("snapshots")
    return profile_store.apply_payments(
        data.cards(), data.table("payments"), output_path
    )


def refit_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each card's typical amount and deviation, and compare with the stored mean."""
    data = DataFolder(spark, data_dir)
    output_path = data.new_output("refit")
    return profile_store.refit_cards(
        data.cards(), data.table("payments"), output_path
    ).drop("last_ts")


def enrich_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every payment, valid or not, with its card's stored average and last-used time."""
    data = DataFolder(spark, data_dir)
    enriched = profiles.with_profile(data.table("payments"), data.cards())
    return enriched.select(
        "seq", "card_id", "ts", "value", "has_profile", "avg_value", "last_ts"
    )


def user_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, location and card of each user's latest activity."""
    data = DataFolder(spark, data_dir)
    return profiles.user_last_activity(
        data.users(), data.cards(), data.valid_payments()
    )


def dormant_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = PROFILES_AS_OF
) -> DataFrame:
    """Return cards whose profile shows no activity for at least 30 days."""
    return profiles.filter_dormant_cards(DataFolder(spark, data_dir).cards(), as_of)


def spendable_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that are not overdrawn after their last payment, in arrival order."""
    data = DataFolder(spark, data_dir)
    return profiles.filter_spendable_cards(
        profiles.apply_payments_to_profiles(data.cards(), data.valid_payments())
    )


def unknown_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and users that appear in payments but have no profile."""
    data = DataFolder(spark, data_dir)
    return audits.find_unknown_entities(
        data.table("payments"), data.cards(), data.users()
    )


def ownership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card ownership conflicts between card profiles, users' card lists and payments."""
    data = DataFolder(spark, data_dir)
    return audits.find_ownership_conflicts(
        data.table("payments"), data.cards(), data.users()
    )
