"""Jobs that ingest the raw message log and profile store into typed tables and return them."""

from pyspark.sql import DataFrame

from cardwatch.sources import decoding, profile_hashes
from cardwatch.sources.tables import replace_table


def ingest_payments(messages: DataFrame, output_dir: str) -> DataFrame:
    payments = decoding.get_accepted_payments(decoding.decode_items(messages))
    return replace_table(payments, f"{output_dir}/payments")


def quarantine_payments(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write every message and item that `ingest_payments` drops to `rejected_payments`."""
    rejected = decoding.get_rejected_items(decoding.decode_items(messages))
    return replace_table(rejected, f"{output_dir}/rejected_payments")


def ingest_alarms(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write the `alarms` table, including all type-specific details, and `rejected_alarms`."""
    decoded = decoding.decode_alarms(messages)
    replace_table(
        decoding.get_rejected_alarms(decoded), f"{output_dir}/rejected_alarms"
    )
    return replace_table(decoding.get_accepted_alarms(decoded), f"{output_dir}/alarms")


def load_cards(hashes: DataFrame, output_dir: str) -> DataFrame:
    return replace_table(profile_hashes.card_profiles(hashes), f"{output_dir}/cards")


def load_users(hashes: DataFrame, output_dir: str) -> DataFrame:
    return replace_table(profile_hashes.user_profiles(hashes), f"{output_dir}/users")
