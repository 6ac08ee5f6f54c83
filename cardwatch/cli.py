"""Command-line interface: `python -m cardwatch COMMAND`. Accepts any path Spark can access."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwatch import schemas
from cardwatch.jobs import archive, log_merging, profile_store
from cardwatch.jobs.user_dashboards import write_user_dashboards
from cardwatch.operators.profiles import explode_user_cards
from cardwatch.plans.catalog import QUERIES
from cardwatch.session import build_session
from cardwatch.sources import kafka, profile_hashes
from cardwatch.sources.tables import read_files, stream_files, get_table_versions
from cardwatch.streaming import dashboards
from cardwatch.streaming.detection import (
    detect_in_messages,
    bootstrap_state_from_archive,
)
from cardwatch.streaming.profile_updates import detect_with_updates
from cardwatch.streaming.runner import StreamJob
from cardwatch.streaming.user_maps import maintain_user_maps
from cardwatch.thresholds import Thresholds

Arguments = argparse.Namespace

_LOCATIONS = {
    "payments": "the payment archive",
    "messages": "the message log",
    "broker-log": "the deliveries of a log with several partitions",
    "feed": "the alarms of an outside detector",
    "table": "a table that a batch job wrote",
    "profiles": "the card profiles",
    "users": "the user profiles",
    "profile-store": "the exported hashes of the key-value store",
    "applications": "the requests to open cards",
    "data": "a folder with the input tables as NAME.parquet",
    "output": "the folder that receives the job's tables",
    "restart": "the folder from which the stream resumes after a stop",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _initialize_store(spark: SparkSession, args: Arguments) -> None:
    """Create the profile store if it does not exist."""
    users = read_files(spark, args.users, schemas.USER_PROFILES)
    applications = read_files(spark, args.applications, schemas.CARD_APPLICATIONS)
    created = profile_store.initialize_store(
        users, applications, args.output, args.force
    )
    outcome = "Created a store" if created else "Kept the existing store"
    counters = profile_store.read_counters(spark, args.output)
    print(
        f"{outcome} of {counters['card_count']} cards and {counters['user_count']} users."
    )


def _open_cards(spark: SparkSession, args: Arguments) -> None:
    """Add newly opened cards to the profiles and write the profile store."""
    profile_store.open_cards(
        read_files(spark, args.profiles, schemas.CARD_PROFILES),
        read_files(spark, args.users, schemas.USER_PROFILES),
        read_files(spark, args.applications, schemas.CARD_APPLICATIONS),
        args.output,
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Split the archive into valid and quarantined payments."""
    archive.split_archive(
        read_files(spark, args.payments, schemas.PAYMENTS), args.output
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Run all rules over the archive and write the alarm table."""
    payments = read_files(spark, args.payments, schemas.PAYMENTS)
    archive.backfill(
        payments, _read_card_profiles(spark, args), args.output, _build_thresholds(args)
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replay the archive as transaction messages."""
    payments = read_files(spark, args.payments, schemas.PAYMENTS)
    messages = archive.publish_payments(payments, args.output)
    if args.kafka:
        kafka.send_records(kafka.to_payment_records(messages), args.kafka)


def _merge_log(spark: SparkSession, args: Arguments) -> None:
    """Merge a broker log's topics and partitions into one log for detect and the dashboards."""
    log_merging.merge_log(
        read_files(spark, args.broker_log, schemas.BROKER_LOG), args.output
    )


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the alarms raised on the archive with those from an external detector."""
    payments = read_files(spark, args.payments, schemas.PAYMENTS)
    feed = read_files(spark, args.feed, schemas.ALARM_FEED)
    archive.reconcile_feed(
        payments,
        _read_card_profiles(spark, args),
        feed,
        args.output,
        _build_thresholds(args),
    )


def _locate(spark: SparkSession, args: Arguments) -> None:
    """Print the Parquet path of a table's current version, or of each superseded version."""
    versions = get_table_versions(spark, args.table)
    for path in versions.superseded if args.superseded else [versions.current]:
        print(path)


def _save_rule_state(spark: SparkSession, args: Arguments) -> None:
    """Save the rule state at the end of the archive so that detect can resume from it."""
    payments = read_files(spark, args.payments, schemas.PAYMENTS)
    bootstrap_state_from_archive(
        payments,
        _read_card_profiles(spark, args),
        args.restart,
        _build_thresholds(args),
    )


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Run all rules over the message stream and publish alarms."""

    def send_to_kafka(alarms: DataFrame) -> None:
        kafka.send_records(kafka.to_alarm_records(alarms), args.kafka)

    if args.profile_updates:
        detect = detect_with_updates
        topics = [schemas.TRANSACTIONS_TOPIC, schemas.PROFILES_TOPIC]
    else:
        detect = detect_in_messages
        topics = [schemas.TRANSACTIONS_TOPIC]
    stream = detect(
        _read_message_stream(spark, args, topics),
        _read_card_profiles(spark, args),
        _build_stream_job(args),
        _build_thresholds(args),
        forward=send_to_kafka if args.kafka else None,
    )
    stream.query.awaitTermination()


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Maintain the dashboard tables for one card, one user's cards, or all cards."""
    known_cards = profile_hashes.card_profiles(_read_profile_hashes(spark, args))
    selected_cards = None
    if args.card is not None:
        selected_cards = known_cards.filter(col("card_id") == args.card)
        if selected_cards.isEmpty():
            raise SystemExit(f"Card {args.card} has no profile.")
    elif args.user is not None:
        # Cards in the user's list count as known even if they have no profile.
        known_cards = selected_cards = explode_user_cards(
            _read_user_with_cards(spark, args)
        )
    if args.use_alarms:
        start_stream = dashboards.keep_alarm_dashboards
        topics = [schemas.TRANSACTIONS_TOPIC, schemas.ALARMS_TOPIC]
    else:
        start_stream = dashboards.keep_label_dashboards
        topics = [schemas.TRANSACTIONS_TOPIC]
    stream = start_stream(
        _read_message_stream(spark, args, topics),
        known_cards,
        _build_stream_job(args),
        selected_cards,
    )
    stream.query.awaitTermination()


def _user_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Replay the message log into user-level dashboard tables for one user or all users."""
    messages = read_files(spark, args.messages, schemas.TOPIC_MESSAGES)
    write_user_dashboards(messages, _read_selected_users(spark, args), args.output)


def _user_map(spark: SparkSession, args: Arguments) -> None:
    """Maintain the user-level heat map for one user or all users."""
    messages = _read_message_stream(spark, args, [schemas.TRANSACTIONS_TOPIC])
    maintain_user_maps(
        messages, _read_selected_users(spark, args), _build_stream_job(args)
    ).query.awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and show its first rows, or write the result to a new directory."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _read_profile_hashes(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_files(spark, args.profile_store, schemas.PROFILE_STORE)


def _read_card_profiles(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.profile_store:
        return profile_hashes.card_profiles(_read_profile_hashes(spark, args))
    return read_files(spark, args.profiles, schemas.CARD_PROFILES)


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(**dict(args.set))


def _read_selected_users(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.user is None:
        return profile_hashes.user_profiles(_read_profile_hashes(spark, args))
    return _read_user_with_cards(spark, args)


def _read_user_with_cards(spark: SparkSession, args: Arguments) -> DataFrame:
    users = profile_hashes.user_profiles(_read_profile_hashes(spark, args))
    user = users.filter(col("user_id") == args.user).dropna(subset="cards")
    if user.isEmpty():
        raise SystemExit(f"User {args.user} has no profile with a readable card list.")
    return user


def _read_message_stream(
    spark: SparkSession, args: Arguments, topics: Sequence[str]
) -> DataFrame:
    if args.kafka:
        return kafka.stream_topics(spark, args.kafka, topics, args.batch_limit)
    return stream_files(spark, args.messages, schemas.TOPIC_MESSAGES, args.batch_limit)


def _build_stream_job(args: Arguments) -> StreamJob:
    preprocess = kafka.as_message_log if args.kafka else None
    return StreamJob(args.output, args.restart, args.interval, preprocess)


def _parse_threshold(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(Thresholds)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(field_types)}"
        )
    return name, field_types[name](value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardwatch", description="Payment-card monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_LOCATIONS[option]
            )
        return subparser

    initialize = add_command(
        "initialize", _initialize_store, "users", "applications", "output"
    )
    initialize.add_argument(
        "--force", action="store_true", help="replace an existing store"
    )
    add_command(
        "open-cards", _open_cards, "profiles", "users", "applications", "output"
    )
    add_command("validate", _validate, "payments", "output")
    _add_rule_options(add_command("backfill", _backfill, "payments", "output"))
    publish = add_command("publish", _publish, "payments", "output")
    publish.add_argument(
        "--kafka", metavar="SERVERS", help="also send the messages to Kafka"
    )
    add_command("merge-log", _merge_log, "broker-log", "output")
    _add_rule_options(
        add_command("reconcile", _reconcile, "payments", "feed", "output")
    )
    locate = add_command("locate", _locate, "table")
    locate.add_argument(
        "--superseded", action="store_true", help="print the earlier folders"
    )

    _add_rule_options(add_command("hand-over", _save_rule_state, "payments", "restart"))
    detect = add_command("detect", _detect, "output", "restart")
    _add_stream_options(detect)
    _add_rule_options(detect)
    detect.add_argument(
        "--profile-updates", action="store_true", help="take in profile messages"
    )

    dashboard = add_command(
        "dashboard", _dashboard, "profile-store", "output", "restart"
    )
    _add_stream_options(dashboard)
    filter_group = dashboard.add_mutually_exclusive_group()
    filter_group.add_argument("--card", type=int, help="only this card")
    filter_group.add_argument(
        "--user", type=int, help="only the cards in this user's list"
    )
    dashboard.add_argument(
        "--use-alarms", action="store_true", help="go by alarms, not labels"
    )

    user_dashboard = add_command(
        "user-dashboard", _user_dashboard, "messages", "profile-store", "output"
    )
    user_dashboard.add_argument("--user", type=int, help="only this user")
    user_map = add_command("user-map", _user_map, "profile-store", "output", "restart")
    _add_stream_options(user_map)
    user_map.add_argument("--user", type=int, help="only this user")

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("--output", help="a new folder for the result")
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    profile_group = parser.add_mutually_exclusive_group(required=True)
    for option in ("profiles", "profile-store"):
        profile_group.add_argument(f"--{option}", help=_LOCATIONS[option])
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_threshold,
        metavar="NAME=VALUE",
        help="change a threshold, such as travel_kmh=600",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--messages", help=_LOCATIONS["messages"])
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="use the topics on these brokers"
    )
    parser.add_argument(
        "--interval", help='keep running, with a batch every, say, "30 seconds"'
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files or Kafka messages per batch"
    )
