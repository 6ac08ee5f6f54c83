"""Tests that the CLI runs each job with the given paths and options."""

import pytest

from cardwatch.cli import main
from cardwatch.sources.tables import read_files
from cardwatch.streaming.sinks import KeyedTable
from cardwatch.streaming.user_maps import read_user_maps
from tests.support.builders import (
    at,
    make_message,
    make_payment,
    wire_fields,
    write_data_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @NAME to an input table path and %NAME to a temporary path."""
    alarm = {"card_id": 2, "alarm_time": at(50).timestamp(), "alarm_type": "Outside"}
    data_dir = write_data_folder(
        tmp_path / "data",
        payments=[make_payment(1, 0, value=600.0), make_payment(2, value=None)],
        topic_messages=[
            make_message(1, wire_fields(make_payment(0, 5))),
            make_message(2, wire_fields(make_payment(0, 50, card_id=2))),
            make_message(3, alarm, "Alarms"),
        ],
        profile_store=[
            {"store_key": "card:1", "entries": {"id": "1"}},
            {"store_key": "card:2", "entries": {"id": "2"}},
            {"store_key": "user:1", "entries": {"cards": "[2]"}},
        ],
        user_profiles=[{"user_id": 1}],
        card_applications=[{"application_seq": 1, "card_id": 5, "user_id": 1}],
    )

    def expand_arg(arg):
        paths_by_prefix = {
            "@": f"{data_dir}/{arg[1:]}.parquet",
            "%": f"{tmp_path}/{arg[1:]}",
        }
        return paths_by_prefix.get(arg[0], arg)

    return lambda command: main([expand_arg(arg) for arg in command.split()], spark)


@pytest.fixture
def column(spark, tmp_path):
    def read_column(table, column_name):
        return [
            row[column_name]
            for row in read_files(spark, f"{tmp_path}/{table}").collect()
        ]

    return read_column


def test_initialize_reports_status(run, capsys):
    command = "initialize --users @user_profiles --applications @card_applications --output %store"
    for options in ("", "", " --force"):
        run(command + options)
    statuses = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert statuses == ["Created", "Kept", "Created"]


def test_archive_commands(run, column):
    run("validate --payments @payments --output %valid")
    assert column("valid/quarantine", "bad_fields") == ["value"]
    inputs = "--payments @payments --profiles @card_profiles"
    run(f"backfill {inputs} --output %o --set very_high_value=500")
    assert column("o/alarms", "alarm_type") == ["VeryHighValue"]
    run("publish --payments %valid/clean --output %sent")
    assert column("sent/messages", "msg_seq") == [1]


def test_open_cards(run, column):
    inputs = "--profiles @card_profiles --users @user_profiles --applications @card_applications"
    run(f"open-cards {inputs} --output %store")
    assert column("store/users", "cards") == [[5]]


def test_detect_resumes_from_archive_state(run, column):
    run("hand-over --payments @payments --profiles @card_profiles --restart %restart")
    inputs = "--messages @topic_messages --profile-store @profile_store"
    run(f"detect {inputs} --output %out --restart %restart")
    assert column("out/alarms", "alarm_type") == ["RapidTransactions"]


def test_dashboard_filters_by_card_or_user(spark, run, column, tmp_path):
    inputs = "--messages @topic_messages --profile-store @profile_store"
    run(f"dashboard {inputs} --card 1 --output %card --restart %card-restart")
    summary_df = KeyedTable(spark, f"{tmp_path}/card/summary", ["card_id"]).read()
    assert summary_df.select("card_id", "n_payments").collect() == [(1, 1)]

    run(
        f"dashboard {inputs} --user 1 --use-alarms --output %user --restart %user-restart"
    )
    timeline_df = KeyedTable(
        spark, f"{tmp_path}/user/timeline", ["card_id", "slot"]
    ).read()
    assert timeline_df.select("card_id", "alarm_type").collect() == [(2, "Outside")]

    run(f"user-dashboard {inputs} --user 1 --output %pooled")
    assert column("pooled/summary", "n_payments") == [1]
    for filter_option in ("--card 9", "--user 9"):
        with pytest.raises(SystemExit, match="9 has no profile"):
            run(f"dashboard {inputs} {filter_option} --output %none --restart %none")


def test_user_dashboard_does_not_report_other_cards_as_unknown(spark, run, tmp_path):
    inputs = "--messages @topic_messages --profile-store @profile_store --user 1"
    run(f"dashboard {inputs} --output %board --restart %board-restart")
    assert (
        KeyedTable(spark, f"{tmp_path}/board/unknown_cards", ["card_id"])
        .read()
        .isEmpty()
    )
    run(f"user-map {inputs} --output %map --restart %map-restart")
    assert read_user_maps(spark, f"{tmp_path}/map").collect() == [
        (1, 0, 0, 1, 1, 0.0, 0.0)
    ]


def test_merge_reconcile_and_locate(spark, run, column, capsys):
    run("merge-log --broker-log @broker_log --output %merged")
    assert column("merged/messages", "msg_seq") == []
    inputs = "--payments @payments --profiles @card_profiles --feed @alarm_feed"
    run(f"reconcile {inputs} --output %compared --set very_high_value=500")
    run("locate --table %compared/unpaired")
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 1


def test_query(run, column):
    run("query profile_counts --data %data --output %counts")
    assert column("counts", "user_count") == [1]
