"""Streaming anomaly detection. Late payments are neither dropped nor reordered."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardwatch.operators.card_history import History, card_history
from cardwatch.operators.detection import EMPTY_STATE, Detector, DetectorState
from cardwatch.operators.profiles import update_profiles_from_state
from cardwatch.operators.timelines import Timelines
from cardwatch.operators.validation import valid_payments
from cardwatch.sources import decoding
from cardwatch.sources.encoding import encode_alarm_json
from cardwatch.streaming.memory import StateStore
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import AppendTable, KeyedTable
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def detect_in_messages(
    messages: DataFrame,
    profiles: DataFrame,
    job: StreamJob,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    forward: Callable[[DataFrame], None] | None = None,
) -> LiveTable:
    """Start the end-to-end detection job, from raw messages to JSON alarms.

    Maintains three output tables: `alarms`, `rejects` for invalid input, and `card_profiles`, a
    copy of `profiles` updated from detector state. Profiles are read only on the first run, and
    seed the state unless `bootstrap_state_from_archive` already has. `forward` is called with each
    batch's alarms at least once: a batch may be replayed after a failure.
    """
    spark = messages.sparkSession
    detector = Detector.of(limits=limits)
    alarms_table = AppendTable(spark, f"{job.output}/alarms")
    rejects_table = AppendTable(spark, f"{job.output}/rejects")
    profiles_table = init_profile_table(profiles, job)
    state_store = StateStore(spark, job.restart)
    state_store.initialize(DetectorState.from_profiles(profiles))

    def process_batch(batch: MicroBatch) -> None:
        items = batch.cache(decoding.decode_items(batch.rows))
        rejects_table.append(decoding.get_rejected_items(items), batch.id)
        payments = decoding.with_log_position(decoding.get_accepted_payments(items))
        alarms, new_state = detector.advance(
            payments, state_store.recall(payments, batch.id), batch.cache
        )
        formatted_alarms = format_alarms_for_publishing(alarms)
        alarms_table.append(formatted_alarms, batch.id)
        if forward is not None:
            forward(formatted_alarms)
        state_store.update(new_state, batch.id)
        _upsert_profiles(profiles_table, new_state.cards, batch.id)

    return LiveTable(
        job.start_batches(messages, process_batch, ordered_by="msg_seq"),
        alarms_table.read,
    )


def bootstrap_state_from_archive(
    payments: DataFrame,
    profiles: DataFrame,
    restart_path: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Save detector state as of the end of the archive, for `detect_in_messages` to resume from.

    `restart_path` is that job's restart location. Existing state is not overwritten.
    """
    initial_state = DetectorState.from_profiles(profiles)
    # Streamed payments are ordered by (msg_seq, item_pos); treat each archived one as item 0.
    archive = valid_payments(payments).withColumns(
        {"msg_seq": col("seq"), "item_pos": lit(0)}
    )
    archive = decoding.with_log_position(archive)
    final_state = Detector.of(limits=limits).memory_after(
        archive, initial_state, order="msg_seq"
    )
    inactive_cards = initial_state.cards.join(
        archive.select("card_id").distinct(), "card_id", "anti"
    )
    card_state = final_state.cards.unionByName(inactive_cards, allowMissingColumns=True)
    StateStore(payments.sparkSession, restart_path).initialize(
        DetectorState(card_state, final_state.users)
    )


def detect_in_payments(
    payments: DataFrame,
    detector: Detector,
    job: StreamJob,
    memory: DetectorState = EMPTY_STATE,
) -> LiveTable:
    """Append the alarms for a stream of typed payments to the output table `alarms`."""
    spark = payments.sparkSession
    valid_df = valid_payments(payments).drop("anomaly", "anomaly_type")
    if not detector.needs and not detector.multi_card:
        return job.start_files(detector.alarms(valid_df), "alarms")
    alarms_table = AppendTable(spark, f"{job.output}/alarms")
    state_store = StateStore(spark, job.restart)
    state_store.initialize(memory)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        alarms, new_state = detector.advance(
            batch_df, state_store.recall(batch_df, batch.id), batch.cache
        )
        alarms_table.append(alarms, batch.id)
        state_store.update(new_state, batch.id)

    return LiveTable(
        job.start_batches(valid_df, process_batch, ordered_by="seq"), alarms_table.read
    )


def write_back_profiles(
    payments: DataFrame, profiles: DataFrame, job: StreamJob
) -> LiveTable:
    """Maintain the output table `card_profiles` as detection would, without raising alarms."""
    profiles_table = init_profile_table(profiles, job)
    state_table = KeyedTable(
        payments.sparkSession, f"{job.restart}/card_memory", ["card_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        state = state_table.read(batch.id, batch_df.select("card_id"))
        timelines = Timelines.of(batch_df, "card_id")
        history = card_history(
            timelines, History.BASELINE | History.FIRST, memory=state
        )
        new_state = batch.cache(history.memory())
        state_table.upsert(new_state, batch.id)
        _upsert_profiles(profiles_table, new_state, batch.id)

    valid_df = valid_payments(payments).select("seq", "card_id", "ts", "value")
    return LiveTable(
        job.start_batches(valid_df, process_batch, ordered_by="seq"),
        profiles_table.read,
    )


def format_alarms_for_publishing(alarms: DataFrame) -> DataFrame:
    """Return each alarm with its payment's log position and a JSON-encoded `message`."""
    message = encode_alarm_json(alarms.schema).alias("message")
    return alarms.select("seq.*", "card_id", "alarm_type", "alarm_time", message)


def init_profile_table(profiles: DataFrame, job: StreamJob) -> KeyedTable:
    """Return the job's `card_profiles` table, initializing it from `profiles` on the first run."""
    table = KeyedTable(
        profiles.sparkSession, f"{job.output}/card_profiles", ["card_id"]
    )
    table.initialize(profiles)
    return table


def _upsert_profiles(
    profiles_table: KeyedTable, card_state: DataFrame, batch_id: int
) -> None:
    current_profiles = profiles_table.read(batch_id, card_state.select("card_id"))
    profiles_table.upsert(
        update_profiles_from_state(current_profiles, card_state), batch_id
    )
