"""Score streaming payments with a saved anomaly model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cardwatch.models.classifiers import with_score
from cardwatch.models.features import with_features
from cardwatch.operators.detection import EMPTY_STATE, DetectorState
from cardwatch.sources.decoding import decode_valid_payments
from cardwatch.streaming.memory import StateStore
from cardwatch.streaming.runner import LiveTable, MicroBatch, StreamJob
from cardwatch.streaming.sinks import AppendTable


def score_messages(
    messages: DataFrame,
    model_path: str,
    job: StreamJob,
    memory: DetectorState = EMPTY_STATE,
) -> LiveTable:
    """Append a score for every valid payment to the output table `scores`.

    `memory` is the feature state as of the end of the archive, used to avoid a cold start.
    """
    spark = messages.sparkSession
    model = PipelineModel.load(model_path)
    scores_table = AppendTable(spark, f"{job.output}/scores")
    state_store = StateStore(spark, job.restart)
    state_store.initialize(memory)

    def process_batch(batch: MicroBatch) -> None:
        payments = batch.cache(decode_valid_payments(batch.rows))
        features, new_state = with_features(
            payments, state_store.recall(payments, batch.id), batch.cache
        )
        scores = with_score(features, model)
        scores_table.append(
            scores.select("msg_seq", "item_pos", "card_id", "anomaly", "score"),
            batch.id,
        )
        state_store.update(new_state, batch.id)

    return LiveTable(
        job.start_batches(messages, process_batch, ordered_by="msg_seq"),
        scores_table.read,
    )
