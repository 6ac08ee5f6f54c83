"""Card and user state persisted across micro-batches.

State is stored in tables rather than in a per-key state function. This lets micro-batches reuse the
backfill operators, which spread a hot card over many tasks, and lets a backfill bootstrap a
stream's state. There is no TTL: a card's history may matter most after months of inactivity.
"""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.detection import DetectorState
from cardwatch.streaming.sinks import KeyedTable


class StateStore:
    """The card and user state of one job, stored under its restart location."""

    def __init__(self, spark: SparkSession, path: str):
        self._cards = KeyedTable(spark, f"{path}/card_memory", ["card_id"])
        self._users = KeyedTable(spark, f"{path}/user_memory", ["user_id"])

    def initialize(self, memory: DetectorState) -> None:
        """Save the initial state on the first run. Existing state is not overwritten."""
        self._cards.initialize(memory.cards)
        self._users.initialize(memory.users)

    def recall(self, payments: DataFrame, batch_id: int) -> DetectorState:
        """Load the state as of the start of a batch, for the cards and users in `payments`."""
        return DetectorState(
            self._cards.read(batch_id, payments.select("card_id")),
            self._users.read(batch_id, payments.select("user_id")),
        )

    def update(self, memory: DetectorState, batch_id: int) -> None:
        for table, rows in ((self._cards, memory.cards), (self._users, memory.users)):
            if rows is not None:
                table.upsert(rows, batch_id)
