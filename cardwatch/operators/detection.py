"""Rule evaluation over payments, shared by batch backfills and streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardwatch import schemas
from cardwatch.operators import multi_card
from cardwatch.operators.card_history import History, card_history, memory_from_profiles
from cardwatch.operators.card_rules import CARD_RULES, Rule, apply_rules
from cardwatch.operators.timelines import Timelines
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

_REMEMBER = "_remember"


@dataclass(frozen=True)
class DetectorState:
    """Per-card and per-user state from earlier payments. None means no prior state."""

    cards: DataFrame | None = None
    users: DataFrame | None = None

    @classmethod
    def from_profiles(cls, profiles: DataFrame) -> DetectorState:
        return cls(cards=memory_from_profiles(profiles))


EMPTY_STATE = DetectorState()


@dataclass(frozen=True)
class Detector:
    """Evaluates a set of rules, with one shuffle for all card rules and one for the multi-card rule.

    `card_rules` is keyed by alarm type and may include custom rules.
    """

    card_rules: Mapping[str, Rule]
    multi_card: bool = False
    limits: Thresholds = DEFAULT_THRESHOLDS

    @classmethod
    def of(
        cls,
        alarm_types: Iterable[str] = schemas.ALARM_TYPES,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ) -> Detector:
        """Create a detector with the built-in rules for `alarm_types` (all ten by default)."""
        requested_types = list(alarm_types)
        card_alarm_types = [
            name for name in requested_types if name != schemas.MULTI_CARD_DISTANCE
        ]
        rules = {name: CARD_RULES[name](limits) for name in card_alarm_types}
        return cls(rules, schemas.MULTI_CARD_DISTANCE in requested_types, limits)

    @property
    def needs(self) -> History:
        return reduce(
            or_, (rule.needs for rule in self.card_rules.values()), History.NONE
        )

    def alarms(
        self,
        payments: DataFrame,
        memory: DetectorState = EMPTY_STATE,
        order: str = "seq",
    ) -> DataFrame:
        """Return the alarms raised by valid payments, processed in the order of column `order`.

        Alarms are not deduplicated. Stateless rules also accept a streaming DataFrame.
        """
        history, user_results = self._passes(payments, self.needs, memory, order)
        alarms = []
        if history is not None:
            alarms.append(apply_rules(history.rows, self.card_rules))
        elif self.card_rules:
            any_fires = reduce(or_, (rule.fires for rule in self.card_rules.values()))
            alarms.append(apply_rules(payments.filter(any_fires), self.card_rules))
        if user_results is not None:
            alarms.append(multi_card.get_multi_card_alarms(user_results))
        return _union_alarms(alarms)

    def memory_after(
        self,
        payments: DataFrame,
        memory: DetectorState = EMPTY_STATE,
        order: str = "seq",
    ) -> DetectorState:
        """Return updated state for the cards and users in `payments`, without running card rules."""
        history, user_results = self._passes(payments, self.needs, memory, order)
        return DetectorState(
            cards=None if history is None else history.memory(),
            users=(
                None
                if user_results is None
                else multi_card.get_user_state(user_results)
            ),
        )

    def advance(
        self,
        payments: DataFrame,
        memory: DetectorState,
        cache: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DetectorState]:
        """Return the alarms and the updated state for the cards and users in `payments`.

        Both come from the same pass, whose small result is passed to `cache`. Each card's state
        is emitted as a synthetic alarm row on its last payment.
        """
        parts = self.needs | History.FIRST if self.card_rules else History.NONE
        history, user_results = self._passes(payments, parts, memory, "seq")
        alarms, card_state, user_state = [], None, None
        if history is not None:
            state_rule = Rule(
                history.is_last(), {_REMEMBER: struct(*history.memory_columns())}
            )
            card_results = cache(
                apply_rules(history.rows, {**self.card_rules, _REMEMBER: state_rule})
            )
            is_state_row = col("alarm_type") == _REMEMBER
            alarms.append(card_results.filter(~is_state_row).drop(_REMEMBER))
            card_state = card_results.filter(is_state_row).select(
                "card_id", f"{_REMEMBER}.*"
            )
        if user_results is not None:
            user_results = cache(user_results)
            alarms.append(multi_card.get_multi_card_alarms(user_results))
            user_state = multi_card.get_user_state(user_results)
        return _union_alarms(alarms), DetectorState(card_state, user_state)

    def _passes(
        self, payments: DataFrame, parts: History, memory: DetectorState, order: str
    ) -> tuple[Timelines | None, DataFrame | None]:
        """Run the per-card and per-user passes, returning None for a pass that no rule needs."""
        card_pass = partial(
            card_history, parts=parts, limits=self.limits, memory=memory.cards
        )
        user_pass = partial(
            multi_card.follow_users, limits=self.limits, memory=memory.users
        )
        pass_by_key = {"card_id": card_pass} if parts else {}
        pass_by_key |= {"user_id": user_pass} if self.multi_card else {}
        timelines = (
            Timelines.by_each(payments, list(pass_by_key), order) if pass_by_key else {}
        )
        passes = [partial(pass_by_key[key], timelines[key]) for key in pass_by_key]
        # Linking a hot key's segments runs small sequential jobs, which leaves most cores idle.
        if sum(timeline.cuts is not None for timeline in timelines.values()) > 1:
            results = _run_concurrently(payments.sparkSession, passes)
        else:
            results = [run_pass() for run_pass in passes]
        results_by_key = dict(zip(pass_by_key, results))
        return results_by_key.get("card_id"), results_by_key.get("user_id")


def _run_concurrently(spark: SparkSession, steps: list[Callable]) -> list:
    """Run independent steps concurrently, submitting their jobs in the caller's job group."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _union_alarms(alarms: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), alarms)
