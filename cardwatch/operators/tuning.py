"""Joint threshold tuning to maximize recall on labelled anomalies within an alarm budget."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, explode, from_json, lit

from cardwatch import schemas
from cardwatch.functions.labels import is_anomaly
from cardwatch.operators.card_rules import CARD_RULES
from cardwatch.operators.detection import Detector, DetectorState
from cardwatch.sources.folders import checkpointed
from cardwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Maps each alarm type to the `Thresholds` field to tune and its candidate values.
SearchSpace = Mapping[str, tuple[str, Sequence[float]]]
SEARCH_SPACE: SearchSpace = {
    schemas.NEGATIVE_TRANSACTION: ("negative_below", (-100, -10, 0)),
    schemas.VERY_HIGH_VALUE: ("very_high_value", (2000, 5000, 10000, 15000)),
    schemas.LIMIT_EXCEEDED: ("exhausted_limit", (-1000, -100, 0.001)),
    schemas.RAPID_TRANSACTIONS: ("rapid_seconds", (5, 10, 60)),
    schemas.PIN_AVOIDANCE: ("pin_seconds", (120, 200, 300, 600)),
    schemas.IMPOSSIBLE_TRAVEL: ("travel_kmh", (300, 900, 10_000, 100_000)),
    schemas.MANY_NO_PIN: ("low_count", (5, 7, 9)),
    schemas.TEN_TIMES_AVERAGE: ("average_factor", (3, 5, 10, 20)),
    schemas.DORMANT_CARD_ACTIVITY: (
        "dormant_seconds",
        (1_296_000, 2_592_000, 5_184_000),
    ),
    schemas.MULTI_CARD_DISTANCE: ("multi_card_kmh", (900, 20_000)),
}

_RULES_CHANGED_PER_MOVE = 3
_REPORT_SCHEMA = (
    "alarm_type STRING, parameter STRING, default_threshold DOUBLE, enabled BOOLEAN, "
    "threshold DOUBLE, n_alarms BIGINT, n_caught BIGINT, total_alarms BIGINT, "
    "alarm_budget BIGINT, total_caught BIGINT, n_anomalies BIGINT, "
    "held_out_alarms BIGINT, held_out_budget BIGINT, held_out_caught BIGINT, "
    "held_out_anomalies BIGINT"
)


@dataclass(frozen=True)
class _RuleOption:
    """A rule and candidate threshold, identified by a bit flag (0 if the rule is disabled)."""

    alarm_type: str
    parameter: str
    threshold: float | None = None
    bit: int = 0

    @property
    def limits(self) -> Thresholds:
        return replace(DEFAULT_THRESHOLDS, **{self.parameter: self.threshold})


# One option for each rule.
_RuleConfig = Sequence[_RuleOption]


@dataclass(frozen=True)
class _ReplayResult:
    """Alarm counts per option, and anomaly counts per bitmask of the options that flagged them."""

    alarms_per_bit: Mapping[int, int]
    anomalies_per_bits: DataFrame

    def alarms(self, config: _RuleConfig) -> int:
        return sum(self.alarms_per_bit.get(option.bit, 0) for option in config)

    def caught(self, configs: Sequence[_RuleConfig]) -> list[int]:
        """Count the distinct anomalies flagged by each configuration."""
        masks = [sum(option.bit for option in config) for config in configs]
        mask_array = from_json(lit(str(sorted(set(masks)))), "ARRAY<BIGINT>")
        hits = self.anomalies_per_bits.withColumn("mask", explode(mask_array))
        hits = hits.filter(col("bits").bitwiseAND(col("mask")) != 0)
        counts_by_mask = dict(hits.groupBy("mask").sum("count").collect())
        return [counts_by_mask.get(mask, 0) for mask in masks]


def tune_thresholds(
    payments: DataFrame,
    memory: DetectorState,
    alarms_per_payment: float = 0.05,
    search_space: SearchSpace = SEARCH_SPACE,
    held_out: Column | None = None,
) -> DataFrame:
    """Return one row per rule with its tuned threshold (null if disabled) and evaluation metrics.

    History is replayed once for all candidates, and a local search then runs on the counts alone.
    Payments for which `held_out` is true are excluded from the search. The `held_out_` metrics are
    computed on that holdout set, and the others on the training set.
    """
    options_by_rule = _build_rule_options(search_space)
    payments = payments.withColumn(
        "held_out", lit(False) if held_out is None else held_out
    )
    options = [
        option
        for rule_options in options_by_rule
        for option in rule_options
        if option.bit
    ]
    train_result, held_out_result = _replay_options(payments, memory, options)
    splits = (~col("held_out"), col("held_out"))
    count_exprs = (
        count_if(split & condition)
        for split in splits
        for condition in (lit(True), is_anomaly())
    )
    n_payments, n_anomalies, n_held_out, held_out_anomalies = payments.agg(
        *count_exprs
    ).first()
    budget = int(alarms_per_payment * n_payments)
    best_config = _hill_climb(train_result, options_by_rule, budget)

    total_caught, *caught_per_rule = train_result.caught(
        [best_config, *([option] for option in best_config)]
    )
    (held_out_caught,) = held_out_result.caught([best_config])
    report = [
        {
            "alarm_type": option.alarm_type,
            "parameter": option.parameter,
            "default_threshold": float(getattr(DEFAULT_THRESHOLDS, option.parameter)),
            "enabled": option.threshold is not None,
            "threshold": option.threshold,
            "n_alarms": train_result.alarms([option]),
            "n_caught": n_caught,
            "total_alarms": train_result.alarms(best_config),
            "alarm_budget": budget,
            "total_caught": total_caught,
            "n_anomalies": n_anomalies,
            "held_out_alarms": held_out_result.alarms(best_config),
            "held_out_budget": int(alarms_per_payment * n_held_out),
            "held_out_caught": held_out_caught,
            "held_out_anomalies": held_out_anomalies,
        }
        for option, n_caught in zip(best_config, caught_per_rule)
    ]
    return payments.sparkSession.createDataFrame(report, _REPORT_SCHEMA)


def _build_rule_options(search_space: SearchSpace) -> list[list[_RuleOption]]:
    """Build the options for each rule; the first option disables the rule."""
    if sum(len(values) for _, values in search_space.values()) > 63:
        raise ValueError("at most 63 candidate thresholds can be searched at once")
    bits = (1 << position for position in range(63))
    return [
        [_RuleOption(name, field)]
        + [_RuleOption(name, field, float(value), next(bits)) for value in values]
        for name, (field, values) in search_space.items()
    ]


def _replay_options(
    payments: DataFrame, memory: DetectorState, options: Sequence[_RuleOption]
) -> list[_ReplayResult]:
    """Replay payments with every option and return the training and holdout results."""
    card_rules = {
        str(option.bit): replace(
            CARD_RULES[option.alarm_type](option.limits), details={}
        )
        for option in options
        if option.alarm_type in CARD_RULES
    }
    flags = Detector(card_rules).alarms(payments, memory)
    flags = flags.select(col("alarm_type").cast("bigint"), "payment_seq")
    for option in options:
        if option.alarm_type not in CARD_RULES:
            alarms = Detector.of([option.alarm_type], option.limits).alarms(
                payments, memory
            )
            flags = flags.union(alarms.select(lit(option.bit), "payment_seq"))
    labels = payments.select("seq", "held_out", is_anomaly().alias("is_anomaly"))
    flags = checkpointed(flags.toDF("bit", "seq").join(labels, "seq"))

    def summarize_flags(flags: DataFrame) -> _ReplayResult:
        anomalies = (
            flags.filter("is_anomaly").groupBy("seq").agg(bit_or("bit").alias("bits"))
        )
        counts_by_mask = checkpointed(anomalies.groupBy("bits").count())
        return _ReplayResult(
            dict(flags.groupBy("bit").count().collect()), counts_by_mask
        )

    return [
        summarize_flags(flags.filter(col("held_out") == is_held_out))
        for is_held_out in (False, True)
    ]


def _hill_climb(
    replay: _ReplayResult, options_by_rule: Sequence[_RuleConfig], budget: int
) -> _RuleConfig:
    """Hill-climb from all rules disabled to a local optimum within the alarm budget.

    Configurations are ranked by most anomalies caught, then by fewest alarms.
    """
    current = tuple(rule_options[0] for rule_options in options_by_rule)
    while True:
        within_budget = (
            config
            for config in _iter_neighbours(current, options_by_rule)
            if replay.alarms(config) <= budget
        )
        candidates = [current, *within_budget]
        scores = [
            (n_caught, -replay.alarms(config))
            for n_caught, config in zip(replay.caught(candidates), candidates)
        ]
        if max(scores) == scores[0]:
            return current
        current = candidates[scores.index(max(scores))]


def _iter_neighbours(
    current: _RuleConfig, options_by_rule: Sequence[_RuleConfig]
) -> Iterator[_RuleConfig]:
    """Yield configurations that differ from `current` in up to `_RULES_CHANGED_PER_MOVE` rules."""
    for rule_indices in combinations(
        range(len(options_by_rule)), min(_RULES_CHANGED_PER_MOVE, len(options_by_rule))
    ):
        yield from product(
            *(
                options_by_rule[i] if i in rule_indices else [option]
                for i, option in enumerate(current)
            )
        )
