"""Match external alarms to payments on the same card that are less than a second apart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from cardwatch.functions.numbers import floor_div
from cardwatch.functions.times import SECOND

# Maximum time difference between a matching alarm and payment, in microseconds.
MATCH_TOLERANCE = SECOND - 1

# Many alarms may share one card and time, so the join key is salted with `_lane` to avoid skew.
_ALARM_JOIN_KEYS = ["card_id", "alarm_time", "_lane"]
_SALTS_PER_PARTITION = 8


def _find_candidates(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    """Return `n_candidates` and the first-arriving `payment` for each matched alarm join key.

    A range join would pair every alarm with every duplicate of a resent payment. Instead, time is
    split into buckets as wide as the match range, so each range covers the end of one bucket and
    the start of the next. Running aggregates at the two range bounds summarize those two parts.
    Bucket size is bounded because payments are pre-aggregated to at most one row per microsecond.
    """
    bucket = floor_div(col("micros"), 2 * MATCH_TOLERANCE)
    centre = unix_micros("alarm_time")
    range_bounds = (
        alarms.select(_ALARM_JOIN_KEYS)
        .distinct()
        .withColumn(
            "micros", explode(array(centre - MATCH_TOLERANCE, centre + MATCH_TOLERANCE))
        )
        .withColumn("bucket", bucket)
    )
    payments_by_ts = (
        payments.groupBy("card_id", "ts")
        .agg(
            count("*").alias("n"),
            F.min("seq").alias("seq"),
            min_by("value", "seq").alias("value"),
        )
        .withColumn("micros", unix_micros("ts"))
        .withColumn("bucket", bucket)
        .join(range_bounds, ["card_id", "bucket"], "semi")
    )

    def aggregate_in_range(agg_expr: Column) -> Column:
        bucket_window = Window.partitionBy("card_id", "bucket")
        to_upper_bound = agg_expr.over(bucket_window.orderBy("micros"))
        from_lower_bound = agg_expr.over(bucket_window.orderBy(desc("micros")))
        return when(col("micros") > centre, to_upper_bound).otherwise(from_lower_bound)

    partial_aggs = range_bounds.unionByName(
        payments_by_ts, allowMissingColumns=True
    ).select(
        *_ALARM_JOIN_KEYS,
        aggregate_in_range(F.sum("n")).alias("n"),
        aggregate_in_range(min_by(struct("seq", "ts", "value"), "seq")).alias(
            "payment"
        ),
    )
    return (
        partial_aggs.dropna(subset=["alarm_time", "n"])
        .groupBy(_ALARM_JOIN_KEYS)
        .agg(F.sum("n").alias("n_candidates"), F.min("payment").alias("payment"))
    )


def _join_candidates(
    alarms: DataFrame, payments: DataFrame, how: str = "inner"
) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * int(
        alarms.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_alarms = alarms.withColumn(
        "_lane", pmod(xxhash64("alarm_seq"), lit(n_salts))
    )
    return salted_alarms.join(
        _find_candidates(salted_alarms, payments), _ALARM_JOIN_KEYS, how
    )


def matched_alarms(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    """Return matched alarms with the `seq`, `ts` and `value` of their first match by arrival."""
    matched = _join_candidates(alarms, payments)
    return matched.select(*alarms.columns, "n_candidates", "payment.*")


def unmatched_alarms(alarms: DataFrame, payments: DataFrame) -> DataFrame:
    return _join_candidates(alarms, payments, "anti").select(alarms.columns)


def build_alarm_timeline(payments: DataFrame, alarms: DataFrame) -> DataFrame:
    """Return every payment with a summary of its matched alarms.

    Each alarm is assigned to its first match by arrival order, not the nearest in time.
    """
    counts_by_type = alarms.groupBy("card_id", "alarm_time", "alarm_type").agg(
        count("*").alias("n_alarms"), F.max("alarm_seq").alias("alarm_seq")
    )
    alarms_by_payment = (
        _join_candidates(counts_by_type, payments)
        .groupBy(col("payment.seq").alias("seq"))
        .agg(
            F.sum("n_alarms").alias("n_alarms"),
            max_by("alarm_type", "alarm_seq").alias("alarm_type"),
            sort_array(collect_set("alarm_type")).alias("alarm_types"),
        )
    )
    return payments.join(alarms_by_payment, "seq", "left").select(
        "seq",
        "card_id",
        "ts",
        isnotnull("n_alarms").cast("int").alias("flag"),
        zeroifnull("n_alarms").alias("n_alarms"),
        "alarm_type",
        coalesce("alarm_types", array()).alias("alarm_types"),
    )
