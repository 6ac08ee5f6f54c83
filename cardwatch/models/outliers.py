"""Unsupervised outlier scoring for payments.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): build a
histogram for each feature, then sum the negative log relative frequencies of the payment's bins.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    from_json,
    least,
    lit,
    log2,
    posexplode,
    signum,
    struct,
    transform,
    zeroifnull,
)

from cardwatch.operators import running
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.folders import checkpointed

# The features to score, each with the scale below which its values are treated as near zero.
_SIGNAL_UNITS = {
    "amount": 100.0,
    "ratio_to_recent": 0.1,
    "gap_sec": 1.0,
    "recent_span_sec": 3600.0,
    "kmh": 100.0,
    "user_kmh": 100.0,
}
_BINS_PER_DOUBLING = 2
_BINS_PER_SIGN = 64
_N_BINS = 2 * _BINS_PER_SIGN + 2


def outlier_scores(features: DataFrame, top_percent: int = 1) -> DataFrame:
    """Compute `score` and flag the highest `top_percent` as `is_top`; earlier payments win ties."""
    signals = array(*(col(name) / unit for name, unit in _SIGNAL_UNITS.items()))
    bins = transform(signals, _bin_index).alias("bins")
    binned = checkpointed(features.select("seq", "card_id", bins))
    # Safe to collect: at most `_N_BINS` rows per signal.
    histogram = (
        binned.select(posexplode("bins")).groupBy("pos", "col").count().collect()
    )
    n_payments = sum(count for signal, _, count in histogram if signal == 0)
    surprisal = [[0.0] * _N_BINS for _ in _SIGNAL_UNITS]
    for signal, bin_index, count in histogram:
        surprisal[signal][bin_index] = math.log(n_payments / count)

    lookup_table = from_json(lit(str(surprisal)), "ARRAY<ARRAY<DOUBLE>>")
    score = sum(
        lookup_table[signal][col("bins")[signal]] for signal in range(len(surprisal))
    )
    scored = binned.select("seq", "card_id", score.alias("score"))
    return _with_top_flag(scored, math.ceil(n_payments * top_percent / 100))


def _bin_index(signal: Column) -> Column:
    """Assign a bin on a log scale that is symmetric around zero. Bin 0 is reserved for nulls."""
    offset = least(
        ceil(log2(1 + F.abs(signal)) * _BINS_PER_DOUBLING), lit(_BINS_PER_SIGN)
    )
    return zeroifnull((signum(signal) * offset).cast("int") + _BINS_PER_SIGN + 1)


def _with_top_flag(scored: DataFrame, n_top: int) -> DataFrame:
    """Flag the top `n_top` rows using one global timeline, which is segmented like any hot key."""
    keyed = scored.withColumns({"all": lit(0), "rank": struct(-col("score"), "seq")})
    ranked = Timelines.of(keyed, "all", "rank").scan({"n_higher": running.count()}).rows
    return ranked.select(*scored.columns, (col("n_higher") < n_top).alias("is_top"))
