"""Compute anomaly scores for valid trips to detect data errors that fixed quality rules miss.

Each signal compares one log-scaled trip metric with its peer group: distance with trips on the same route, duration
and fare with trips of a similar distance, and total with trips of a similar fare. Baselines use medians and quartiles,
so they are robust to the outliers being detected. Non-finite values cannot be placed on that scale and are reported
as a separate signal.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.hashing import row_hash
from meterlake.functions.numbers import finite_or_null, is_finite
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import exact_quantiles
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import ROUTE, TRIP_KEY, duration_seconds


class Signal(NamedTuple):
    """A metric, as a SQL expression over log-scaled trip features, and the columns that define its peer group."""

    figure: str
    peers: tuple[str, ...]


SIGNALS = {
    "distance": Signal("log_miles", ROUTE),
    "duration": Signal("log_seconds", ("miles_band", "part_of_day")),
    "fare": Signal("log_fare", ("miles_band", "ratecodeid")),
    "total": Signal("log_total - log_fare", ("fare_band", "payment_type")),
}
RAW_COLUMNS = (*ROUTE, "trip_distance", "fare_amount", "ratecodeid", "payment_type")

# Metrics are quantized in steps of about 2%. The logarithm of a double is bounded, which bounds each histogram's size.
STEPS_PER_UNIT = 50

# Signal name and score for a NaN or infinite distance or amount. The score exceeds any possible deviation.
NOT_FINITE = "not_finite"
NOT_FINITE_SCORE = 100_000.0

# Minimum spread, so differences under about 10% are never anomalous, even in a flat-fare peer group.
MIN_SPREAD_STEPS = 5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trip with its ``anomaly_score``, dominant signal and per-signal deviations."""
    trips = read_valid_trips(spark, data_dir, *RAW_COLUMNS)
    return score_trips(trips, fit_baselines(trips))


def fit_baselines(trips: DataFrame, min_peers: int = 20) -> Lookup:
    """Compute each signal's ``median`` and ``spread`` per peer group with at least ``min_peers`` trips.

    Rows with null ``peers`` hold the global baseline over all trips.
    """
    stack_args = ", ".join(f"'{name}', {name}_peers, {name}_steps" for name in SIGNALS)
    histogram = (
        _with_signal_features(trips)
        .selectExpr(f"stack({len(SIGNALS)}, {stack_args}) AS (signal, peers, steps)")
        .groupBy("signal", "peers", "steps")
        .count()
        .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
    )
    quartiles = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
    spread = F.expr(f"greatest((q3 - q1) / {_IQR_PER_STDDEV}D, {MIN_SPREAD_STEPS}D)")
    return Lookup.of(
        exact_quantiles(
            histogram, ["signal", "peers"], "steps", quartiles, weight="count"
        )
        .where(F.col("peers").isNull() | (F.col("value_count") >= min_peers))
        .select("signal", "peers", "median", spread.alias("spread"))
    )


def score_trips(trips: DataFrame, baselines: Lookup) -> DataFrame:
    """Score each trip by its largest absolute robust z-score across signals. A score of 6 rarely occurs by chance.

    Trips with too few peers fall back to the global baseline. Signals with a null metric are ignored.
    """
    fallbacks = {
        row.signal: row
        for row in baselines.rows.where(F.col("peers").isNull()).head(len(SIGNALS))
    }
    scored = _with_signal_features(trips)
    for name in SIGNALS:
        median, spread = (
            (fallbacks[name].median, fallbacks[name].spread)
            if name in fallbacks
            else (None, None)
        )
        columns = {f"{name}_peers": "peers", "median": "median", "spread": "spread"}
        peer_baselines = baselines.where(F.col("signal") == name).select(**columns)
        z_score = (
            F.col(f"{name}_steps") - F.coalesce("median", F.lit(median))
        ) / F.coalesce("spread", F.lit(spread))
        scored = peer_baselines.join_to(scored, [f"{name}_peers"]).withColumn(
            f"{name}_deviation", z_score
        )
        scored = scored.drop("median", "spread")
    scores = {name: f"abs({name}_deviation)" for name in SIGNALS}
    scores[NOT_FINITE] = f"if({NOT_FINITE}, {NOT_FINITE_SCORE}D, NULL)"
    scored = scored.withColumn(
        NOT_FINITE,
        ~F.least(*map(is_finite, ("trip_distance", "fare_amount", "total_amount"))),
    )
    when_clauses = " ".join(
        f"WHEN {score} THEN '{name}'" for name, score in scores.items()
    )
    return scored.withColumn(
        "anomaly_score", F.expr(f"greatest({', '.join(scores.values())})")
    ).selectExpr(
        *TRIP_KEY,
        "trip_distance",
        "fare_amount",
        "total_amount",
        "anomaly_score",
        f"CASE anomaly_score {when_clauses} END AS main_signal",
        *(f"{name}_deviation" for name in SIGNALS),
    )


def _with_signal_features(trips: DataFrame) -> DataFrame:
    """Add each signal's quantized metric and peer group hash."""
    log_features = {
        "log_miles": _signed_log(finite_or_null("trip_distance"), 0.1),
        "log_seconds": F.log(duration_seconds() + 30),
        "log_fare": _signed_log(finite_or_null("fare_amount"), 1),
        "log_total": _signed_log(finite_or_null("total_amount"), 1),
    }
    buckets = {
        "miles_band": F.expr("floor(log_miles * 5)"),
        "fare_band": F.expr("floor(log_fare * 5)"),
        "part_of_day": F.expr("hour(pickup_datetime) div 3"),
    }
    signal_columns = {}
    for name, signal in SIGNALS.items():
        signal_columns[f"{name}_steps"] = F.expr(
            f"rint(({signal.figure}) * {STEPS_PER_UNIT})"
        )
        signal_columns[f"{name}_peers"] = row_hash(*signal.peers)
    return (
        trips.withColumns(log_features).withColumns(buckets).withColumns(signal_columns)
    )


def _signed_log(value: Column, offset: float) -> Column:
    """Return ``ln(value + offset)``, reflected about ``ln(offset)`` for negative values so they show as outliers."""
    return F.signum(value) * (
        F.log(F.abs(value) + offset) - math.log(offset)
    ) + math.log(offset)
