"""Model tests on held-out trips and on synthetic trips with known expected results."""

import random
from datetime import date, datetime
from math import inf, isfinite, nan

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake import models
from meterlake.models import anomalies
from meterlake.models.duration import predict_durations, train_duration_model
from meterlake.models.forecast import fit_weekly_rates
from meterlake.models.holdout import area_under_roc
from meterlake.models.rule_suggestions import suggest_rules, evaluate_rules
from meterlake.models.tariff import fit_monthly_tariff
from meterlake.models.tips import score_tips, train_tip_model
from meterlake.models.zone_profiles import cluster_profiles, mean_profiles
from meterlake.operators.lookup import Lookup
from meterlake.sources.dataset import JULY, MAY, read_valid_trips
from meterlake.sources.tables import Table
from meterlake.trips import YELLOW_SPEC
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    make_raw_trips_df,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
)

SCALES = ["sf0.001", "sf0.01"]
DURATION_TRIPS_SQL = "FROM valid_trips WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
CARD_TRIPS_SQL = "FROM valid_trips WHERE payment_type = 1 AND isfinite(tip_amount)"
TEST_SPLIT_PREDICATE = "pickup_datetime >= '2023-05-01'"
MODEL_INPUT_COLUMNS = "pickup_datetime, pulocationid, dolocationid, trip_distance"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_tariff_fit_recovers_known_coefficients_and_is_null_when_collinear(spark):
    def make_metered_trip(month: int, miles: float, minutes: int) -> dict:
        fare = 3 + 2.5 * miles + 0.4 * minutes
        return make_trip(
            datetime(2023, month, 9),
            minutes * 60,
            trip_distance=miles,
            fare_amount=fare,
        )

    trips = [make_metered_trip(1, 0.1 + n % 7, 1 + n % 11) for n in range(100)]
    trips += [make_metered_trip(2, 0.3 * n, n) for n in range(1, 101)] + [
        make_metered_trip(3, 0.7, n) for n in range(1, 101)
    ]
    trips += [make_metered_trip(4, 0.1 + n % 7, 1 + n % 11) for n in range(99)]
    tariff_df = fit_monthly_tariff(
        YELLOW_SPEC.passing(
            make_raw_trips_df(spark, trips),
            "ratecodeid",
            "trip_distance",
            "fare_amount",
        )
    )
    null_fit = (None,) * 4
    expected = [
        (2023, 1, 100, 3.0, 2.5, 0.4, 0.0),
        (2023, 2, 100, *null_fit),
        (2023, 3, 100, *null_fit),
    ]
    assert_same_rows(collect_sorted_rows(tariff_df), expected)


@pytest.mark.parametrize("tables", [*SCALES, "awkward"])
def test_duration_model_scores_all_holdout_trips_and_beats_median_baseline(
    spark, folder_of, tables
):
    data_dir = folder_of(tables)
    result = collect_sorted_rows(models.trip_duration_prediction(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result],
        fetch_sql_rows(
            data_dir,
            f"SELECT {MODEL_INPUT_COLUMNS}, seconds {DURATION_TRIPS_SQL} AND {TEST_SPLIT_PREDICATE}",
        ),
    )
    assert all(isfinite(predicted) and predicted > 0 for *_, predicted in result)
    if tables in SCALES:
        [(median,)] = fetch_sql_rows(
            data_dir,
            f"SELECT median(seconds) {DURATION_TRIPS_SQL} AND NOT {TEST_SPLIT_PREDICATE}",
        )
        total_abs_error = sum(
            abs(actual - predicted) for *_, actual, predicted in result
        )
        assert total_abs_error <= 0.4 * sum(
            abs(actual - median) for *_, actual, _ in result
        )


@pytest.mark.parametrize("tables", [*SCALES, "awkward"])
def test_tip_model_returns_calibrated_probabilities_for_all_holdout_card_trips(
    spark, folder_of, tables
):
    data_dir = folder_of(tables)
    result = models.tip_likelihood_model(spark, data_dir)
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT vendor_id, {MODEL_INPUT_COLUMNS}, tip_amount > 0 {CARD_TRIPS_SQL} AND {TEST_SPLIT_PREDICATE}",
    )
    assert_same_rows(collect_sorted_rows(result.drop("tip_probability")), expected)
    scored_pdf = to_pandas(result)
    assert scored_pdf.tip_probability.between(0, 1).all()
    if tables in SCALES:
        assert area_under_roc(result, "tip_probability", "tipped") >= 0.75
        assert abs(scored_pdf.tip_probability.mean() - scored_pdf.tipped.mean()) <= 0.04


@pytest.mark.parametrize(
    "query", [models.trip_duration_prediction, models.tip_likelihood_model]
)
@pytest.mark.parametrize("year", [2020, 2023])
def test_models_handle_empty_and_constant_training_data(spark, folder_of, query, year):
    predictions = [
        row[-1]
        for row in collect_sorted_rows(query(spark, folder_of("spotless"), year))
    ]
    expected = (
        900
        if query is models.trip_duration_prediction
        else {2020: 0.5, 2023: 1.0}[year]
    )
    assert predictions and predictions == pytest.approx([expected] * len(predictions))


def make_trips_varying_columns(spark, **columns: list):
    """Build a DataFrame of model inputs for synthetic trips that differ only in the given columns."""
    [row_count] = set(map(len, columns.values()))
    defaults = {
        "vendor_id": 2,
        "pickup_datetime": NOON,
        "pulocationid": 1,
        "dolocationid": 1,
        "trip_distance": 2.5,
    }
    return make_df(
        spark,
        **{name: [value] * row_count for name, value in defaults.items()} | columns,
    )


def test_duration_model_fits_per_zone_effects_and_applies_none_to_unseen_zones(spark):
    trips_df = make_trips_varying_columns(
        spark, pulocationid=[231, 999] * 2000, actual_seconds=[400, 3600] * 2000
    )
    predictions_df = predict_durations(
        train_duration_model(trips_df),
        make_trips_varying_columns(spark, pulocationid=[231, 615, 999]),
    )
    assert [
        seconds
        for (seconds,) in collect_sorted_rows(predictions_df, "predicted_seconds")
    ] == pytest.approx([400, 1200, 3600], 0.01)


def test_tip_model_gives_duplicate_rows_full_weight(spark):
    zone_lookup = Lookup.of(
        make_df(spark, locationid=[1], borough=["North"], service_zone=["Core"])
    )
    trips_df = make_trips_varying_columns(spark, tipped=[True] * 100 + [False] * 300)
    assert score_tips(
        train_tip_model(trips_df, zone_lookup), trips_df, zone_lookup
    ).first().tip_probability == pytest.approx(0.25, 0.01)


def test_forecast_does_not_cap_peak_hour_counts(spark):
    trips_df = make_trips_varying_columns(
        spark, pickup_datetime=[datetime(2023, 2, 1, 9)] * 400
    )
    rates_df = fit_weekly_rates(trips_df, date(2023, 2, 1), date(2023, 2, 28))
    assert rates_df.agg(F.sum("rate")).first()[0] == pytest.approx(100)


def test_tip_model_saves_borough_effects_and_evaluation(spark, folder_of, tmp_path):
    scored_df = models.tip_likelihood_model(
        spark, folder_of("sf0.01"), model_folder=str(tmp_path)
    )
    effects_df, evaluation_df = (
        Table(spark, str(tmp_path / name)).read() for name in ("effects", "evaluation")
    )
    assert_same_rows(
        collect_sorted_rows(evaluation_df),
        [(area_under_roc(scored_df, "tip_probability", "tipped"),)],
    )
    training_zones_sql = (
        f"SELECT pulocationid {CARD_TRIPS_SQL} AND NOT {TEST_SPLIT_PREDICATE}"
    )
    boroughs_sql = f"SELECT DISTINCT borough FROM taxi_zones WHERE borough IS NOT NULL AND locationid IN ({training_zones_sql})"
    levels = collect_sorted_rows(effects_df.where("term = 'pickup_borough'"), "level")
    assert set(levels) >= set(fetch_sql_rows(folder_of("sf0.01"), boroughs_sql))


def test_area_under_roc_counts_ties_as_half(spark):
    rng = random.Random(1)
    scores = [rng.randrange(40) / 40 for _ in range(300)]
    labels = [rng.random() < score for score in scores]
    samples = list(zip(scores, labels))
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, a_label in samples
        for b, b_label in samples
        if a_label > b_label
    ]
    assert area_under_roc(
        make_df(spark, p=scores, hit=labels), "p", "hit"
    ) == pytest.approx(sum(pair_scores) / len(pair_scores))
    assert area_under_roc(make_df(spark, p=[0.5], hit=[True]), "p", "hit") is None


@pytest.mark.parametrize("scale", SCALES)
def test_zone_clusters_explain_profile_variance(spark, folder_of, scale):
    zones = (
        to_pandas(models.zone_profile_clusters(spark, folder_of(scale)))
        .set_index("pulocationid")
        .sort_index()
    )
    pickups = pd.DataFrame(
        fetch_sql_rows(
            folder_of(scale), "SELECT pulocationid, pickup_hour FROM valid_trips"
        )
    )
    counts = pd.crosstab(pickups[0], pickups[1]).loc[lambda pdf: pdf.sum(axis=1) >= 24]
    assert list(zones.trip_count.items()) == list(counts.sum(axis=1).items())
    assert list(zones.peak_hour) == list(counts.idxmax(axis=1))
    assert set(zones.cluster_id) == {0, 1, 2, 3}
    profiles = counts.div(counts.sum(axis=1), axis=0)
    squared_residuals = (
        profiles - profiles.groupby(zones.cluster_id.to_numpy()).transform("mean")
    ) ** 2
    assert (
        squared_residuals.to_numpy().sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("shares", [[0.5], [0.0, 1.0], [0.0, 1e-9, 2e-9, 1.0]])
def test_up_to_k_distinct_profiles_form_separate_clusters(spark, shares):
    clustered_df = cluster_profiles(
        make_df(spark, profile=[[share, 1 - share] for share in shares * 5]), clusters=4
    )
    first_hour_df = mean_profiles(clustered_df).where("pickup_hour = 0")
    assert_same_rows(
        collect_sorted_rows(first_hour_df, "share", "zone_count"),
        [(share, 5) for share in shares],
    )


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_forecast_covers_may_and_beats_mean_baseline(spark, folder_of, scale):
    data_dir = folder_of(scale)
    result = models.zone_demand_forecast(spark, data_dir)
    trips_2023_sql = (
        "FROM valid_trips WHERE pulocationid IS NOT NULL AND pickup_year = 2023"
    )
    baseline_rates = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT pulocationid, count(*) / 2880 {trips_2023_sql} AND pickup_month < 5 GROUP BY 1",
        )
    )
    hour_start_sql = "date_trunc('hour', pickup_datetime)"
    may_counts_sql = f"SELECT pulocationid, {hour_start_sql}, count(*) {trips_2023_sql} AND pickup_month = 5 GROUP BY ALL"
    nonzero_hours_df = result.where("actual_trips > 0").drop("forecast_trips")
    assert_same_rows(
        collect_sorted_rows(nonzero_hours_df),
        [
            row
            for row in fetch_sql_rows(data_dir, may_counts_sql)
            if row[0] in baseline_rates
        ],
    )

    hourly_pdf = to_pandas(result)
    assert hourly_pdf.groupby(
        "pulocationid"
    ).hour_start.nunique().to_dict() == dict.fromkeys(baseline_rates, 744)
    assert (
        len(hourly_pdf) == 744 * len(baseline_rates)
        and hourly_pdf.forecast_trips.between(0, 1e9).all()
    )
    baseline_sse = (
        (hourly_pdf.actual_trips - hourly_pdf.pulocationid.map(baseline_rates)) ** 2
    ).sum()
    assert (
        (hourly_pdf.actual_trips - hourly_pdf.forecast_trips) ** 2
    ).sum() <= 0.4 * baseline_sse + 0.7 * hourly_pdf.actual_trips.sum()


def test_forecast_ignores_trips_outside_training_window(spark, folder_of):
    trips_df = read_valid_trips(spark, folder_of("awkward"), "pulocationid")
    date_range = (date(2023, 1, 1), date(2023, 4, 30))
    train_df = trips_df.where(F.to_date("pickup_datetime").between(*date_range))
    assert_same_rows(
        collect_sorted_rows(fit_weekly_rates(trips_df, *date_range)),
        collect_sorted_rows(fit_weekly_rates(train_df, *date_range)),
    )


def test_anomaly_scores_detect_faults_injected_into_holdout_trips(spark, folder_of):
    trips_df = read_valid_trips(spark, folder_of("sf0.01"), *anomalies.RAW_COLUMNS)
    baselines = anomalies.fit_baselines(trips_df.where("pickup_month != 5"))
    holdout_df = trips_df.where(
        "pickup_month = 5 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0"
    )
    # Synthetic faults, keyed by the signal that should detect them.
    faults = {
        "distance": {"trip_distance": F.col("trip_distance") + 5_000},
        "duration": {"dropoff_datetime": F.expr("pickup_datetime + INTERVAL 23 HOURS")},
        "fare": {
            "fare_amount": F.col("fare_amount") * 10,
            "total_amount": F.col("total_amount") * 10,
        },
        "total": {"total_amount": F.col("total_amount") * 10},
    }

    def compute_anomaly_rate(df, column: str) -> float:
        return (
            anomalies.score_trips(df, baselines)
            .agg(F.avg((F.col(column) > 6).cast("int")))
            .first()[0]
        )

    assert compute_anomaly_rate(holdout_df, "anomaly_score") < 0.01
    for signal, fault in faults.items():
        assert (
            compute_anomaly_rate(holdout_df.withColumns(fault), f"{signal}_deviation")
            > 0.9
        )
    for miles in (-500.0, nan, -inf):
        assert (
            compute_anomaly_rate(
                holdout_df.withColumn("trip_distance", F.lit(miles)), "anomaly_score"
            )
            == 1
        )

    outlier_df, larger_outlier_df = (
        anomalies.score_trips(
            holdout_df.withColumn("trip_distance", F.lit(x)), baselines
        )
        for x in (1e20, 1e300)
    )
    assert max(collect_sorted_rows(outlier_df, "distance_deviation")) < max(
        collect_sorted_rows(larger_outlier_df, "distance_deviation")
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_valid_trip_gets_a_finite_anomaly_score(spark, folder_of, tables):
    scores = collect_sorted_rows(
        models.trip_anomaly_scores(spark, folder_of(tables)),
        "anomaly_score",
        "main_signal",
    )
    assert [(len(scores),)] == fetch_sql_rows(
        folder_of(tables), "SELECT count(*) FROM valid_trips"
    )
    assert all(
        isfinite(score) and signal in (*anomalies.SIGNALS, anomalies.NOT_FINITE)
        for score, signal in scores
    )


def test_suggested_rules_pass_on_same_distribution_and_detect_drift(spark):
    def make_sample_df(seed: int):
        return spark.range(4_000).selectExpr(
            f"""if(rand({seed}) < 0.7, 'N', "it's") AS flag""",
            f"1 + 50 * rand({seed + 1}) AS fare",
            "fare + 3 AS total",
            "if(id % 10 = 0, NULL, 1 + id % 4) AS heads",
            "if(id % 10 = 0, NULL, 2.75D) AS surcharge",
        )

    drifted_df = make_sample_df(30).selectExpr(
        "'X' AS flag",
        "fare * 100 AS fare",
        "total",
        "heads - 1 AS heads",
        "2.75D AS surcharge",
    )
    evaluation_df = evaluate_rules(
        suggest_rules(make_sample_df(10)),
        {"alike": make_sample_df(20), "changed": drifted_df},
    )
    expected_failures = [
        "fare_exceeds_total",
        "fare_out_of_range",
        "heads_not_positive",
        "surcharge_null_unlike_heads",
    ]
    expected_failures += ["unknown_flag", "unknown_heads"]
    assert collect_sorted_rows(
        evaluation_df.where("NOT holds"), "source_table", "reason"
    ) == [("changed", reason) for reason in expected_failures]


def test_allowed_value_rules_detect_unseen_codes_regardless_of_cardinality_or_length(
    spark,
):
    df = spark.range(9_000).selectExpr(
        "2 + 2 * (id % 300) AS zone", "repeat('long name ', 9) || (id % 40) AS depot"
    )
    drifted_df = df.selectExpr("zone - 1 AS zone", "depot || '0' AS depot")
    suggestions = suggest_rules(df)
    failures_df = evaluate_rules(
        suggestions, {"alike": df, "changed": drifted_df}
    ).where("NOT holds")
    assert collect_sorted_rows(failures_df, "source_table", "reason") == [
        ("changed", "unknown_depot"),
        ("changed", "unknown_zone"),
    ]
    assert collect_sorted_rows(
        suggestions.codes.rows.groupBy("column_name").count()
    ) == [("depot", 40), ("zone", 300)]


def test_suggested_rules_flag_only_known_drift_in_may_and_july(spark, folder_of):
    # The May revision backfills passenger counts but not the columns that were null with them. July has zero-passenger trips.
    null_correlated_columns = (
        "airport_fee",
        "congestion_surcharge",
        "ratecodeid",
        "store_and_fwd_flag",
    )
    expected = [
        (MAY, f"{column}_null_unlike_passenger_count")
        for column in null_correlated_columns
    ]
    expected += [(JULY, "passenger_count_not_positive")]
    rule_results = collect_sorted_rows(
        models.quality_rule_suggestions(spark, folder_of("sf0.1")),
        "source_table",
        "reason",
        "holds",
    )
    assert [
        (table, reason) for table, reason, passed in rule_results if not passed
    ] == expected
    assert {"unknown_pulocationid", "unknown_dolocationid"} <= {
        reason for _, reason, _ in rule_results
    }


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_suggested_rules_are_evaluated_on_every_row_of_every_file(
    spark, folder_of, tables
):
    evaluation_df = models.quality_rule_suggestions(spark, folder_of(tables))
    row_counts = fetch_sql_rows(
        folder_of(tables),
        "SELECT source_table, count(*) FROM landed_files GROUP BY ALL",
    )
    assert_same_rows(
        collect_sorted_rows(
            evaluation_df.select("source_table", "row_count").distinct()
        ),
        row_counts,
    )
