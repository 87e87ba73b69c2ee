"""Models trained on trip data. Each query trains and applies one model; its module exposes the individual steps."""

from meterlake.models.anomalies import trip_anomaly_scores
from meterlake.models.duration import trip_duration_prediction
from meterlake.models.forecast import zone_demand_forecast
from meterlake.models.rule_suggestions import quality_rule_suggestions
from meterlake.models.tariff import monthly_fare_regression
from meterlake.models.tips import tip_likelihood_model
from meterlake.models.zone_profiles import zone_profile_clusters

__all__ = [
    "monthly_fare_regression",
    "quality_rule_suggestions",
    "tip_likelihood_model",
    "trip_anomaly_scores",
    "trip_duration_prediction",
    "zone_demand_forecast",
    "zone_profile_clusters",
]
