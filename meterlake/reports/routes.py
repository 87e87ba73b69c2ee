"""Route reports: borough-to-borough flows, top routes and zone PageRank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.operators.ordered import top_n_per_group
from meterlake.operators.page_rank import page_rank
from meterlake.sources.dataset import taxi_zones, read_valid_trips
from meterlake.trips import MONTH, ROUTE
from meterlake.zones import borough_lookup, with_borough


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trip count, share of trips and average amount for each pickup and dropoff borough pair."""
    return borough_flows(
        read_valid_trips(spark, data_dir, *ROUTE), taxi_zones(spark, data_dir)
    )


def monthly_top_routes(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each month's top ``size`` routes by trip count, with zone names and average amount."""
    return top_routes(
        read_valid_trips(spark, data_dir, *ROUTE), taxi_zones(spark, data_dir), size
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank, which estimates the long-run distribution of cabs from the observed trips."""
    return flow_rank(read_valid_trips(spark, data_dir, *ROUTE))


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by month, pickup borough and dropoff borough. Unknown zones are grouped under ``'Unknown'``."""
    boroughs = borough_lookup(zones)
    enriched = with_borough(trips, boroughs, "pulocationid", "pickup_borough")
    enriched = with_borough(enriched, boroughs, "dolocationid", "dropoff_borough")
    group_keys = [*MONTH, "pickup_borough", "dropoff_borough"]
    month_share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(*MONTH)
    )
    return (
        enriched.groupBy(group_keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("total_amount").alias("average_total_amount"),
        )
        .select(
            *group_keys,
            "trip_count",
            month_share.alias("month_share"),
            "average_total_amount"
        )
    )


def top_routes(trips: DataFrame, zones: DataFrame, size: int) -> DataFrame:
    """Rank routes by trip count per month, breaking ties by zone ID. Zone names are joined after the top-N filter."""
    route_stats = (
        filter_trips_with_route(trips)
        .groupBy(*MONTH, *ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("total_amount").alias("average_total_amount"),
        )
    )
    return (
        top_n_per_group(route_stats, MONTH, [F.desc("trip_count"), *ROUTE], size)
        .withColumnRenamed("rank", "route_rank")
        .join(
            zones.selectExpr("locationid AS pulocationid", "zone_name AS pickup_zone"),
            "pulocationid",
            "left",
        )
        .join(
            zones.selectExpr("locationid AS dolocationid", "zone_name AS dropoff_zone"),
            "dolocationid",
            "left",
        )
        .select(
            *MONTH,
            "route_rank",
            *ROUTE,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            "average_total_amount"
        )
    )


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute zone PageRank. Trips are scanned once and aggregated into one edge per route, weighted by trip count."""
    edges = filter_trips_with_route(trips).selectExpr(
        "pulocationid AS source", "dolocationid AS target", "1 AS weight"
    )
    column_mapping = {
        "node": "locationid",
        "weight_out": "trips_out",
        "weight_in": "trips_in",
    }
    return page_rank(edges, damping).withColumnsRenamed(column_mapping)


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zones."""
    return trips.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
