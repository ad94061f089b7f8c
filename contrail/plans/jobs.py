"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``flights.parquet`` (raw flight records), ``flight_lines.parquet``
(raw CSV lines) and ``airports.parquet`` (the airport list).  Every job reads
what it needs from there and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import (
    audits,
    cancellations,
    comparison,
    custom,
    distances,
    estimates,
    keys,
    models,
    network,
    penalty,
    punctuality,
    quality,
    routes,
    sampling,
    service,
)
from contrail.plans import bundle, ingest, refresh
from contrail.session import fresh_dir, work_dir
from contrail.sources import airports as airport_source
from contrail.sources import flights as flight_source
from contrail.sources import lines as line_source
from contrail.sources import reports as report_files


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_source.read_flight_table(spark, f"{tables_dir}/flights.parquet")


def typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_source.type_flights(raw_flights(spark, tables_dir))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = airport_source.read_airport_table(spark, f"{tables_dir}/airports.parquet")
    return airport_source.load_airports(table)


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_source.read_flight_lines_table(spark, f"{tables_dir}/flight_lines.parquet")


def monthly_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_flights_monthly(typed_flights(spark, tables_dir))


def daily_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.cancelled_pct_daily(typed_flights(spark, tables_dir))


def weekly_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_penalty_weekly(typed_flights(spark, tables_dir))


# Loading and parsing


def load_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed flights table, written with its quarantine and read back."""
    return ingest.ingest_flights(raw_flights(spark, tables_dir), fresh_dir(spark, "ingest"))[0]


def load_flights_year_range(spark: SparkSession, tables_dir: str, first_year: int = 1994,
                            last_year: int = 2008) -> DataFrame:
    raw = flight_source.select_file_years(raw_flights(spark, tables_dir), first_year, last_year)
    return flight_source.load_flights(raw)


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_source.parse_flight_lines(flight_lines(spark, tables_dir))


def split_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_source.split_flight_lines(flight_lines(spark, tables_dir))


def load_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airports(spark, tables_dir)


def flight_derived_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.flight_derived_keys(typed_flights(spark, tables_dir))


# Data quality


def validate_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_flights(raw_flights(spark, tables_dir))


def quarantine_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written beside the typed flights table."""
    return ingest.ingest_flights(raw_flights(spark, tables_dir), fresh_dir(spark, "ingest"))[1]


def flight_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flight_load_reconciliation(raw_flights(spark, tables_dir), fresh_dir(spark, "ingest"))


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_flight_rows(raw_flights(spark, tables_dir))


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_file_rows(raw_flights(spark, tables_dir))


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = airport_source.read_airport_table(spark, f"{tables_dir}/airports.parquet")
    return quality.unknown_airport_codes(raw_flights(spark, tables_dir), table)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(raw_flights(spark, tables_dir))


# Cancellations


def cancelled_pct_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_cancellations(spark, tables_dir)


def cancelled_pct_daily_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return cancellations.cancelled_pct_daily_preview(daily_cancellations(spark, tables_dir), n)


def distinct_flight_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.distinct_flight_years(daily_cancellations(spark, tables_dir))


def cancelled_pct_monthly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.cancelled_pct_monthly_distribution(daily_cancellations(spark, tables_dir))


def weather_cancelled_pct_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.weather_cancelled_pct_weekly(typed_flights(spark, tables_dir))


def weather_cancelled_pct_weekly_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.weather_cancelled_pct_weekly(
        typed_flights(spark, tables_dir), rule="cancelled_and_code"
    )


def weather_cancelled_pct_weekly_since(spark: SparkSession, tables_dir: str,
                                       first_year: int = 2003) -> DataFrame:
    return cancellations.weather_cancelled_pct_weekly_since(typed_flights(spark, tables_dir),
                                                            first_year)


def year_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.year_overview(typed_flights(spark, tables_dir))


# Airport penalty


def airport_penalty_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_penalty_terms(typed_flights(spark, tables_dir))


def airport_penalty_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_penalty(spark, tables_dir)


def airport_penalty_weekly_with_unobserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_penalty_weekly(typed_flights(spark, tables_dir), include_unobserved=True)


def airport_penalty_yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_penalty_yearly_mean(weekly_penalty(spark, tables_dir))


def airport_penalty_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    yearly = penalty.airport_penalty_yearly_mean(weekly_penalty(spark, tables_dir))
    return penalty.airport_penalty_geo(yearly, airports(spark, tables_dir))


def airport_week_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_week_scorecard(typed_flights(spark, tables_dir))


def airport_penalty_weekly_strict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.airport_penalty_weekly_strict_rows(raw_flights(spark, tables_dir))


# Punctuality


def delay_causes_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.delay_causes_weekly(typed_flights(spark, tables_dir))


def carrier_punctuality_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.carrier_punctuality_adjusted(typed_flights(spark, tables_dir))


def punctuality_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.punctuality_by_period(typed_flights(spark, tables_dir))


def aircraft_knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.aircraft_knock_on_delays(raw_flights(spark, tables_dir))


# Routes and the route graph


def route_flights_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_routes(spark, tables_dir)


def route_flights_monthly_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly route counts as a text folder, read back."""
    path = fresh_dir(spark, "route_flights_monthly_text")
    report_files.write_key_value_text(monthly_routes(spark, tables_dir), path, ["airport_a", "airport_b", "year", "month"], "n_flights")
    return spark.read.text(path).toDF("line")


def distinct_endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.distinct_endpoint_counts(monthly_routes(spark, tables_dir))


def airport_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.airport_route_counts(monthly_routes(spark, tables_dir))


def busiest_airports(spark: SparkSession, tables_dir: str, year: int = 2003, month: int = 2,
                     k: int = 10) -> DataFrame:
    return routes.busiest_airports(monthly_routes(spark, tables_dir), year, month, k)


def busiest_airports_by_flights(spark: SparkSession, tables_dir: str, year: int = 2003,
                                month: int = 2, k: int = 10) -> DataFrame:
    return routes.busiest_airports_by_flights(monthly_routes(spark, tables_dir), year, month, k)


def busiest_airports_all_months(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return routes.busiest_airports_all_months(monthly_routes(spark, tables_dir), k)


def busiest_subnetwork(spark: SparkSession, tables_dir: str, year: int = 2003, month: int = 2,
                       k: int = 10) -> DataFrame:
    return routes.busiest_subnetwork(monthly_routes(spark, tables_dir), year, month, k)


def busiest_subnetwork_labelled(spark: SparkSession, tables_dir: str, year: int = 2003,
                                month: int = 2, k: int = 10) -> DataFrame:
    return routes.busiest_subnetwork_labelled(monthly_routes(spark, tables_dir),
                                              airports(spark, tables_dir), year, month, k)


def route_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_nodes(monthly_routes(spark, tables_dir))


def route_nodes_both_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_nodes_both_sides(monthly_routes(spark, tables_dir))


def label_route_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = routes.route_nodes(monthly_routes(spark, tables_dir))
    return routes.label_route_nodes(nodes, airports(spark, tables_dir))


# Distances and the halved-delay reports


def route_consensus_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.route_consensus_distance(typed_flights(spark, tables_dir))


def impute_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.impute_distance(typed_flights(spark, tables_dir))


def delay_halved_pct_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.delay_halved_pct_by_distance(typed_flights(spark, tables_dir))


def route_distance_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.route_distance_group(typed_flights(spark, tables_dir))


def route_halved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.route_halved_counts(typed_flights(spark, tables_dir))


def join_route_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.join_route_aggregates(typed_flights(spark, tables_dir))


def delay_halved_pct_by_route_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.delay_halved_pct_by_route_group(typed_flights(spark, tables_dir))


def route_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.route_month_profile(typed_flights(spark, tables_dir))


# Distance audits


def distance_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.distance_extremes(raw_flights(spark, tables_dir))


def missing_distance_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.missing_distance_count(raw_flights(spark, tables_dir))


def missing_distance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.missing_distance_rows(raw_flights(spark, tables_dir))


def flown_without_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.flown_without_distance(raw_flights(spark, tables_dir))


def route_distance_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.route_distance_sets(raw_flights(spark, tables_dir))


def routes_multiple_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.routes_multiple_distances(raw_flights(spark, tables_dir))


def routes_missing_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.routes_missing_distance(raw_flights(spark, tables_dir))


def distance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit's summary; the extreme rows and the first problem routes are written beside it."""
    return audits.write_distance_audit(raw_flights(spark, tables_dir), fresh_dir(spark, "distance_audit"))


# Service


def airport_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.airport_disruptions(raw_flights(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.missed_connections(raw_flights(spark, tables_dir))


def route_service_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.route_service_spans(monthly_routes(spark, tables_dir))


def flight_summary_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.flight_summary_levels(typed_flights(spark, tables_dir))


# Estimates


def approx_distinct_routes_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_routes_monthly(typed_flights(spark, tables_dir))


def approx_dep_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_dep_delay_quantiles(typed_flights(spark, tables_dir))


def approx_top_routes_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_routes_yearly(typed_flights(spark, tables_dir))


# Route network


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.route_network_components(typed_flights(spark, tables_dir))


def airport_rank_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.airport_rank_yearly(typed_flights(spark, tables_dir))


def route_hops_from_busiest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.route_hops_from_busiest(typed_flights(spark, tables_dir))


# Models


def arr_delay_fit_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.arr_delay_fit_by_route(typed_flights(spark, tables_dir))


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cancellation_risk_model(typed_flights(spark, tables_dir))


def weekly_weather_cancellation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.weekly_weather_cancellation_forecast(typed_flights(spark, tables_dir))


# Caller-defined metrics and samples


def custom_keyed_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return custom.mean_arrival_delay_by_carrier(typed_flights(spark, tables_dir))


def sample_flights(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return sampling.sample_flight_table(spark, f"{tables_dir}/flights.parquet", n, seed)


# Report files and the bundle


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "report_csv_roundtrip")
    return report_files.report_csv_roundtrip(
        daily_cancellations(spark, tables_dir), path,
        "flight_date DATE, cancelled_pct DOUBLE", sort_by=["flight_date"],
    )


def _bundle_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The bundle's folder for the flights table as it is: it changes with the table's files."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{tables_dir}/flights.parquet")
    file = F.xxhash64("path", "length", "modificationTime")  # of the file list alone: no file is opened
    version = found.agg(F.hex(F.xxhash64(F.sort_array(F.collect_list(file))))).first()[0]
    return f"{work_dir(spark, name)}/{version}"


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle.report_bundle(raw_flights(spark, tables_dir), _bundle_dir(spark, tables_dir, "report_bundle"))


def report_bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bundle's published lines; the bundle runs first if it isn't complete."""
    report_bundle(spark, tables_dir)
    return bundle.report_lines(spark, _bundle_dir(spark, tables_dir, "report_bundle"))


def report_refresh_by_file(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The five reports after each yearly file, as the changes it made.

    With the ``state_dir`` of an earlier run only the files that arrived since are read.
    """
    return refresh.refresh_reports(raw_flights(spark, tables_dir), state_dir or fresh_dir(spark, "report_refresh"))


def report_rules_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.report_rules_comparison(typed_flights(spark, tables_dir))


def report_bundle_alternate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle.report_bundle_alternate_rules(
        raw_flights(spark, tables_dir), _bundle_dir(spark, tables_dir, "report_bundle_alternate_rules")
    )
