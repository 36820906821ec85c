"""Queries that build the service tables, their exports and the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession

from examlake.plans import export, serve
from examlake.plans.history import store_curated
from examlake.queries import inputs
from examlake.queries.inputs import LOAD_TIME
from examlake.reports import volumes
from examlake.schemas import SERVICE_SCHEMA
from examlake.sources import exports


def service_sp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted patients in state SP with their age and accepted exams, without writing."""
    return _get_route_rows(spark, data_dir, serve.is_home_state())


def service_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service rows for patients whose state is missing or not SP, without writing."""
    return _get_route_rows(spark, data_dir, ~serve.is_home_state())


def serve_exams_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both service tables from the stored hot zones, and return them."""
    lake = inputs.create_empty_lake(spark)
    store_curated(lake, inputs.read_raw_zones(spark, data_dir))
    serve.rebuild_service_tables(lake, LOAD_TIME.year)
    return serve.read_service(lake)


def service_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the service tables with resent records deduplicated."""
    lake = inputs.create_empty_lake(spark)
    join_inputs = inputs.hot_patients(spark, data_dir), inputs.hot_exams(
        spark, data_dir
    )
    serve.write_service_tables(
        lake, serve.build_deduplicated_service_rows(*join_inputs, LOAD_TIME.year)
    )
    return serve.read_service(lake)


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the service tables, then write and return the dashboard metrics computed from them."""
    lake = inputs.create_empty_lake(spark)
    serve.write_service_tables(lake, inputs.compute_service_rows(spark, data_dir))
    return lake.store("reports/dashboard", volumes.dashboard(serve.read_service(lake)))


def export_service_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the service rows as CSV, and read the files back."""
    export_dir = export.service_as_csv(
        inputs.create_empty_lake(spark), inputs.compute_service_rows(spark, data_dir)
    )
    return exports.read_csv(spark, export_dir, SERVICE_SCHEMA.names)


def export_by_country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the service rows partitioned by country and state, and return counts by location."""
    export_dir = export.service_by_place(
        inputs.create_empty_lake(spark), inputs.compute_service_rows(spark, data_dir)
    )
    return volumes.count_by_location(
        exports.read_partitioned(spark, export_dir, SERVICE_SCHEMA)
    )


def _get_route_rows(
    spark: SparkSession, data_dir: str, route_filter: Column
) -> DataFrame:
    patients = inputs.hot_patients(spark, data_dir).filter(route_filter)
    exams = inputs.hot_exams(spark, data_dir)
    return serve.build_service_rows(patients, exams, LOAD_TIME.year).drop("route")
