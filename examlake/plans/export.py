"""Export jobs. Each overwrites its previous output and returns the output directory."""

from pyspark.sql import DataFrame

from examlake.lake import Lake
from examlake.schemas import SERVICE_SCHEMA, conform_to_schema
from examlake.sources import exports

# Maps the partition directory names of the warehouse export to their source columns.
LOCATION_PARTITIONS = {"country": "cd_pais", "state": "cd_uf"}


def service_as_csv(lake: Lake, service: DataFrame) -> str:
    """Export the service rows of both routes as CSV."""
    output_dir = lake.export("service_csv")
    exports.write_csv(
        conform_to_schema(service, SERVICE_SCHEMA, output_dir), output_dir
    )
    return output_dir


def service_by_place(lake: Lake, service: DataFrame) -> str:
    """Export the service rows of both routes as Parquet, partitioned by country and state."""
    output_dir = lake.export("service_by_place")
    exports.write_partitioned(service, output_dir, SERVICE_SCHEMA, LOCATION_PARTITIONS)
    return output_dir


def export_rejected_exams(lake: Lake, rejected_exams_df: DataFrame) -> str:
    """Export rejected exams and their reject reasons as JSON, to send back to the hospitals."""
    output_dir = lake.export("rejected_exams")
    exports.write_json(rejected_exams_df, output_dir)
    return output_dir
