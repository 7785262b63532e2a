"""Jobs that maintain the tables upstream of crossing events: raw archive, observations and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit
from pyspark.sql.types import StructType

from tidegate import schemas
from tidegate.functions.clock import utc_date
from tidegate.operators import cleaning, deliveries
from tidegate.operators.crossings import enriched_observations
from tidegate.sources import storage
from tidegate.sources.archive import Archive

_REPORT_COLUMNS = [*deliveries.REPORT_KEY, *deliveries.REPORT_VALUE_COLUMNS]
_OBSERVATION_SCHEMA = StructType(
    [schemas.TELEMETRY[name] for name in _REPORT_COLUMNS]
).add("observed_date", "date")


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Overwrite a quarantine table with the rejected rows, and return the stored table."""
    storage.replace_table(storage.rebalance_for_write(rejected), path)
    return storage.read_table(rejected.sparkSession, path, rejected.schema)


def archive_telemetry(telemetry: DataFrame, archive_path: str) -> DataFrame:
    """Archive raw reports unchanged, chunked by UTC arrival date, and return the `build_archive_manifest` output.

    Pass complete days: each chunk present in the input is overwritten, which makes reruns idempotent.
    """
    return build_archive_manifest(
        Archive(telemetry.sparkSession, archive_path).store(telemetry)
    )


def build_archive_manifest(archived: DataFrame) -> DataFrame:
    """Summarise the archive by chunk and gate, so a replay can select the chunks it needs."""
    return archived.groupBy("chunk_date", "gate").agg(
        count("*").alias("reports"),
        count_distinct("mmsi").alias("vessels"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def store_enriched(telemetry: DataFrame, gates: DataFrame, path: str) -> DataFrame:
    """Overwrite the enriched observation table, partitioned by UTC date, and return the stored table."""
    enriched = enriched_observations(telemetry, gates).withColumn(
        "observed_date", utc_date("observed_at")
    )
    storage.replace_table(
        storage.rebalance_for_write(enriched, ["observed_date"]),
        path,
        ["observed_date"],
    )
    return storage.read_table(telemetry.sparkSession, path, enriched.schema).drop(
        "observed_date"
    )


def clean_telemetry(
    telemetry: DataFrame, gates: DataFrame, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid reports, and return the rest deduplicated by gate, vessel and timestamp."""
    quarantine(cleaning.get_invalid_reports(telemetry, gates), quarantine_path)
    return cleaning.clean_reports(telemetry, gates)


def scan_deliveries(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid lines from delivered CSV files, and return the rest as typed reports."""
    validated = storage.materialize(deliveries.parse_and_validate_lines(lines))
    quarantine(deliveries.get_rejected_lines(validated), quarantine_path)
    return deliveries.get_accepted_lines(validated)


def get_observation_table(spark: SparkSession, path: str) -> storage.UpsertTable:
    """Return the observation table, keyed by gate, vessel and timestamp and partitioned by UTC date."""
    return storage.UpsertTable(
        spark, path, _OBSERVATION_SCHEMA, ["observed_date"], compression="zstd"
    )


def store_observations(cleaned_reports: DataFrame, path: str) -> None:
    """Overwrite the observation table with cleaned reports."""
    observations = cleaned_reports.select(
        *_REPORT_COLUMNS, utc_date("observed_at").alias("observed_date")
    )
    get_observation_table(cleaned_reports.sparkSession, path).rebuild(observations)


def merge_deliveries(
    lines: DataFrame, gates: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Upsert delivered CSV lines into the observation table, rewriting only the affected date partitions.

    Returns the merged table, with the `change` that this merge made to each row.
    """
    table = get_observation_table(lines.sparkSession, path)
    incoming = storage.materialize(
        deliveries.get_latest_corrections(
            scan_deliveries(lines, quarantine_path), gates
        )
    )
    is_affected = col("observed_date").isin(
        incoming.agg(collect_set(utc_date("observed_at"))).first()[0]
    )
    merged = deliveries.upsert_corrections(table.read().filter(is_affected), incoming)
    observations = merged.withColumn("observed_date", utc_date("observed_at"))
    written = table.write(observations, arranged=True).drop("observed_date")
    return written.unionByName(
        table.read()
        .filter(~is_affected)
        .select(*_REPORT_COLUMNS, lit("kept").alias("change"))
    )
