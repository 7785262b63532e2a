"""Build each vessel's current particulars (name, type, dimensions, draught) from partial metadata reports.

Each attribute is stored with its report timestamp, and merging states takes the latest value per attribute.
The merge is therefore idempotent and independent of report order and batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidegate.functions.values import positive_or_null, strip_ais_padding

PARTICULARS = ("vessel_name", "ship_type", "length_m", "beam_m", "draught_m")


def to_timestamped_particulars(metadata: DataFrame) -> DataFrame:
    """Convert each report to a state row, with every known attribute as a struct of `reported_at` and `value`."""

    def to_timestamped_struct(name: str) -> Column:
        value = (
            strip_ais_padding(name) if name == "vessel_name" else positive_or_null(name)
        )
        return when(
            value.isNotNull(), struct("reported_at", value.alias("value"))
        ).alias(name)

    return metadata.select(
        "mmsi",
        *map(to_timestamped_struct, PARTICULARS),
        col("reported_at").alias("last_reported_at")
    )


def merge_latest_particulars(states: DataFrame) -> DataFrame:
    """Merge states into one row per vessel with the latest attributes. Ties resolve to the greater value."""
    return states.groupBy("mmsi").agg(
        *(F.max(name).alias(name) for name in (*PARTICULARS, "last_reported_at"))
    )


def extract_particular_values(states: DataFrame) -> DataFrame:
    """Replace each timestamped attribute struct with its value."""
    return states.withColumns({name: col(name)["value"] for name in PARTICULARS})


def get_current_particulars(metadata: DataFrame) -> DataFrame:
    """Return one row per vessel with the latest known value of each attribute."""
    return extract_particular_values(
        merge_latest_particulars(to_timestamped_particulars(metadata))
    )
