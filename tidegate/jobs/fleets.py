"""Maintain small daily sketches for counting distinct vessels without rescanning telemetry."""

from pyspark.sql import DataFrame

from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.sketches import build_daily_vessel_sketches, merge_sketches
from tidegate.sources.storage import UpsertTable


def merge_into_sketches(batch: DataFrame, gates: DataFrame, path: str) -> DataFrame:
    """Merge a batch's vessels into the stored sketch for each gate and day, and return all sketches.

    Sketches count distinct vessels, so batches may overlap, repeat or arrive out of order.
    """
    batch_sketches = build_daily_vessel_sketches(batch, gates)
    table = UpsertTable(batch.sparkSession, path, batch_sketches.schema)
    table.write(
        table.read()
        .union(batch_sketches)
        .groupBy(*GATE_DAY_KEY)
        .agg(merge_sketches().alias("sketch"))
    )
    return table.read()
