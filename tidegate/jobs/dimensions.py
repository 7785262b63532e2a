"""Jobs that maintain the gate registry, the table of vessel particulars and the capacity model."""

from collections.abc import Iterable

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate import schemas
from tidegate.jobs.observations import quarantine
from tidegate.models import vessels
from tidegate.operators.gates import validate_revisions, apply_revisions
from tidegate.operators.vessels import (
    to_timestamped_particulars,
    merge_latest_particulars,
    extract_particular_values,
)
from tidegate.sources.storage import UpsertTable, create_empty_df


def revise_registry(
    gates: DataFrame, revisions: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Apply valid revisions, quarantine invalid ones, and write and return the updated registry.

    `path` may be the table that `gates` is read from.
    """
    quarantine(
        validate_revisions(revisions).filter(col("verdict") != "ok"), quarantine_path
    )
    revised = apply_revisions(gates, revisions)
    table = UpsertTable(gates.sparkSession, path, revised.schema)
    table.write(revised)
    return table.read()


def upsert_vessels(
    spark: SparkSession, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert batches of metadata reports into the vessel table, and return its current values."""
    table = UpsertTable(
        spark,
        path,
        to_timestamped_particulars(
            create_empty_df(spark, schemas.VESSEL_METADATA)
        ).schema,
    )
    for batch in batches:
        table.write(
            merge_latest_particulars(
                table.read().unionByName(to_timestamped_particulars(batch))
            )
        )
    return extract_particular_values(table.read())


def train_capacity_model(
    metadata: DataFrame, vessel_register: DataFrame, model_path: str
) -> DataFrame:
    """Train the capacity model, save it to a new directory, and return each vessel's split and prediction.

    If there are no training rows, no model is saved and the predictions are null.
    """
    examples = vessels.capacity_examples(metadata, vessel_register)
    model = vessels.train_capacity(examples)
    if model is not None:
        model.save(model_path)
    return vessels.predict_capacity(examples, model).select(
        "mmsi", "split", "predicted_dwt"
    )


def estimate_capacity(metadata: DataFrame, model_path: str) -> DataFrame:
    """Return a saved model's `predicted_dwt` for each vessel with known dimensions. No vessel register is needed."""
    return vessels.predict_capacity(
        vessels.get_vessel_dimensions(metadata), LinearRegressionModel.load(model_path)
    )
