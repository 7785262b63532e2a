"""Live observations as headed CSV, with times like 2026-07-17T01:00:00Z and nulls as empty fields."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidegate import schemas
from tidegate.functions.clock import ISO_SECONDS
from tidegate.sources import files, storage

CSV_OPTIONS = {"header": True, "timeZone": "UTC", "timestampFormat": ISO_SECONDS}


def write_observations(observations: DataFrame, folder: str) -> None:
    """Overwrite a folder with the observations as CSV."""
    storage.replace_table(
        observations.select(*schemas.OBSERVATIONS.names),
        folder,
        form="csv",
        **CSV_OPTIONS
    )


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of observations. For streaming output, only committed files are read.

    Columns are matched by name using the first file's header. A file with a different column order fails.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    df = reader.csv(folder, schemas.OBSERVATIONS)
    file_heads = (
        files.read_first_bytes(spark, unquote(uri), 4096).decode("utf-8-sig", "replace")
        for uri in df.inputFiles()
    )
    header = next(
        (head.splitlines()[0].split(",") for head in file_heads if head),
        schemas.OBSERVATIONS.names,
    )
    if header == schemas.OBSERVATIONS.names:
        return df
    fields = {field.name: field for field in schemas.OBSERVATIONS}
    schema = StructType(
        [fields.get(name, StructField(name, StringType())) for name in header]
    )
    return reader.csv(folder, schema).select(*fields)
