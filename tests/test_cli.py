"""Tests that CLI subcommands read the given input tables and write to the given output paths."""

import json

import pyarrow as pa
import pytest
from tests.comparing import assert_same_rows, run_named_statement
from tidegate.cli import main

TABLE_OPTIONS = {
    "telemetry": "telemetry",
    "gates": "gates",
    "lines": "telemetry_lines",
    "messages": "feed_messages",
    "metadata": "vessel_metadata",
    "register": "vessel_register",
    "regions": "sea_regions",
    "revisions": "gate_revisions",
}


@pytest.fixture
def run(spark, odd_tables):
    """Return a function that runs a CLI command. `inputs` names the options that point to input tables."""

    def run_command(command: str, inputs: str = "", **options: object) -> None:
        options |= {
            name: f"{odd_tables}/{TABLE_OPTIONS[name]}.parquet"
            for name in inputs.split()
        }
        assert (
            main(
                [
                    *command.split(),
                    *(f"--{name}={value}" for name, value in options.items()),
                ],
                spark,
            )
            == 0
        )

    return run_command


def test_clean_and_backfill(spark, odd_tables, run, tmp_path):
    run(
        "clean",
        "telemetry gates",
        out=tmp_path / "table",
        quarantine=tmp_path / "reports",
    )
    run(
        "backfill", "lines gates", out=tmp_path / "table", quarantine=tmp_path / "lines"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/table").drop("observed_date")
    assert_same_rows(
        stored_df,
        run_named_statement(odd_tables, "telemetry_backfill_merge").drop_columns(
            "change"
        ),
    )


def test_dimension_commands(spark, odd_tables, run, tmp_path):
    run(
        "revise-gates",
        "revisions gates",
        out=tmp_path / "gates",
        quarantine=tmp_path / "rejected",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gates"),
        run_named_statement(odd_tables, "gate_registry_upsert"),
    )

    run("upsert-vessels", "metadata", out=tmp_path / "vessels")
    run("learn-capacity", "metadata register", model=tmp_path / "model")
    run(
        "estimate-capacity",
        "metadata",
        model=tmp_path / "model",
        out=tmp_path / "capacities",
    )
    known_size_df = spark.read.parquet(f"{tmp_path}/vessels").dropna(
        subset=["length_m", "beam_m"]
    )
    estimated_df = spark.read.parquet(f"{tmp_path}/capacities").filter(
        "predicted_dwt > 0"
    )
    assert_same_rows(estimated_df.select("mmsi"), known_size_df.select("mmsi"))


def test_archive_stream_and_query(spark, odd_tables, run, tmp_path):
    run("archive", "telemetry", out=tmp_path / "archive")
    run(
        "stream visits --drain",
        "gates",
        landing=tmp_path / "archive",
        out=tmp_path / "visits",
    )
    visits = spark.read.parquet(f"{tmp_path}/visits/results").drop("part")
    assert_same_rows(visits, run_named_statement(odd_tables, "stream_gate_visits"))

    run("query network_total", tables=odd_tables, out=tmp_path / "total")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/total"),
        run_named_statement(odd_tables, "network_total"),
    )
