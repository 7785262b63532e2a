"""Tests for readers and writers: round trips, overwrite protection for mistyped paths, and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from tests.building import get_file_mtimes, make_equator_gates, make_df, values
from tests.comparing import assert_same_rows
from tidegate import schemas
from tidegate.operators.gates import filter_registered_gates
from tidegate.sources import files, storage
from tidegate.sources.gate_csv import read_gate_csv, write_gate_csv
from tidegate.sources.tables import Tables


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_telemetry(spark, odd_tables, tmp_path, multiline):
    input_tables = Tables(spark, odd_tables)
    subsecond_timestamp = when(
        col("mmsi") == 1, expr("observed_at + INTERVAL 0.25 SECONDS")
    )
    reports = input_tables.telemetry.withColumn(
        "observed_at", coalesce(subsecond_timestamp, "observed_at")
    )
    write_gate_csv(reports, str(tmp_path))
    expected = filter_registered_gates(reports, input_tables.gates).select(
        "gate", *schemas.GATE_CSV.names
    )
    actual = read_gate_csv(spark, str(tmp_path), input_tables.gates, multiline)
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_csv_columns_are_resolved_by_name_and_unregistered_gates_are_ignored(
    spark, tmp_path
):
    (tmp_path / "later/h.csv").mkdir(parents=True)
    (tmp_path / "g.csv").write_text(
        "mmsi,note,longitude,latitude,observed_at\n1,x,0.5,0.1,2026-07-17T01:00:00Z\n"
    )
    (tmp_path / "later/h.csv/0.csv").write_text(
        "observed_at,mmsi,latitude,longitude,capacity_dwt\n,2,0.2,0.6,70\n"
    )
    (tmp_path / "unlisted.csv").write_text("not telemetry\nat all\n")
    actual = read_gate_csv(
        spark, str(tmp_path), make_equator_gates(spark, "g", "h", "no_files")
    )
    assert values(actual, "gate", "mmsi", "latitude", "capacity_dwt") == [
        ("g", 1, 0.1, None),
        ("h", 2, 0.2, 70),
    ]


def test_large_csv_is_split_across_tasks_but_multiline_csv_is_not(spark, tmp_path):
    header = "observed_at,mmsi,latitude,longitude,vessel_class\n"
    row_prefix = "2026-07-17T01:00:00Z,1,0.1,0.5,"
    (tmp_path / "g.csv").write_text(header + f"{row_prefix}tug\n" * 5_000)
    (tmp_path / "h [1].csv").write_text(f'{header}{row_prefix}"two\nlines"\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    actual = read_gate_csv(
        session, str(tmp_path), make_equator_gates(session, "g", "h [1]")
    )
    counts = values(
        actual.groupBy("gate", "vessel_class").count(), "gate", "vessel_class", "count"
    )
    assert counts == [("g", "tug", 5_000), ("h [1]", "two\nlines", 1)]
    assert len(actual.inputFiles()) > 9 and not any(
        name.endswith(".csv") for name in actual.inputFiles()
    )


def test_csv_type_mismatch_fails_job(spark, tmp_path):
    (tmp_path / "g.csv").write_text(
        "observed_at,mmsi,latitude,longitude\n2026-07-17T01:00:00Z,1,north,0.5\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_gate_csv(spark, str(tmp_path), make_equator_gates(spark))


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "g.csv").write_text("observed_at,mmsi,lat,lon\n")
    with pytest.raises(ValueError, match="no column 'latitude'"):
        read_gate_csv(spark, str(tmp_path), make_equator_gates(spark))


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.replace_table(spark.range(1), str(tmp_path))
    assert list(get_file_mtimes(tmp_path)) == ["notes.txt"]


def test_partition_paths_match_spark_escaping(spark, tmp_path):
    names = ["", "plain", "".join(map(chr, range(32, 48))), ":;<=>?@[\\]^_`{|}~é\t"]
    storage.replace_table(
        make_df(spark, "gate string, n long", [(name, 1) for name in names]),
        str(tmp_path),
        ["gate"],
    )
    assert all(
        Path(storage.get_partition_path(str(tmp_path), gate=name)).is_dir()
        for name in names
    )


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_upsert_interrupted_during_overwrite_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, partition_by
):
    df = make_df(spark, "n long, day long", [(1, 1), (2, 2)])
    table = storage.UpsertTable(spark, f"{tmp_path}/t", df.schema, partition_by)
    table.write(df)

    def truncate_then_fail(self: storage.UpsertTable) -> None:
        storage.replace_table(df.limit(0), self.path, partition_by)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.UpsertTable, "_apply", truncate_then_fail)
        table.write(table.read().withColumn("n", col("n") * 10))
    assert_same_rows(table.read(), df.withColumn("n", col("n") * 10))


def test_cleanup_only_deletes_files_created_by_current_run(spark, tmp_path):
    df = storage.materialize(spark.range(1))
    path = Path(df.inputFiles()[0].removeprefix("file://"))
    assert path.exists()
    storage.release_materialized(df)
    files.delete_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists() and not path.exists()


def test_scratch_uses_checkpoint_dir_and_scope_only_deletes_its_own_folders(spark):
    unscoped_dir = Path(files.create_scratch_folder(spark, "kept"))
    with files.scratch_scope(spark):
        scoped_dir = Path(files.create_scratch_folder(spark, "passing"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.parent == Path(spark.conf.get(files.CHECKPOINT_DIR))
    assert unscoped_dir.is_dir() and not scoped_dir.exists()
