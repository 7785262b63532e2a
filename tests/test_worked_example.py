"""End-to-end CLI tests that build the daily report and published pages from two small CSV files."""

import json
from pathlib import Path

import pytest

from tests.building import get_file_mtimes, values
from tidegate.cli import main
from tidegate.operators import flux

# Input and expected totals for the worked example in FIXTURES.md, section 2.
HEADER = "observed_at,mmsi,latitude,longitude,signed_gate_distance_nm,vessel_class,capacity_dwt"
REPORTS = {
    "strait_of_hormuz": [
        "2026-07-16T23:40:00Z,100000001,26.563,56.215,-1.2,crude_tanker,300000",
        "2026-07-16T23:48:00Z,100000001,26.579,56.231,0.8,crude_tanker,300000",
        "2026-07-17T01:00:00Z,100000002,26.561,56.210,-1.5,crude_tanker,320000",
        "2026-07-17T01:05:00Z,100000002,26.566,56.216,-0.7,crude_tanker,320000",
        "2026-07-17T01:12:00Z,100000002,26.581,56.234,0.9,crude_tanker,320000",
        "2026-07-17T04:20:00Z,100000003,26.584,56.237,1.1,product_tanker,115000",
        "2026-07-17T04:35:00Z,100000003,26.564,56.213,-1.0,product_tanker,115000",
        "2026-07-17T08:55:00Z,100000004,26.559,56.208,-1.8,lng_carrier,180000",
        "2026-07-17T09:07:00Z,100000004,26.578,56.230,0.6,lng_carrier,180000",
        "2026-07-17T14:40:00Z,100000005,26.586,56.240,1.4,crude_tanker,305000",
        "2026-07-17T14:51:00Z,100000005,26.562,56.211,-1.3,crude_tanker,305000",
        "2026-07-17T20:05:00Z,100000006,26.560,56.209,-1.6,product_tanker,520000",
        "2026-07-17T20:16:00Z,100000006,26.580,56.233,0.7,product_tanker,520000",
        "2026-07-18T02:10:00Z,100000007,26.583,56.236,1.0,crude_tanker,310000",
        "2026-07-18T02:23:00Z,100000007,26.565,56.214,-0.8,crude_tanker,310000",
    ],
    "strait_of_malacca": [
        "2026-07-17T01:00:00Z,200000001,2.44,101.23,-6.0,crude_tanker,280000",
        "2026-07-17T01:12:00Z,200000001,2.58,101.42,7.0,crude_tanker,280000",
        "2026-07-17T04:00:00Z,200000002,2.56,101.40,5.0,product_tanker,90000",
        "2026-07-17T04:11:00Z,200000002,2.46,101.25,-4.0,product_tanker,90000",
        "2026-07-17T09:00:00Z,200000003,2.43,101.22,-7.0,lng_carrier,160000",
        "2026-07-17T09:10:00Z,200000003,2.55,101.44,6.0,lng_carrier,160000",
        "2026-07-17T15:00:00Z,200000004,2.45,101.26,-4.0,crude_tanker,300000",
        "2026-07-17T15:12:00Z,200000004,2.57,101.41,6.0,crude_tanker,300000",
    ],
}
TOTALS = {
    "strait_of_hormuz": [5, 2, 3, 1_440_000, 3, 1_020_000, 45_212_000],
    "strait_of_malacca": [4, 1, 3, 830_000, 3, 740_000, 32_214_000],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Create a folder containing the `csv` input and the `dataset` and `site` outputs built from it."""
    root = tmp_path_factory.mktemp("example")
    (root / "csv").mkdir()
    for gate, lines in REPORTS.items():
        (root / "csv" / f"{gate}.csv").write_text("\n".join([HEADER, *lines]))
    assert (
        main(
            ["daily-flux", "--csv", f"{root}/csv", "--dataset", f"{root}/dataset"],
            spark,
        )
        == 0
    )
    assert (
        main(
            ["publish", "--dataset", f"{root}/dataset", "--site", f"{root}/site"], spark
        )
        == 0
    )
    return root


def test_report_has_expected_totals_and_partition_sizes(folder):
    report = json.loads((folder / "dataset/_report.json").read_text())
    assert report["query_date"] == "2026-07-17"
    assert list(report["gates"]) == list(TOTALS)
    for gate, totals in TOTALS.items():
        partition_files = (folder / f"dataset/gate={gate}/event_date=2026-07-17").glob(
            "*.parquet"
        )
        partition_bytes = sum(path.stat().st_size for path in partition_files)
        measures = dict(zip(flux.MEASURES, totals))
        assert report["gates"][gate] == {
            "event_date": "2026-07-17",
            **measures,
            "partition_bytes": partition_bytes,
        }


def test_site_has_single_parquet_file_and_gate_json_array(folder):
    gates = json.loads((folder / "site/gates.json").read_text())
    assert [(gate["name"], gate["outbound_bearing_deg"]) for gate in gates] == list(
        zip(TOTALS, (43.0, 38.7))
    )
    assert (gates[0]["lat"], gates[0]["lon"]) == pytest.approx((26.575, 56.22))
    assert len(get_file_mtimes(folder / "site/crossings.parquet")) == 1


@pytest.mark.parametrize(
    ("view", "column"), [("table", "observed_energy_gj"), ("flat", "energy_gj")]
)
def test_page_command_prints_view(spark, folder, capsys, view, column):
    assert (
        main(["page", view, "--site", f"{folder}/site", "--day", "2026-07-16"], spark)
        == 0
    )
    assert json.loads(capsys.readouterr().out)[column] == 12_690_000


@pytest.mark.parametrize(
    ("day", "headline"),
    [("2026-07-17", "2 gates · 77.4"), ("2026-07-01", "0 gates · 0.0")],
)
def test_page_command_prints_headline(spark, folder, capsys, day, headline):
    assert main(["page", "total", "--site", f"{folder}/site", "--day", day], spark) == 0
    assert (
        json.loads(capsys.readouterr().out)["status"]
        == f"{headline} PJ observed on {day}"
    )


def test_check_site_passes_when_fresh_and_fails_when_stale(spark, folder, capsys):
    mtimes_before = get_file_mtimes(folder / "site")
    assert (
        main(
            [
                "check-site",
                "--dataset",
                f"{folder}/dataset",
                "--site",
                f"{folder}/site",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "check-site",
                "--dataset",
                f"{folder}/emptied",
                "--site",
                f"{folder}/site",
            ],
            spark,
        )
        == 1
    )
    assert capsys.readouterr().out.count('"totals_stale":true') == 2
    assert get_file_mtimes(folder / "site") == mtimes_before
