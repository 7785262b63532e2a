"""Generate small input tables with a high rate of every kind of data quality issue.

All data is synthetic, including the deliberately corrupted messages and CSV lines.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_arrow_table, at_hour
from tidegate import schemas

SHARED_ID = 900
CLASSES = [
    "crude_tanker",
    "product_tanker",
    "lng_carrier",
    "Crude Tanker",
    " lng_carrier",
    'a "b", c',
    "",
    "é",
    None,
]
GATES = [
    ("equator", 0.0, 0.0, 0.0, 0.2, "outbound"),
    ("007", 1.1, 1.0, 0.9, 1.0, "inbound"),
    ("a b=c%2F+é", -1.05, -0.6, -0.95, -0.4, "outbound"),
    ("date_line", 10.0, 179.8, 10.1, 179.99, "inbound"),
    ("gulf", 59.9, 25.0, 60.1, 25.0, "outbound"),
    ("unused", 40.0, -30.0, 40.1, -30.1, "outbound"),
]
GATE_CENTRES = {name: ((a + c) / 2, (b + d) / 2) for name, a, b, c, d, _ in GATES[:-1]}
REVISIONS = [
    (5, "equator", at_hour(0), 0.0, 0.2, 0.01, 0.0, "outbound", False),
    (4, "equator", at_hour(0), None, None, None, None, None, True),
    (1, "007", at_hour(2), None, None, None, None, None, True),
    (2, "007", at_hour(1), 1.1, 1.01, 0.9, 1.01, "inbound", False),
    (3, "EQUATOR", at_hour(1), 0.0, 0.0, 0.0, 0.2, "inbound", False),
    (6, "gulf", at_hour(1), 59.9, math.nan, 60.1, 25.0, "inbound", False),
    (7, "gulf", at_hour(2), 59.9, 25.0, 59.9, 25.0, "inbound", False),
    (8, "gulf", at_hour(3), 59.9, 25.0, 90.5, 25.0, "inbound", False),
    (9, "gulf", at_hour(4), 59.9, 25.0, 60.1, 25.0, "inbound ", False),
    (10, "never_listed", at_hour(4), None, None, None, None, None, True),
]
REGIONS = [
    ("gulf_west", 59.9, 60.1, 24.9, 25.02, "gulf"),
    ("gulf_east", 59.9, 60.05, 24.98, 25.1, "gulf"),
    ("gulf_too", 60.0, 600.0, 25.0, 26.0, "not_listed"),
    ("north_east", 0.0, 90.0, 0.0, 180.0, None),
    ("inside_out", 5.0, -5.0, -5.0, 5.0, "equator"),
]
PORTS = [
    *(
        (number, "twin", lat + 0.05, lon, 2.5)
        for number, (lat, lon) in enumerate(GATE_CENTRES.values())
    ),
    *(
        (number + 10, None, lat - 0.04, lon + 0.01, 4.0)
        for number, (lat, lon) in enumerate(GATE_CENTRES.values())
    ),
    (20, "same_circle", 0.05, 0.1, 2.5),
    (21, "across_the_date_line", 10.1, -179.99, 4.0),
    (22, "pole", 89.99, 0.0, 3.0),
]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_visit(
    rng: random.Random, mmsi: int, gate: str, hours: float, num_reports: int
) -> list[dict]:
    """Generate a vessel's random walk near a gate. Time steps are coarse so that thresholds are hit exactly."""
    north, east, rows = rng.randint(-80, 80), rng.randint(-80, 80), []
    max_step = 90 if mmsi == SHARED_ID else rng.choice([3, 30, 30])
    for _ in range(num_reports):
        hours += _maybe_edge_case(
            rng, rng.choice([1, 3, 3, 6]) / 12, 0, 1 / 3600, 1, 2, 4, share=0.15
        )
        if rng.random() < 0.7:
            north, east = (
                round(0.8 * offset) + rng.randint(-max_step, max_step)
                for offset in (north, east)
            )
        lat = GATE_CENTRES[gate][0] + north / 1000
        lon = GATE_CENTRES[gate][1] + east / 997
        row = {
            "mmsi": mmsi,
            "observed_at": at_hour(hours),
            "gate": _maybe_edge_case(rng, gate, gate.upper(), share=0.03),
            "latitude": _maybe_edge_case(
                rng, lat, None, math.nan, 91.0, lat + 2, -0.0, share=0.05
            ),
            "longitude": _maybe_edge_case(rng, lon, None, math.inf, 181.0, share=0.02),
            "signed_gate_distance_nm": rng.choice(
                [None, None, float(north), 0.0, math.nan]
            ),
            "vessel_class": _maybe_edge_case(
                rng, CLASSES[mmsi % len(CLASSES)], *CLASSES, "two\nlines"
            ),
            "capacity_dwt": _maybe_edge_case(rng, 1005 * (mmsi % 97 + 1), None, 0, 5),
            "sog": _maybe_edge_case(
                rng, rng.choice([0.0, 0.4, 1.0, 3.0, 11.7]), None, 102.3, -1.0, math.nan
            ),
            "cog": _maybe_edge_case(rng, rng.uniform(0, 360), None, 360.0, -math.inf),
        }
        for _ in range(_maybe_edge_case(rng, 1, 2, 3)):
            delay = _maybe_edge_case(
                rng, rng.choice([0, 0, 0.1]), 1, 2, 2.01, 30, 200, -0.5, -40, share=0.2
            )
            rows.append({**row, "received_at": at_hour(hours + delay)})
    return rows


def _generate_telemetry(rng: random.Random) -> list[dict]:
    rows = _generate_visit(rng, SHARED_ID, "equator", -200, 600) + _generate_visit(
        rng, SHARED_ID, "007", -100, 400
    )
    for mmsi in [0, -3, 2**63 - 1, *range(1, 19)]:
        for start in rng.sample(range(-200, 80, 14), 7):
            rows += _generate_visit(
                rng,
                mmsi,
                rng.choice(list(GATE_CENTRES)),
                start,
                rng.choice([1, 8, 16, 24]),
            )
    rng.shuffle(rows)
    return rows


def _generate_lines(rng: random.Random, reports: list[dict]) -> list[tuple]:
    rows = [
        ("drop-9/equator.csv", 2, "2026-07-17T01:00:00Z,1,0.1,0.1"),
        ("drop-8/equator.csv", 1, ""),
    ]
    edge_cases = [
        "",
        " 1",
        "1.5",
        "1e2",
        "NaN",
        "9" * 20,
        "+7",
        "2026-02-30T01:00:00Z",
        "2026-07-17 01:00:00",
        "x," * 9000,
    ]
    for batch in range(4):
        for gate in ("equator", "007", "elsewhere"):
            header = (
                rng.sample([*schemas.GATE_CSV.names[4:], "remark"], 3)
                + schemas.GATE_CSV.names[:4]
            )
            rng.shuffle(header)
            records = [header]
            for source in rng.sample(
                [row for row in reports[:150] if row["gate"] in ("equator", "007")], 25
            ):
                jittered_time = source["observed_at"] + timedelta(
                    seconds=rng.choice([0, 0, 1])
                )
                row = {
                    **source,
                    "observed_at": f"{jittered_time:%Y-%m-%dT%H:%M:%SZ}",
                    "signed_gate_distance_nm": -1.5,
                }
                fields = [
                    _maybe_edge_case(rng, row.get(name), *edge_cases, share=0.04)
                    for name in header
                ]
                records.append(
                    _maybe_edge_case(rng, fields, [], header, fields[1:], [*fields, ""])
                )
            for line_number, record in enumerate(records, start=1):
                buffer = io.StringIO()
                csv.writer(
                    buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                ).writerow(record)
                rows.append(
                    (
                        f"drop-{batch}/{gate}.csv",
                        line_number,
                        "".join(buffer.getvalue().splitlines()),
                    )
                )
    return rows


def _generate_location_payload(rng: random.Random, epoch: int) -> dict:
    lat = 60 + rng.randint(-11, 11) / 100
    lon = 25 + rng.randint(-11, 11) / 100
    edge_cases = [None, False, True, 0, "", "x", "12", [], {}, 500]
    payload = {
        "trace": [{"lat": 1, "time": 2}],
        "lat": _maybe_edge_case(rng, lat, str(lat), *edge_cases, share=0.2),
        "lon": _maybe_edge_case(rng, lon, str(lon), *edge_cases),
        "geometry": _maybe_edge_case(
            rng,
            {"coordinates": [lon, lat]},
            {"coordinates": [lon, lat, 0]},
            *edge_cases,
        ),
        "time": _maybe_edge_case(
            rng,
            epoch,
            epoch * 1000 + 999,
            epoch + 0.5,
            1e12,
            1e20,
            -1.5,
            *edge_cases,
            share=0.2,
        ),
        "timestampExternal": _maybe_edge_case(
            rng, None, epoch * 1000, 0.0, *edge_cases, share=0.3
        ),
        "sog": _maybe_edge_case(rng, 11.5, *edge_cases),
        "cog": _maybe_edge_case(rng, 180, *edge_cases),
    }
    return {key: value for key, value in payload.items() if rng.random() > 0.08}


def _generate_metadata_payload(rng: random.Random, epoch: int) -> dict:
    numeric_fields = {
        "timestamp": epoch * 1000 + 5,
        "type": 80,
        "refA": 100,
        "refB": 20,
        "refC": 9,
        "refD": 9,
        "draught": 85,
    }
    payload = {
        key: _maybe_edge_case(rng, n, None, 0, -200, 7.5, "7", 10**16, share=0.2)
        for key, n in numeric_fields.items()
    }
    return {
        **payload,
        "name": rng.choice(["Aino @ @", "@@", " a@b", 5]),
        "destination": rng.choice(["", "FI HEL "]),
    }


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, hours = [], -60.0
    for message_id in rng.sample(range(900), 900):
        hours += _maybe_edge_case(rng, rng.choice([0, 0.25]), 24, share=0.004)
        epoch = int(at_hour(hours).timestamp())
        message_type, generate_payload = rng.choice(
            [("location", _generate_location_payload)] * 5
            + [("metadata", _generate_metadata_payload)]
        )
        vessel_id = _maybe_edge_case(
            rng,
            rng.choice([1, 2, 3, 4, 77, SHARED_ID, SHARED_ID]),
            "",
            "002",
            "-1",
            "x",
            "9" * 19,
        )
        topic = _maybe_edge_case(
            rng,
            f"vessels-v2/{vessel_id}/{message_type}",
            "vessels-v2",
            f"vessels-v2/1/{message_type}/raw",
            share=0.02,
        )
        text = json.dumps(generate_payload(rng, epoch))
        payload = _maybe_edge_case(
            rng,
            text,
            None,
            "",
            text[:-1],
            f"{text} x",
            f"{text}]",
            f" {text}\n",
            "[1]",
            "null",
            "5",
        )
        if rows and rng.random() < 0.1:
            _, topic, payload, _ = rng.choice(rows)
        rows.append(
            (
                message_id,
                topic,
                payload,
                at_hour(hours) + timedelta(microseconds=700_000),
            )
        )
    return rows


def _metadata(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        mmsi, hours = rng.choice([*range(25), SHARED_ID]), rng.randrange(-240, 80, 8)
        attributes = (
            _maybe_edge_case(rng, default, None, 0, -1, default * 3, share=0.4)
            for default in (80, 200 + mmsi % 50, 30)
        )
        draught = _maybe_edge_case(
            rng, rng.choice([6.0, 7.5, 9.9]), None, 0.0, math.nan, math.inf, share=0.3
        )
        name = rng.choice(["Aino", "AINO@@ ", "Ärla", "@", None])
        rows.append(
            (
                mmsi,
                at_hour(hours),
                name,
                *attributes,
                draught,
                None,
                at_hour(hours + rng.choice([0, 100])),
            )
        )
    return [*rows, (26, at_hour(0), None, None, None, None, 8.0, None, at_hour(0))]


def _generate_register(rng: random.Random) -> list[tuple]:
    return [
        (
            mmsi,
            rng.choice([*CLASSES[:3], None]),
            rng.choice([None, 0, 7000, 90 * mmsi]),
            rng.choice([10.0, 10.0, 0.0]),
        )
        for mmsi in [*range(2, 17), 555]
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all input tables as Parquet. If `empty` is set, tables that scale with traffic have no rows."""
    rng = random.Random(seed)
    reports = _generate_telemetry(rng)
    traffic_tables = {
        "telemetry": reports,
        "telemetry_lines": _generate_lines(rng, reports),
        "feed_messages": _generate_messages(rng),
        "vessel_metadata": _metadata(rng),
        "vessel_register": _generate_register(rng),
    }
    reference_tables = {
        "gates": GATES,
        "gate_revisions": REVISIONS,
        "sea_regions": REGIONS,
        "ports": PORTS,
    }
    for name, rows in {
        **(dict.fromkeys(traffic_tables, ()) if empty else traffic_tables),
        **reference_tables,
    }.items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            output_dir / f"{name}.parquet",
        )
    shared_id_reports = pq.read_table(output_dir / "telemetry.parquet").drop_columns(
        ["vessel_class", "capacity_dwt"]
    )
    pq.write_table(shared_id_reports, output_dir / "shared_id_reports.parquet")
    return str(output_dir)
