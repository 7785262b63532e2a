"""Command-line interface with one subcommand per job. Tables are Parquet files or folders on any file system."""

import argparse
import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegate import schemas
from tidegate.functions.geometry import Box
from tidegate.jobs import (
    compaction,
    crossings,
    dimensions,
    incremental,
    observations,
    publishing,
)
from tidegate.operators import map_layers
from tidegate.operators.energy import DEFAULT_ENERGY_FACTORS, Cargo, EnergyFactors
from tidegate.operators.feed import GULF_OF_FINLAND
from tidegate.operators.gates import build_gate_metadata
from tidegate.plans import REPORT_DAY
from tidegate.plans.catalog import get_all_queries
from tidegate.session import build_session
from tidegate.sources import arrivals, files, site, storage
from tidegate.sources.crossing_dataset import read_crossings
from tidegate.sources.tables import create_default_gates
from tidegate.streaming import feed, monitors
from tidegate.streaming.crossings import LiveCrossings, LiveDailyFlux
from tidegate.streaming.settling import MAX_OUT_OF_ORDER_SECONDS, SettlingJob

_TELEMETRY_STREAMS = {
    "crossings": LiveCrossings,
    "daily-flux": LiveDailyFlux,
    "activity": monitors.ActivityWindows,
    "visits": monitors.GateVisits,
    "silences": monitors.SilenceAlerts,
    "health": monitors.ArrivalHealth,
}
_FEED_STREAMS = {
    "distinct-positions": feed.DistinctObservations,
    "draughts": feed.PositionsWithMetadata,
}
_MAP_LAYERS = {"globe": map_layers.globe_layer, "flat": map_layers.flat_layer}

_ARGUMENTS = {
    "--csv": {"required": True, "help": "folder with a <gate>.csv per gate"},
    "--telemetry": {"required": True, "help": "table of position reports"},
    "--archive": {"required": True, "help": "folder of the raw archive"},
    "--capture": {
        "required": True,
        "help": "folder of captured CSV: `results` in the output of `capture`",
    },
    "--messages": {"required": True, "help": "folder in which feed messages land"},
    "--lines": {"required": True, "help": "table of the lines of delivered CSV files"},
    "--metadata": {"required": True, "help": "table of vessel metadata reports"},
    "--revisions": {"required": True, "help": "table of edits to the gate registry"},
    "--regions": {"required": True, "help": "table of the boxes that feed each gate"},
    "--register": {"required": True, "help": "table of vessel classes and capacities"},
    "--landing": {
        "required": True,
        "help": "folder in which the stream's Parquet files land",
    },
    "--tables": {
        "required": True,
        "help": "folder with a <name>.parquet per input table",
    },
    "--gates": {"help": "gate registry (default: the straits of Hormuz and Malacca)"},
    "--dataset": {"required": True, "help": "folder of the crossing dataset"},
    "--site": {"required": True, "help": "folder of the published files"},
    "--model": {"required": True, "help": "folder of the capacity model"},
    "--out": {"required": True, "help": "folder to write to"},
    "--quarantine": {"required": True, "help": "folder for rejected input"},
    "--report": {"help": "file for the JSON report (default: <dataset>/_report.json)"},
    "--gate": {"required": True, "help": "name of the gate"},
    "--day": {
        "type": date.fromisoformat,
        "default": REPORT_DAY,
        "help": "UTC day (default: %(default)s)",
    },
    "--days": {
        "type": int,
        "default": crossings.OPEN_DAYS,
        "help": "number of days (default: %(default)s)",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last UTC day (default: that of the latest report)",
    },
    "--open-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC day that may still grow",
    },
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "file size (default: 128 MiB)",
    },
    "--factors": {
        "help": "JSON file that maps each vessel class to [commodity, GJ per tonne]"
    },
    "--multiline": {
        "action": "store_true",
        "help": "expect line breaks in quoted fields, and split no file",
    },
    "--box": {
        "type": float,
        "nargs": 4,
        "metavar": Box._fields,
        "default": GULF_OF_FINLAND,
        "help": "the waters to keep (default: the Gulf of Finland)",
    },
    "--seconds": {
        "type": float,
        "default": feed.CAPTURE_SECONDS,
        "help": "how long to capture (default: 60)",
    },
    "--every": {
        "default": "5 minutes",
        "help": "time between micro-batches (default: %(default)s)",
    },
    "--batch-bytes": {
        "type": int,
        "help": "most input per micro-batch (default: all that has landed)",
    },
    "--disorder": {
        "type": int,
        "default": MAX_OUT_OF_ORDER_SECONDS,
        "help": "seconds by which rows may land out of order",
    },
    "--drain": {"action": "store_true", "help": "process what has landed, then stop"},
    "--aggregates-only": {
        "action": "store_true",
        "help": "the site has no vessel ids or times",
    },
    "view": {"choices": ["table", "total", *_MAP_LAYERS]},
    "job": {"choices": [*_TELEMETRY_STREAMS, *_FEED_STREAMS]},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _load_gates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        storage.read_table(spark, args.gates, schemas.GATES)
        if args.gates
        else create_default_gates(spark)
    )


def _load_factors(spark: SparkSession, args: argparse.Namespace) -> EnergyFactors:
    if not args.factors:
        return DEFAULT_ENERGY_FACTORS
    return {
        vessel_class: Cargo(*cargo)
        for vessel_class, cargo in json.loads(
            files.read_text(spark, args.factors)
        ).items()
    }


def _load_telemetry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return storage.read_table(spark, args.telemetry, schemas.TELEMETRY)


def _metadata(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return storage.read_table(spark, args.metadata, schemas.VESSEL_METADATA)


def _load_regions_and_register(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    regions = storage.read_table(spark, args.regions, schemas.SEA_REGIONS)
    return regions, storage.read_table(spark, args.register, schemas.VESSEL_REGISTER)


def _print_per_gate(df: DataFrame) -> int:
    """Print a DataFrame with at most one row per gate as JSON lines, and return the row count."""
    rows = df.collect()
    for row in rows:
        print(json.dumps(row.asDict(), separators=(",", ":"), default=str))
    return len(rows)


def daily_flux(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the crossing dataset from CSV, and print one day's JSON report."""
    report_path = args.report or f"{args.dataset}/_report.json"
    gates = _load_gates(spark, args)
    factors = _load_factors(spark, args)
    crossings.run_daily_flux(
        args.csv, gates, args.dataset, args.day, report_path, factors, args.multiline
    )
    print(files.read_text(spark, report_path), end="")


def refresh_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute crossings for one gate, leaving other gates unchanged."""
    gates = _load_gates(spark, args)
    factors = _load_factors(spark, args)
    crossings.refresh_gate(
        _load_telemetry(spark, args), gates, args.dataset, args.gate, factors
    )


def refresh_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute crossings for a date range across all gates, leaving other days unchanged."""
    gates = _load_gates(spark, args)
    factors = _load_factors(spark, args)
    crossings.refresh_days(
        _load_telemetry(spark, args),
        gates,
        args.dataset,
        args.days,
        args.last_day,
        factors,
    )


def refresh_recent(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute crossings for the latest days from the archive, without reading older chunks."""
    gates = _load_gates(spark, args)
    factors = _load_factors(spark, args)
    crossings.refresh_from_archive(
        args.archive, gates, args.dataset, args.days, args.last_day, factors
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the crossing dataset's closed date partitions, in place."""
    compaction.compact_dataset(spark, args.dataset, args.open_day, args.file_bytes)


def merge_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of telemetry into the crossing dataset."""
    incremental.merge_batch(
        _load_telemetry(spark, args),
        _load_gates(spark, args),
        args.dataset,
        _load_factors(spark, args),
    )


def replay_gates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess all history with revised gates into a new dataset, and write a comparison with the current flux."""
    current_crossings = read_crossings(spark, args.dataset)
    replay_path = f"{args.out}/crossings"
    comparison_df = crossings.replay_with_registry(
        _load_telemetry(spark, args),
        current_crossings,
        _load_gates(spark, args),
        replay_path,
    )
    storage.replace_table(comparison_df, f"{args.out}/comparison")


def feed_flux(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the crossing dataset from landed feed messages, and write its daily flux."""
    messages = storage.read_table(spark, args.messages, schemas.FEED_MESSAGES)
    flux = crossings.run_feed_flux(
        messages,
        *_load_regions_and_register(spark, args),
        _load_gates(spark, args),
        args.dataset,
    )
    storage.replace_table(flux, args.out)


def daily_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON report for each day in the crossing dataset."""
    crossings.write_daily_reports(spark, args.dataset, args.out)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the crossing dataset for the map and table pages."""
    if args.aggregates_only:
        publishing.publish_aggregates(
            publishing.stored_events(spark, args.dataset), args.site
        )
        site.write_gate_metadata(
            build_gate_metadata(_load_gates(spark, args)), args.site
        )
    else:
        publishing.publish_dataset(args.dataset, _load_gates(spark, args), args.site)


def publish_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the crossing dataset from captured CSV, and publish it."""
    dimension_tables = *_load_regions_and_register(spark, args), _load_gates(
        spark, args
    )
    publishing.publish_capture(args.capture, *dimension_tables, args.dataset, args.site)


def page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a page's published data for one day as JSON: one line per gate, or a single line for the total."""
    if args.view == "total":
        _print_per_gate(
            publishing.published_headline(
                spark, args.site, args.day, args.aggregates_only
            )
        )
        return
    read_flux = (
        publishing.aggregate_flux if args.aggregates_only else publishing.published_flux
    )
    day_flux = read_flux(spark, args.site, args.day)
    if args.view == "table":
        _print_per_gate(map_layers.flux_table(day_flux))
    else:
        _print_per_gate(
            _MAP_LAYERS[args.view](day_flux, site.read_gate_metadata(spark, args.site))
        )


def check_site(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the gates whose published data is stale, and fail if there are any."""
    events = read_crossings(spark, args.dataset, [args.day])
    stale_count = _print_per_gate(
        publishing.published_drift(
            args.site, events, _load_gates(spark, args), args.day
        )
    )
    return 1 if stale_count else 0


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw telemetry by arrival date."""
    observations.archive_telemetry(_load_telemetry(spark, args), args.out)


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the observation table from raw telemetry, quarantining invalid reports."""
    reports = observations.clean_telemetry(
        _load_telemetry(spark, args), _load_gates(spark, args), args.quarantine
    )
    observations.store_observations(reports, args.out)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge delivered CSV lines into the observation table."""
    lines = storage.read_table(spark, args.lines, schemas.TELEMETRY_LINES)
    observations.merge_deliveries(
        lines, _load_gates(spark, args), args.out, args.quarantine
    )


def revise_gates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply valid revisions to the gate registry."""
    revisions = storage.read_table(spark, args.revisions, schemas.GATE_REVISIONS)
    dimensions.revise_registry(
        _load_gates(spark, args), revisions, args.out, args.quarantine
    )


def upsert_vessels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert one batch of metadata reports into the vessel table."""
    dimensions.upsert_vessels(spark, [_metadata(spark, args)], args.out)


def learn_capacity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a model that predicts deadweight from ship type and dimensions."""
    register = storage.read_table(spark, args.register, schemas.VESSEL_REGISTER)
    dimensions.train_capacity_model(_metadata(spark, args), register, args.model)


def estimate_capacity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate each vessel's deadweight with a saved model, and write the results."""
    storage.replace_table(
        dimensions.estimate_capacity(_metadata(spark, args), args.model), args.out
    )


def capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write feed positions within a bounding box to CSV, and print a JSON summary."""
    job = feed.Capture(args.out, Box(*args.box))
    job.run(
        arrivals.read_stream(spark, args.messages, schemas.FEED_MESSAGES),
        None if args.drain else args.seconds,
    )
    print(files.read_text(spark, job.summary_path), end="")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job."""
    if args.job in _FEED_STREAMS:
        job = _FEED_STREAMS[args.job](args.out)
        schema = schemas.FEED_MESSAGES
    else:
        job = _TELEMETRY_STREAMS[args.job](_load_gates(spark, args), args.out)
        schema = schemas.TELEMETRY
    if isinstance(job, SettlingJob):
        job.disorder_seconds = args.disorder
    writer = job.writer(
        arrivals.read_stream(spark, args.landing, schema, args.batch_bytes)
    )
    if args.drain:
        arrivals.drain(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    storage.replace_table(get_all_queries()[args.name](spark, args.tables), args.out)


_COMMANDS = {
    daily_flux: "--csv --dataset --day --gates --factors --report --multiline",
    refresh_gate: "--telemetry --dataset --gate --gates --factors",
    refresh_days: "--telemetry --dataset --days --last-day --gates --factors",
    refresh_recent: "--archive --dataset --days --last-day --gates --factors",
    compact: "--dataset --open-day --file-bytes",
    merge_batch: "--telemetry --dataset --gates --factors",
    replay_gates: "--telemetry --dataset --out --gates",
    feed_flux: "--messages --regions --register --dataset --out --gates",
    daily_reports: "--dataset --out",
    publish: "--dataset --site --gates --aggregates-only",
    publish_capture: "--capture --regions --register --dataset --site --gates",
    page: "view --site --day --aggregates-only",
    check_site: "--dataset --site --day --gates",
    archive: "--telemetry --out",
    clean: "--telemetry --out --quarantine --gates",
    backfill: "--lines --out --quarantine --gates",
    revise_gates: "--revisions --out --quarantine --gates",
    upsert_vessels: "--metadata --out",
    learn_capacity: "--metadata --register --model",
    estimate_capacity: "--metadata --model --out",
    capture: "--messages --out --box --seconds --drain",
    stream: "job --landing --out --gates --every --batch-bytes --disorder --drain",
    query: "name --tables --out",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tidegate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    return args.run(spark or build_session(), args) or 0
