"""Derived inputs shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from tidegate.operators import cargo, cleaning, trends
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.gates import with_gate_distance
from tidegate.operators.refined_crossings import buffered_crossings
from tidegate.operators.skew import SkewProfile, measure_skew
from tidegate.sources.files import create_scratch_folder
from tidegate.sources.tables import Tables


class Inputs(Tables):
    """Input tables and the datasets derived from them with default parameters."""

    def scratch(self, label: str) -> str:
        """Create a scratch folder for query output."""
        return create_scratch_folder(self.spark, label)

    @cached_property
    def skew(self) -> SkewProfile:
        """Skew profile of the telemetry's high-volume days, computed once and reused across derived datasets."""
        return measure_skew(self.telemetry)

    def events(self) -> DataFrame:
        """Return the crossing events detected in the telemetry."""
        return detect_crossing_events(self.telemetry, self.gates, skew=self.skew)

    def events_with_draughts(self) -> DataFrame:
        """Return crossing events enriched with each vessel's latest and design draught."""
        return cargo.with_draughts(
            self.events(), self.vessel_metadata, self.vessel_register
        )

    def calendar(self) -> DataFrame:
        """Return one row per registered gate and day in the telemetry's date range."""
        return trends.build_gate_calendar(self.telemetry, self.gates)

    def daily_crossings(self) -> DataFrame:
        """Return the crossing count per gate and calendar day."""
        return trends.daily_crossings(self.events(), self.calendar())

    def clean(self, last_column: str | None = None) -> DataFrame:
        """Return cleaned reports with their positions and any additional columns through `last_column`."""
        return cleaning.clean_tracks(self.telemetry, self.gates, last_column, self.skew)

    def located(self, last_column: str | None = None) -> DataFrame:
        """Return cleaned reports with their gate distance."""
        return with_gate_distance(self.clean(last_column), self.gates)

    def located_with_cargo(self) -> DataFrame:
        """Return cleaned reports with gate distance, vessel class and capacity, excluding speed and course."""
        return self.located("capacity_dwt").drop("sog", "cog")

    def buffered_crossings(self) -> DataFrame:
        """Return crossings of the buffer zone around each gate line."""
        return buffered_crossings(self.located_with_cargo())
