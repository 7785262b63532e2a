"""Mapping of vessel classes to commodities and energy estimates.

The figures assume a full cargo of the class's typical commodity. They are upper bounds derived from
capacity, not cargo measurements.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when


class Cargo(NamedTuple):
    """A commodity and its net calorific value in gigajoules per tonne."""

    commodity: str
    ncv_gj_per_t: float


EnergyFactors = Mapping[str, Cargo]

# Cargo by vessel class, with the default net calorific values of the 2006 IPCC Guidelines.
DEFAULT_ENERGY_FACTORS: EnergyFactors = {
    "crude_tanker": Cargo("crude_oil", 42.3),
    "product_tanker": Cargo("refined_products", 44.3),
    "lng_carrier": Cargo("lng", 48.0),
}
UNKNOWN_CARGO = Cargo("unknown", 0.0)


def _lookup_by_class(
    values_by_class: Mapping[str, str | float], default: str | float
) -> Column:
    lookup = when(isnull("vessel_class"), None)
    for vessel_class, value in values_by_class.items():
        lookup = lookup.when(col("vessel_class") == vessel_class, value)
    return lookup.otherwise(default)


def with_energy(
    df: DataFrame, factors: EnergyFactors = DEFAULT_ENERGY_FACTORS
) -> DataFrame:
    """Add `commodity`, `ncv_gj_per_t` and `energy_gj` from `vessel_class` and `capacity_dwt`.

    Classes are matched exactly. An unmatched class yields 'unknown' and zero energy; a null class yields nulls.
    """
    commodity = _lookup_by_class(
        {name: cargo for name, (cargo, _) in factors.items()}, UNKNOWN_CARGO.commodity
    )
    ncv = _lookup_by_class(
        {name: float(ncv) for name, (_, ncv) in factors.items()},
        UNKNOWN_CARGO.ncv_gj_per_t,
    )
    energy = col("capacity_dwt") * ncv
    return df.withColumns(
        {"commodity": commodity, "ncv_gj_per_t": ncv, "energy_gj": energy}
    )


def estimate_vessel_energy(
    telemetry: DataFrame, factors: EnergyFactors = DEFAULT_ENERGY_FACTORS
) -> DataFrame:
    """Estimate energy for each distinct class and capacity that a vessel has reported."""
    return with_energy(
        telemetry.select("mmsi", "vessel_class", "capacity_dwt").distinct(), factors
    )
