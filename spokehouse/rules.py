"""Assumptions about the bike-share network, and configurable business thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The two file schemas: before and after the operator's system migration.
LEGACY = "legacy"
CURRENT = "current"
LAST_LEGACY_MONTH = date(2021, 1, 1)

# Filename prefix shared by all of the network's monthly files and archives.
FILE_PREFIX = "JC-"

# Service areas. The network operates in the first two, but rides can also end in New York.
JERSEY_CITY = "Jersey City"
HOBOKEN = "Hoboken"
NEW_YORK = "New York"
HOME_AREAS = (JERSEY_CITY, HOBOKEN)
AREAS = (JERSEY_CITY, HOBOKEN, NEW_YORK)

# Service area by station id prefix. Ids without a prefix are classified by the Hudson River's longitude.
AREA_OF_ID_PREFIX = {"HB": HOBOKEN, "JC": JERSEY_CITY}
RIVER_LONGITUDE = -74.025

# Station name keywords that identify operations sites, which are closed to riders.
OPERATIONS_SITE_WORDS = ("depot", "warehouse")


@dataclass(frozen=True)
class Rules:
    """Business thresholds shared by the warehouse build and the analyses.

    Attributes:
        first_year, last_year: The reporting period, both inclusive.
        min_sightings: Minimum number of trip endpoints for a station id to count as a valid dock.
        max_link_days: Maximum gap in activity between a station id and its successor.
        max_link_m: Maximum distance between a station id and its successor.
        max_link_degrees: Maximum latitude and longitude differences for such a pair, or None for no limits.
        min_trip_minutes, max_trip_minutes: Range of plausible trip durations, both inclusive.
        wet_mm: Precipitation at or above which a day is wet.
        dry_mm: Precipitation below which a day is dry.
        min_outage_days: Minimum number of days without a departure to count as an outage.
        peak_hours: First and last clock hour of the morning peak.
        peak_years: Number of most recent years in the period used to analyse current commuting patterns.
        walking_m: Maximum distance a rider is assumed to walk to another dock.
    """

    first_year: int = 2019
    last_year: int = 2024
    min_sightings: int = 10
    max_link_days: int = 60
    max_link_m: float = 150.0
    max_link_degrees: tuple[float, float] | None = (0.002, 0.003)
    min_trip_minutes: float = 1.0
    max_trip_minutes: float = 1440.0
    wet_mm: float = 5.0
    dry_mm: float = 0.5
    min_outage_days: int = 14
    peak_hours: tuple[int, int] = (7, 9)
    peak_years: int = 2
    walking_m: float = 500.0

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not be after last_year")
        if self.max_link_days <= 0 or self.max_link_m <= 0 or self.walking_m <= 0:
            raise ValueError("max_link_days, max_link_m and walking_m must be positive")

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)


DEFAULT_RULES = Rules()
