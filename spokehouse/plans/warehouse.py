"""Build the star schema in a table store and open it for reading."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from spokehouse.errors import DataQualityError
from spokehouse.functions.times import year_of
from spokehouse.models import facts, identity, sightings, staging, weather
from spokehouse.operators.folders import repartition_rare_values
from spokehouse.operators.joins import union_all
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.scratch import short_lived_scratch
from spokehouse.runtime.session import writing_unsorted
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources import raw_files
from spokehouse.sources.csv_files import CsvFolder, ragged_records, valid_records
from spokehouse.sources.schemas import (
    INPUT_SCHEMAS,
    TRIP_LAYOUTS,
    input_path,
    read_input,
)
from spokehouse.sources.store import TableStore

# Maps each star schema table to the (key column, time column) used in its summary.
TABLES = {
    "stg_trips": ("trip_id", "started_at"),
    "stg_weather": ("weather_date", "weather_date"),
    "station_sources": ("source_id", "first_seen"),
    "dim_station": ("station_key", "first_seen"),
    "dim_date": ("date_key", "date_key"),
    "fct_trips": ("trip_id", "date_key"),
}

# Monthly source files of the staged trips, with their raw row counts.
LOADED_FILES = "loaded_files"

# Legacy rows as raw strings. Ids are assigned by ranking those strings, so a month is renumbered if a file adds to it.
LEGACY_ROWS = "legacy_rows"

# Per-file copies of trips that may be duplicated across files, used if the highest-precedence file is withdrawn.
SUPERSEDED_COPIES = "spare_copies"

# Quarantine tables for records that a non-strict build could not load.
QUARANTINED_TRIPS = "quarantined_trips"
QUARANTINED_WEATHER = "quarantined_weather"
RAGGED_RECORDS = "ragged_records"

# Changes made by the latest refresh. Neither table exists after a full build.
STATION_KEY_MAP = "station_key_map"
RESTATED_TRIPS = "restated_trips"


@dataclass(frozen=True)
class RawData:
    """Raw, string-typed inputs to a warehouse build.

    Attributes:
        legacy, current: Trip rows of each schema, with their ``source_file``.
        weather: Daily weather rows; not needed if only trip tables are built.
        ragged: Lines that could not be split into columns, if the rows came from CSV.
    """

    legacy: DataFrame
    current: DataFrame
    weather: DataFrame | None = None
    ragged: DataFrame | None = None

    @classmethod
    def from_records(cls, *records: DataFrame) -> RawData:
        """Split CSV inputs (legacy, current and optionally weather) into valid and ragged records."""
        ragged = union_all(
            ragged_records(df, *raw_files.FILE_METADATA_COLUMNS) for df in records
        )
        return cls(
            *[
                valid_records(df).drop(*raw_files.FILE_METADATA_COLUMNS)
                for df in records
            ],
            ragged=ragged,
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, raw_folder: str) -> RawData:
        """Read the CSV files in ``raw_folder``. See :mod:`spokehouse.sources.raw_files` for the expected layout."""
        folder = CsvFolder(spark, raw_folder)
        readers = [
            partial(raw_files.read_trip_files, folder, layout)
            for layout in TRIP_LAYOUTS
        ]
        if (Location(spark, raw_folder) / "weather.csv").exists():
            readers.append(partial(raw_files.read_weather_file, folder))
        return cls.from_records(*run_concurrently(spark, readers))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> RawData:
        """Read the raw Parquet tables in ``data_dir``. The daily weather table is optional."""
        legacy, current = (
            read_input(spark, data_dir, f"trips_{layout.system}")
            for layout in TRIP_LAYOUTS
        )
        has_weather = Location(spark, input_path(data_dir, "weather_daily")).exists()
        return cls(
            legacy,
            current,
            read_input(spark, data_dir, "weather_daily") if has_weather else None,
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> RawData:
        """Create empty inputs for a job that only processes stored tables."""
        return cls(
            *[
                spark.createDataFrame([], INPUT_SCHEMAS[f"trips_{layout.system}"])
                for layout in TRIP_LAYOUTS
            ]
        )

    def require_sound_records(self) -> None:
        """Raise :class:`DataQualityError` with an offending file and line if any record is ragged."""
        if self.ragged is not None and (example := self.ragged.first()) is not None:
            raise DataQualityError(
                f"ragged record in {example.file_path}: {example.ragged_line!r}"
            )


class Warehouse:
    """A consistent snapshot of the stored tables and the rules used to build them."""

    def __init__(self, store: TableStore, rules: Rules = DEFAULT_RULES):
        self.store = store
        self.rules = rules
        self.spark = store.spark

    @staticmethod
    def open(spark: SparkSession, location: str) -> Warehouse:
        store = TableStore(spark, location)
        if "rules" not in store.notes:
            raise FileNotFoundError(f"no warehouse has been published at {location}")
        stored_rules = store.notes["rules"].items()
        return Warehouse(
            store,
            Rules(
                **{
                    name: tuple(v) if isinstance(v, list) else v
                    for name, v in stored_rules
                }
            ),
        )

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    @property
    def stg_trips(self) -> DataFrame:
        return self.table("stg_trips")

    @property
    def station_sources(self) -> DataFrame:
        return self.table("station_sources")

    @property
    def dim_station(self) -> DataFrame:
        return self.table("dim_station")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def fct_trips(self) -> DataFrame:
        return self.table("fct_trips")

    @property
    def valid_trips(self) -> DataFrame:
        return facts.valid_trips(self.fct_trips)

    def summary(self) -> DataFrame:
        """Return each table's row count, distinct key count and date range, computed from the stored files."""
        return union_all(
            self.table(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(key_column).alias("distinct_keys"),
                F.min(time_column).cast("date").alias("first_day"),
                F.max(time_column).cast("date").alias("last_day"),
            )
            for name, (key_column, time_column) in TABLES.items()
            if name in self.store
        )


class WarehouseBuild(Warehouse):
    """A warehouse that builds and writes each table lazily on first access.

    Readers of the location see the previous snapshot until :meth:`publish`. A ``strict``
    build raises :class:`DataQualityError` on malformed records instead of quarantining them.
    """

    def __init__(
        self,
        raw: RawData,
        location: str,
        rules: Rules = DEFAULT_RULES,
        strict: bool = False,
    ):
        super().__init__(TableStore(raw.legacy.sparkSession, location), rules)
        self._raw = raw
        self._strict = strict
        self._finished: set[str] = set()
        self._in_progress = {name: Lock() for name in TABLES}

    def table(self, name: str) -> DataFrame:
        if name in TABLES:
            with self._in_progress[name]:
                if name not in self._finished:
                    self.rebuild(name)
        return super().table(name)

    def rebuild(self, name: str) -> None:
        """Recompute a table from its upstream tables, overwrite it and clean up any scratch tables."""
        build_steps = {
            "stg_trips": self._stage_trips,
            "stg_weather": self._stage_weather,
            "station_sources": self._profile_ids,
            "dim_station": self._link_stations,
            "dim_date": self._lay_out_calendar,
            "fct_trips": self._key_trips,
        }
        with short_lived_scratch(self.spark):
            build_steps[name]()
        self.adopt(name)

    def adopt(self, *names: str) -> None:
        """Mark stored tables as already built, for example because a merge keeps them up to date."""
        self._finished.update(names)

    def run(self) -> Warehouse:
        """Build all remaining tables, processing trips and weather concurrently, and publish."""
        if self._raw.weather is None and "stg_weather" not in self._finished:
            raise FileNotFoundError("a full build needs the daily weather")
        run_concurrently(self.spark, [lambda: self.fct_trips, lambda: self.dim_date])
        self.store.unlist(STATION_KEY_MAP, RESTATED_TRIPS)
        return self.publish()

    def publish(self) -> Warehouse:
        """Atomically commit the tables written so far, making them visible to readers."""
        self.store.commit(rules=asdict(self.rules))
        return Warehouse.open(self.spark, self.store.location)

    def _stage_trips(self) -> None:
        raw = self._raw
        if self._strict:
            raw.require_sound_records()
            staging.require_well_formed(
                staging.build_quarantine(raw.legacy, raw.current)
            )

        def save(name: str, df: DataFrame) -> DataFrame:
            self.store.replace(name, df)
            return self.store.last_write(name)

        staged = staging.stage_trips(
            raw.legacy,
            raw.current,
            partial(save, LEGACY_ROWS),
            partial(save, "stg_trips"),
        )
        aux_tables = {**auxiliary_tables(staged), RAGGED_RECORDS: raw.ragged}
        write_tasks = [
            partial(self.store.replace, name, df)
            for name, df in aux_tables.items()
            if df is not None
        ]
        run_concurrently(
            self.spark,
            [partial(self.store.append, "stg_trips", staged.settled), *write_tasks],
        )

    def _stage_weather(self) -> None:
        if self._raw.weather is None:
            raise FileNotFoundError("the raw data holds no daily weather")
        malformed = weather.malformed_weather(self._raw.weather)
        if self._strict:
            weather.require_well_formed_weather(malformed)
        self.store.replace(QUARANTINED_WEATHER, malformed)
        self.store.replace("stg_weather", weather.stage_weather(self._raw.weather))

    def _profile_ids(self) -> None:
        self.store.replace("station_sources", sightings.station_sources(self.stg_trips))

    def _link_stations(self) -> None:
        self.store.replace(
            "dim_station",
            identity.build_station_dimension(self.station_sources, self.rules),
        )

    def _lay_out_calendar(self) -> None:
        self.store.replace(
            "dim_date",
            weather.build_date_dimension(self.table("stg_weather"), self.rules),
        )

    def _key_trips(self) -> None:
        trip_facts = facts.build_trip_facts(
            self.stg_trips, self.dim_station, self.rules
        )
        repartitioned = repartition_rare_values(
            trip_facts, year_of("started_at"), keys=self.stg_trips
        )
        with writing_unsorted(self.spark):
            self.store.replace("fct_trips", repartitioned, partition_by=["year"])


def auxiliary_tables(staged: staging.StagingResult) -> dict[str, DataFrame]:
    """Return the auxiliary tables stored alongside the staged trips, keyed by table name."""
    return {
        SUPERSEDED_COPIES: staged.spares,
        QUARANTINED_TRIPS: staged.quarantined,
        LOADED_FILES: staged.files,
    }


def build_warehouse(
    spark: SparkSession,
    raw_folder: str,
    location: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> Warehouse:
    """Build all six tables from a folder of raw CSV files and publish them at ``location``."""
    return WarehouseBuild(
        RawData.from_folder(spark, raw_folder), location, rules, strict
    ).run()
