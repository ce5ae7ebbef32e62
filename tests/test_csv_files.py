import pytest

from spokehouse.models.staging import stage_trips
from spokehouse.plans.ingest import load_trip_files
from spokehouse.plans.warehouse import RAGGED_RECORDS
from spokehouse.queries.ingest import landed_schema_drift
from spokehouse.sources import csv_files, raw_files
from spokehouse.sources.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, TRIP_LAYOUTS
from spokehouse.sources.store import TableStore
from tests import by_hand
from tests.builders import (
    collect_column,
    make_csv_text,
    collect_dict,
    make_raw_df,
    ride,
    write_files,
)
from tests.expected import assert_same_rows

# Synthetic, intentionally malformed files. The long field pushes the next record into another input split.
LONG_FIELD = "x" * 5000
SCHEMA_DRIFT_FILES = {
    "trips/current/JC-202301.csv": f'start_lat,extra,ride_id,ride_id\r\n 40.1,{LONG_FIELD},a,z\r\n\r\n"",x,"b,""c""",y\r\n',
    "trips/current/JC-202302 +%.csv": 'ride_id,member_casual\nd,\nd,\nride_id,member_casual\ne\n \nf,x,y\ng,"open',
    "trips/current/source_file=JC-202303%3A.csv/part-0.csv": "ride_id\nh",
    "trips/current/JC-202304.csv": "ride_id,start_lat",
    "trips/current/JC-202305.csv": "",
    "trips/current/notes.txt": "ride_id\nnot a trip file",
    "trips/legacy/JC-201901.csv": "ride_id\nanother schema",
}


@pytest.fixture(params=[csv_files.WHOLE_FILE_BYTES, 10], ids=["whole", "split"])
def folder_of(spark, tmp_path, request):
    """Yield a factory that writes files and returns a CsvFolder that reads them whole or in 2,000-byte splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield lambda files: csv_files.CsvFolder(
        spark, write_files(tmp_path / "raw files", files), request.param
    )
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_boms_carriage_returns_and_repeated_headers_parse_identically_whole_or_split(
    folder_of,
):
    contents = [
        f"\ufeffride_id,x\r\nmarked,{LONG_FIELD}\r\nride_id,x\r\n",
        f'x,ride_id\r\n1,"2"\r\n{LONG_FIELD},far\r\n1,"2"\r',
        "\ufeffx,ride_id\r\nx,ride_id\r",
        "start_lat,ride_id\r",
    ]
    files = {
        f"trips/current/JC-20230{month}.csv": content
        for month, content in enumerate(contents, 1)
    }
    folder = folder_of(
        {
            **files,
            "weather.csv": "\ufefftime,snowfall_sum\n2021-01-01,1\r\n2021-01-02,2\r",
        }
    )
    ride_ids = collect_column(
        raw_files.read_trip_files(folder, CURRENT_LAYOUT), "ride_id"
    )
    assert sorted(ride_ids) == ['"2"\r', "2", "far", "marked", "ride_id", "ride_id\r"]
    snowfall_by_date = collect_dict(
        raw_files.read_weather_file(folder), "obs_date", "snowfall_sum"
    )
    assert snowfall_by_date == {"2021-01-01": "1", "2021-01-02": "2\r"}


def test_file_with_bom_preserves_all_trips(spark, folder_of):
    content = make_csv_text(
        CURRENT_LAYOUT, [ride(f"r{n}", "2023-06-01 08:00:00") for n in range(40)]
    )
    rides_df = raw_files.read_trip_files(
        folder_of({"trips/current/JC-202306.csv": "\ufeff" + content}), CURRENT_LAYOUT
    )
    assert (
        stage_trips(
            make_raw_df(spark, "trips_legacy"), csv_files.valid_records(rides_df)
        ).trips.count()
        == 40
    )


def test_matches_columns_by_name_and_quarantines_ragged_records(folder_of):
    records_df = raw_files.read_trip_files(
        folder_of(SCHEMA_DRIFT_FILES), CURRENT_LAYOUT
    )
    valid_df = csv_files.valid_records(records_df).select(
        "source_file", "ride_id", "start_lat", "member_casual"
    )
    expected_valid = [
        ("JC-202301.csv", "a", " 40.1", None),
        ("JC-202301.csv", 'b,"c"', None, None),
        *[("JC-202302 +%.csv", "d", None, None)] * 2,
        ("JC-202302 +%.csv", "ride_id", None, "member_casual"),
        ("JC-202303:.csv", "h", None, None),
    ]
    assert_same_rows(valid_df.collect(), expected_valid)
    expected_ragged = [
        ("trips/current/JC-202302 +%.csv", line)
        for line in ("e", " ", "f,x,y", 'g,"open')
    ]
    assert_same_rows(
        csv_files.ragged_records(records_df, "file_path").collect(), expected_ragged
    )


@pytest.mark.parametrize("layout", TRIP_LAYOUTS, ids=lambda layout: layout.system)
def test_landed_file_parsing_matches_csv_module(spark, data_dir, tmp_path, layout):
    files = by_hand.read_input_rows(data_dir, "landed_files")
    raw_dir = write_files(
        tmp_path / "raw",
        {"bucket_id={bucket_id}/{file_path}".format(**f): f["body"] for f in files},
    )
    trips_df = load_trip_files(spark, raw_dir, layout, str(tmp_path / "report"))

    layout_files = [
        file
        for file in files
        if file["file_path"].startswith(f"trips/{layout.system}/")
    ]
    expected = [
        (file["bucket_id"], file["file_path"], *record.values())
        for file in layout_files
        for record in by_hand.parse_valid_records(file["body"], layout)
    ]
    assert_same_rows(
        trips_df.select(*raw_files.FILE_METADATA_COLUMNS, *layout.columns).collect(),
        expected,
    )
    line_count = sum(
        len(by_hand.split_header_and_lines(file["body"])[1]) for file in layout_files
    )
    assert TableStore(spark, str(tmp_path / "report")).table(
        RAGGED_RECORDS
    ).count() == line_count - len(expected)


def test_schema_drift_of_landed_files(spark, data_dir):
    expected = []
    for file in by_hand.read_input_rows(data_dir, "landed_files"):
        layout = (
            LEGACY_LAYOUT
            if file["file_path"].startswith("trips/legacy/")
            else CURRENT_LAYOUT
        )
        header, lines = by_hand.split_header_and_lines(file["body"])
        columns = by_hand.fields_of(header)
        known_columns = [name for name in columns if name in layout.header]
        missing = ",".join(name for name in layout.header if name not in columns)
        extra = ",".join(name for name in columns if name not in known_columns)
        ragged_count = len(lines) - len(
            by_hand.parse_valid_records(file["body"], layout)
        )
        drift = (
            missing,
            extra,
            known_columns != sorted(known_columns, key=layout.header.index),
            len(lines),
            ragged_count,
        )
        expected.append((file["bucket_id"], file["file_path"], layout.system, *drift))
    assert_same_rows(landed_schema_drift(spark, data_dir).collect(), expected)


def test_schema_drift_of_empty_and_malformed_files(spark):
    drift_df = raw_files.schema_drift(
        make_raw_df(
            spark, "landed_files", [(1, *file) for file in SCHEMA_DRIFT_FILES.items()]
        )
    )
    actual = collect_dict(
        drift_df,
        "file_path",
        "missing_columns",
        "extra_columns",
        "is_reordered",
        "records",
        "ragged_records",
    )
    assert actual["trips/current/JC-202305.csv"] == (
        ",".join(CURRENT_LAYOUT.header),
        "",
        False,
        0,
        0,
    )
    assert actual["trips/current/JC-202301.csv"][1:] == ("extra", True, 2, 0)
    assert actual["trips/current/JC-202302 +%.csv"][1:] == ("", False, 7, 4)
