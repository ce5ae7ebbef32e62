import json
from datetime import date, datetime
from pathlib import Path

import pytest

from spokehouse.__main__ import main
from spokehouse.errors import DataQualityError
from spokehouse.plans import incremental, ingest
from spokehouse.queries import ingest as queries
from spokehouse.sources import archives
from spokehouse.sources.store import TableStore
from tests import by_hand
from tests.builders import (
    collect_column,
    collect_dict,
    make_raw_df,
    write_files,
    make_zip,
)
from tests.expected import assert_same_rows

# Synthetic archives, several of them intentionally invalid.
ARCHIVES = {
    "JC-201901-rdies.zip": make_zip(
        {
            "2019/a.csv": '"tripduration","x"\r\n"1","a,b"\r\n\r\n"2"',
            "__MACOSX/a.csv": "",
        }
    ),
    "JC-201902 .zip": make_zip(
        {"a.csv": "x,ride_id\nr1\n", "notes.txt": "", "B.CSV": ""}
    ),
    "JC-201903-a.zip": make_zip({"a.csv": "ride_id\nr2"})[:-9],
    "JC-201903-b.zip": make_zip({"a.csv": "ride_id\nnever tried"}),
    "JC-201904.zip": make_zip({"notes.txt": ""}),
    "JC-201905.zip": make_zip({"a.csv": "ride_id", "b.csv": "ride_id"}),
    "JC-201906.zip": make_zip({"a.csv": "Ride_Id\nr3"}),
    "JC-201907.zip": make_zip({"a.csv": ""}),
    "JC-201908.zip": make_zip({"a.csv": "ride_id\nlanded before"}),
    "JC-201812.zip": make_zip({"a.csv": "ride_id\ntoo early"}),
}


@pytest.fixture
def buckets(spark):
    listed_keys = [*ARCHIVES, "JC-201909.zip", "jc-201910.zip", "JC-201911.ZIP"]
    stored_archives = {
        **ARCHIVES,
        "JC-201912.zip": make_zip({"a.csv": "ride_id\nunlisted"}),
    }
    return ingest.Buckets(
        make_raw_df(
            spark,
            "bucket_listings",
            [(1, 1, "".join(f"<Key>{key}</Key>" for key in listed_keys))],
        ),
        make_raw_df(
            spark,
            "trip_archives",
            [(1, *archive) for archive in stored_archives.items()],
        ).coalesce(2),
        make_raw_df(
            spark,
            "landed_files",
            [(1, "trips/legacy/JC-201908.csv", ""), (2, "trips/x/JC-201901.csv", "")],
        ),
    )


def test_lands_only_valid_listed_archives_exactly_once(
    spark, buckets, tmp_path, stopped_before_commit
):
    landing_dir = str(tmp_path)
    with stopped_before_commit():
        ingest.land_archives(buckets, landing_dir, [2019])

    assert collect_dict(
        ingest.land_archives(buckets, landing_dir, [2019]),
        "month",
        "status",
        "system",
        "data_rows",
    ) == {
        "201901": ("ok", "legacy", 2),
        "201902": ("ok", "current", 1),
        "201903": ("unreadable", None, None),
        "201904": ("no_csv", None, None),
        "201905": ("many_csv", None, None),
        "201906": ("unknown_header", None, None),
        "201907": ("unknown_header", None, None),
        "201909": ("missing", None, None),
    }
    assert "ok" not in collect_column(
        ingest.land_archives(buckets, landing_dir, [2019]), "status"
    )
    store = TableStore(spark, landing_dir)
    expected = [
        ("legacy", "201901", 2, '"1","a,b"'),
        ("legacy", "201901", 4, '"2"'),
        ("current", "201902", 2, "r1"),
    ]
    assert_same_rows(
        store.table(ingest.RECORDS)
        .select("system", "month", "line_no", "line")
        .collect(),
        expected,
    )
    assert store.table(ingest.RECEIPTS).count() == 8


def test_exceeding_filter_key_limit_gives_same_result(
    spark, buckets, tmp_path, monkeypatch
):
    expected = ingest.land_archives(buckets, str(tmp_path / "few"), [2019]).collect()
    monkeypatch.setattr(ingest, "_MAX_FILTER_KEYS", 2)
    assert_same_rows(
        ingest.land_archives(buckets, str(tmp_path / "many"), [2019]).collect(),
        expected,
    )


def test_strict_ingest_commits_nothing_on_invalid_archive(spark, buckets, tmp_path):
    with pytest.raises(DataQualityError, match="JC-201903-a.zip.*unreadable"):
        ingest.land_archives(buckets, str(tmp_path), [2019], strict=True)
    assert TableStore(spark, str(tmp_path)).names == []


def test_unpacking_large_archive_in_chunks_preserves_all_lines(spark):
    lines = [f"{line_no},{'é' * 500}" for line_no in range(2, 10_002)]
    archive_df = make_raw_df(
        spark,
        "trip_archives",
        [(1, "key", make_zip({"a.csv": "\r\n".join(["ride_id,x", *lines])}))],
    )
    assert archives.inspect_archives(archive_df).first().data_rows == len(lines)
    assert collect_dict(
        archives.unpack_archives(archive_df), "line_no", "line"
    ) == dict(enumerate(lines, 2))


def test_archive_inspection_matches_reference_implementation(spark, data_dir):
    inspected = [
        row | by_hand.inspect_archive(row["payload"])
        for row in by_hand.read_input_rows(data_dir, "trip_archives")
    ]
    expected = [
        [
            row[name]
            for name in ("bucket_id", "object_key", *archives.INSPECTION_COLUMNS)
        ]
        for row in inspected
    ]
    assert_same_rows(queries.archive_inspection(spark, data_dir).collect(), expected)


def test_cli_ingests_download_directory(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "bucket", {"weather.json": make_weather_response()}
    )
    landing_dir = str(tmp_path / "landing")
    for key, payload in ARCHIVES.items():
        Path(source_dir, key).write_bytes(payload)
    assert main(["ingest", source_dir, landing_dir, "--years", "2018", "2019"]) == 0

    landed_keys = collect_column(
        TableStore(spark, f"{landing_dir}/trips").table(ingest.RECORDS), "object_key"
    )
    assert set(landed_keys) == {
        "JC-201812.zip",
        "JC-201901-rdies.zip",
        "JC-201902 .zip",
        "JC-201908.zip",
    }
    assert (
        TableStore(spark, f"{landing_dir}/weather_responses")
        .table(ingest.WEATHER_DAYS)
        .count()
        == 2
    )


def make_weather_response(**daily) -> str:
    return json.dumps({"daily": {"time": ["2020-01-01", "2020-01-02"], **daily}})


def test_lands_valid_weather_responses_and_reports_invalid_ones(spark, tmp_path):
    # Synthetic responses, each covering a different failure mode.
    invalid_bodies = [
        *(
            make_weather_response()[:-3],
            make_weather_response() + " x",
            f"{make_weather_response()},{make_weather_response()}",
            f"[{make_weather_response()}]",
            make_weather_response().replace('"', "'"),
        ),
        *(
            '{"error": true}',
            '{"daily": 3}',
            "",
            make_weather_response(time=["2020-02-30"]),
            make_weather_response(time=["2020-01-01", None]),
        ),
        *(
            make_weather_response(snowfall_sum=series)
            for series in ([1], [1, "2"], [1, True], [1, 2, [3]], [1, float("nan")], 3)
        ),
        *(
            make_weather_response() + ',{"end_of_body":true}]}',
            make_weather_response() + ',{"daily":{"time":""}}]}',
            '{}],"items":[{},' + make_weather_response(),
        ),
    ]
    valid_body = make_weather_response(
        snowfall_sum=[None, 2, 3], precipitation_sum=[1e-05, -0.5], other="ignored"
    ).replace(" ", "\n ")
    valid_body = valid_body.replace(
        "{", '{"end_of_body": "text", "items": 1, "corrupt": "no", ', 1
    )
    rows = [
        (response_id, datetime(2025, 1, 1), body)
        for response_id, body in enumerate(
            [valid_body, make_weather_response(time=[]), *invalid_bodies]
        )
    ]
    ingest.land_weather(
        make_raw_df(
            spark,
            "weather_responses",
            [(99, datetime(2025, 1, 1), make_weather_response())],
        ),
        str(tmp_path),
    )
    weather_df = ingest.land_weather(
        make_raw_df(spark, "weather_responses", rows), str(tmp_path)
    )

    expected = [
        (0, 1, date(2020, 1, 1), None, None, 1e-05, None, None),
        (0, 2, date(2020, 1, 2), None, None, -0.5, 2.0, None),
    ]
    assert_same_rows(weather_df.collect(), expected)
    store = TableStore(spark, str(tmp_path))
    assert sorted(
        collect_column(store.table(ingest.UNUSABLE_RESPONSES), "response_id")
    ) == list(range(2, len(rows)))
    (file,) = store.files(ingest.WEATHER_DAYS)
    assert (
        Path(file.removeprefix("file:")).read_text().splitlines()[2]
        == "2,2020-01-02,,,-0.5,2.0,"
    )


def test_weather_upsert_keeps_latest_response_per_day(spark, tmp_path):
    latest = (
        1,
        datetime(2025, 1, 2),
        make_weather_response(time=["2020-01-01"] * 2, snowfall_sum=[7, None]),
    )
    older = (5, datetime(2025, 1, 1), make_weather_response(snowfall_sum=[1, 1]))
    tied_with_older = (
        3,
        datetime(2025, 1, 1),
        make_weather_response(snowfall_sum=[2, 2]),
    )
    for batch in (
        [latest, tied_with_older],
        [older, latest, (9, datetime(2025, 2, 1), "{}")],
    ):
        weather_df = incremental.upsert_weather(
            make_raw_df(spark, "weather_responses", batch), str(tmp_path)
        )
    actual = collect_dict(
        weather_df, "weather_date", "snowfall_cm", "response_id", "responses"
    )
    assert actual == {date(2020, 1, 1): (None, 1, 3), date(2020, 1, 2): (1.0, 5, 2)}
