"""Tests that facts are written to year partitions without a sort, so task memory does not grow with row count."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, regexp_extract

from spokehouse.operators.folders import repartition_rare_values
from spokehouse.plans.warehouse import RawData, WarehouseBuild
from spokehouse.runtime.session import MAX_OPEN_WRITERS
from tests.builders import collect_dict, make_raw_df, ride
from tests.executed import executed_plans, filter_write_plans


def make_warehouse_build(spark, output_dir, years):
    rides = [ride(f"R{n}", f"{year}-03-01 08:00:00") for n, year in enumerate(years)]
    raw = RawData(
        make_raw_df(spark, "trips_legacy"),
        make_raw_df(spark, "trips_current", rides).coalesce(1),
    )
    return WarehouseBuild(raw, str(output_dir))


def test_fact_write_avoids_sort_and_preserves_all_years(spark, tmp_path):
    years = [*range(2000, 2025)] * 2
    builder = make_warehouse_build(spark, tmp_path, years)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with executed_plans(spark) as plans:
        facts_df = builder.fct_trips
    (write_plan,) = filter_write_plans("fct_trips", plans)
    assert ") Sort" not in write_plan and spark.conf.get(conf_key) == original_value
    assert collect_dict(facts_df, "trip_id", "year") == {
        f"R{n}": year for n, year in enumerate(years)
    }


def test_largest_task_stays_below_open_writer_limit_despite_rare_years(spark, tmp_path):
    years = [*range(1980, 2005), *[2023] * 20]
    facts_df = make_warehouse_build(spark, tmp_path, years).fct_trips
    task_id = regexp_extract(input_file_name(), "/part-([0-9]+)", 1)
    task_by_year = dict(facts_df.select("year", task_id).collect())
    assert Counter(task_by_year.values())[task_by_year[2023]] < MAX_OPEN_WRITERS
    assert collect_dict(facts_df, "trip_id", "year") == {
        f"R{n}": year for n, year in enumerate(years)
    }


@pytest.mark.parametrize("undated", [1, 9])
def test_repartition_rare_values_preserves_duplicates_and_nulls(spark, undated):
    years = [*range(2000, 2025)] * 2 + [None] * undated
    df = spark.createDataFrame([(year,) for year in years], "year long")
    assert Counter(
        row.year for row in repartition_rare_values(df, col("year"), df).collect()
    ) == Counter(years)


def test_repartition_rare_values_is_noop_below_open_writer_limit(spark):
    df = spark.range(MAX_OPEN_WRITERS - 1)
    assert repartition_rare_values(df, col("id"), df) is df
