from spokehouse.queries import reports
from tests.builders import collect_dict, ride, write_tables
from tests.executed import executed_plans, filter_write_plans


def test_export_from_raw_tables_writes_fact_table_without_sort(spark, tmp_path):
    rides = [ride(f"R{n}", f"{2019 + n % 6}-03-01 08:00:00") for n in range(24)]
    with executed_plans(spark) as plans:
        manifest_df = reports.export_dashboard(
            spark, write_tables(tmp_path, trips_current=rides)
        )
    (write_plan,) = filter_write_plans("fct_trips", plans)
    assert ") Sort" not in write_plan
    totals = collect_dict(manifest_df, "extract_name", "total_trips")
    assert (
        len(totals) == 7
        and totals["monthly_trips"]
        == totals["hourly_profile"]
        == totals["rider_mix"]
        == 24
    )
