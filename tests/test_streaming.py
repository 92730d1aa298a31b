"""Stream jobs restarted over a landing folder, with snapshots arriving out of order.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from regiostat.plans.cases import build_cases
from regiostat.plans.warehouse import Warehouse
from regiostat.streaming.listing_stream import listing_watch_stream, merge_updates, newest_links_aggregate, start_listing_watch
from regiostat.streaming.snapshot_stream import snapshot_refresh_stream, start_snapshot_refresh
from tests.tables import case_row, cases_df


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_stage", name))
    part = next(f for f in os.listdir(os.path.join(folder, "_stage", name)) if f.endswith(".parquet"))
    os.replace(os.path.join(folder, "_stage", name, part), os.path.join(folder, f"{name}.parquet"))


def snapshot(spark, snap, counts):
    return cases_df(spark, [case_row("01001", n, f"2022-02-{20 + i:02d}", snap, objectid=i) for i, n in enumerate(counts)])


def table(wh):
    return sorted((r.date.day, r.num_cases) for r in wh.read("cases").collect())


def test_snapshot_stream_keeps_newest(spark, scratch_dir):
    landing, wh, ckpt = f"{scratch_dir}/landing", Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/ckpt"
    os.makedirs(landing)

    def run():
        start_snapshot_refresh(spark, landing, wh, ckpt).awaitTermination()

    land(snapshot(spark, "2022-03-02", [1, 2, 3]), landing, "s2")
    run()
    assert table(wh) == [(20, 1), (21, 2), (22, 3)]
    land(snapshot(spark, "2022-03-01", [9, 9]), landing, "s1")
    run()
    assert table(wh) == [(20, 1), (21, 2), (22, 3)]
    land(snapshot(spark, "2022-03-03", [4, 5]), landing, "s3")
    run()
    run()
    expected = build_cases(snapshot(spark, "2022-03-03", [4, 5])).collect()
    assert table(wh) == sorted((r.date.day, r.num_cases) for r in expected)
    assert wh.label("cases") == "2022-03-03"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, fetched_at timestamp_ntz, html string")


def test_listing_watch_is_order_independent(spark, scratch_dir):
    t = dt.datetime(2022, 3, 1)
    # Made-up index pages; the second restates a date with a later link.
    first = pages(spark, [(1, t, '<a href="data_2022-03-01-01-00.ndjson.xz">a</a><a href="data_2022-03-02-05-00.ndjson.xz">b</a>')])
    second = pages(spark, [(2, t, '<A HREF="data_2022-03-02-09-00.ndjson.xz">c</A><a href="readme_2022-03-05.txt">r</a>')])
    results = []
    for order in ([("p1", first), ("p2", second)], [("p2", second), ("p1", first)]):
        base = f"{scratch_dir}/{order[0][0]}"
        landing, wh = f"{base}/landing", Warehouse(spark, f"{base}/wh")
        os.makedirs(landing)
        for name, df in order:
            land(df, landing, name)
            start_listing_watch(spark, landing, wh, f"{base}/ckpt").awaitTermination()
        results.append(sorted((r.link_date.isoformat(), r.href) for r in wh.read("newest_links").collect()))
    batch = newest_links_aggregate(first.unionByName(second)).where("_named").collect()
    assert results[0] == results[1] == sorted((r._day, r.href) for r in batch)
    assert results[0] == [
        ("2022-03-01", "data_2022-03-01-01-00.ndjson.xz"),
        ("2022-03-02", "data_2022-03-02-09-00.ndjson.xz"),
        ("2022-03-05", "readme_2022-03-05.txt"),
    ]


def test_newest_links_are_computed_in_tasks_of_their_own(spark, scratch_dir):
    def name_task(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch.assign(href=str(TaskContext.get().partitionId()))

    days = spark.range(0, 4, 1, 4).selectExpr("concat('2022-03-0', id + 1) as _day", "'' as href", "true as _named")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    merge_updates(wh, days.mapInPandas(name_task, days.schema))
    assert sorted(r.href for r in wh.read("newest_links").collect()) == ["0", "1", "2", "3"]


@pytest.mark.parametrize("as_folder", [False, True])
def test_snapshot_stream_over_grown_and_replaced_tables(spark, scratch_dir, as_folder):
    def put(df, name):
        land(df, scratch_dir, f"case_reports.parquet/{name}" if as_folder else "case_reports")

    def result():
        return sorted((r.date.day, r.num_cases) for r in snapshot_refresh_stream(spark, scratch_dir).collect())

    if as_folder:
        os.makedirs(f"{scratch_dir}/case_reports.parquet")
    put(snapshot(spark, "2022-03-02", [1, 2]), "a")
    assert result() == result() == [(20, 1), (21, 2)]
    put(snapshot(spark, "2022-03-03", [3, 4, 5]), "b")
    assert result() == [(20, 3), (21, 4), (22, 5)]
    put(snapshot(spark, "2022-03-03", [6, 7]), "b")
    assert result() == [(20, 6), (21, 7)]


@pytest.mark.parametrize("as_folder", [False, True])
def test_listing_watch_over_replaced_tables(spark, scratch_dir, as_folder):
    def put(day):
        page = pages(spark, [(1, dt.datetime(2022, 3, 1), f'<a href="data_{day}-01-00.ndjson.xz">made up</a>')])
        land(page, scratch_dir, "listing_pages.parquet/a" if as_folder else "listing_pages")

    if as_folder:
        os.makedirs(f"{scratch_dir}/listing_pages.parquet")
    for day in ("2022-03-01", "2022-03-02"):
        put(day)
        assert [r.link_date.isoformat() for r in listing_watch_stream(spark, scratch_dir).collect()] == [day]


def test_daily_refresh_stream_publishes_both_facts(spark, scratch_dir):
    from regiostat.plans.quality import Thresholds
    from regiostat.streaming.snapshot_stream import start_daily_refresh_stream
    from tests.tables import register_df, register_row, vaccinations_df, write_tables

    s1, s2 = snapshot(spark, "2022-03-01", [1, 2]), snapshot(spark, "2022-03-02", [3])
    vacc = vaccinations_df(spark, [("2022-03-01", "2022-02-20", "01001", "18-59", 2, 5), ("2022-03-02", "2022-02-20", "01001", "18-59", 2, 6)])
    register = register_df(spark, [register_row("01001", "Stadt", "Alpha", "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2)])
    source = write_tables(spark, {"case_reports": s1.unionByName(s2), "vaccination_reports": vacc, "district_register": register})
    landing, wh = f"{scratch_dir}/landing", Warehouse(spark, f"{scratch_dir}/wh")
    os.makedirs(landing)
    low = Thresholds(1, 1, 1)
    land(s1, landing, "s1")
    start_daily_refresh_stream(spark, landing, source, wh, f"{scratch_dir}/ckpt", low).awaitTermination()
    assert wh.label("cases") == wh.label("vaccinations") == "2022-03-01"
    land(s2, landing, "s2")
    start_daily_refresh_stream(spark, landing, source, wh, f"{scratch_dir}/ckpt", low).awaitTermination()
    assert wh.label("cases") == wh.label("vaccinations") == "2022-03-02"
    assert [r.complete_vaccination_count for r in wh.read("vaccinations").collect()] == [6]
