"""Layout, API and ride jobs against their reference SQL, plus layout properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.plans import api, layout, rides
from ridelake.plans.sql import reference_sql
from ridelake.sinks.evolving import write_load
from ridelake.sinks.fs import total_size
from ridelake.sinks.tables import without_sorting
from tests.compare import assert_same_rows, duck_columns, duck_rows, spark_rows

QUERIES = {
    "yellow_day_partitioned_table": layout.yellow_day_partitioned_table,
    "yellow_partitioned_clustered_table": layout.yellow_partitioned_clustered_table,
    "partition_pruned_distinct_vendors": layout.partition_pruned_distinct_vendors,
    "partition_row_counts": layout.partition_row_counts,
    "clustered_vendor_count": layout.clustered_vendor_count,
    "dropoff_month_vendor_scan": layout.dropoff_month_vendor_scan,
    "range_partitioned_table": layout.range_partitioned_table,
    "ingestion_time_partitioned_table": layout.ingestion_time_partitioned_table,
    "zone_delete_where": layout.zone_delete_where,
    "table_truncate": layout.table_truncate,
    "trip_export_files": layout.trip_export_files,
    "trip_month_backfill": layout.trip_month_backfill,
    "api_pages_read": api.api_pages_read,
    "api_mixed_type_split": api.api_mixed_type_split,
    "api_records_normalize": api.api_records_normalize,
    "api_replace_load": api.api_replace_load,
    "api_append_load": api.api_append_load,
    "api_incremental_load": api.api_incremental_load,
    "api_load_state": api.api_load_state,
    "earliest_loaded_dropoff": api.earliest_loaded_dropoff,
    "ride_merge_load": rides.ride_merge_load,
    "ride_history_append": rides.ride_history_append,
    "keyed_ride_insert": rides.keyed_ride_insert,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    sql = reference_sql(name)
    assert df.columns == duck_columns(duck, sql)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_partitions_in_range(spark, sf001, tmp_path):
    y = spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet")
    path = str(tmp_path / "by_day")
    layout.build_day_partitioned(spark, y, path)
    from ridelake.sinks.tables import read_date_range
    rows = read_date_range(spark, path, "pickup_date", "tpep_pickup_datetime", "2019-06-01", "2019-06-30")
    plan = _plan(rows.select("VendorID"))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "ReadSchema: struct<VendorID:bigint,tpep_pickup_datetime:timestamp_ntz>" in plan


def test_month_scan_reads_two_columns(spark, sf001):
    plan = _plan(layout.dropoff_month_vendor_scan(spark, sf001))
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert sorted(read_schema.split(",")) == ["VendorID:bigint", "tpep_dropoff_datetime:timestamp_ntz"]
    assert "PartitionFilters" in plan


def test_clustered_files_are_sorted_by_vendor(spark, sf001, tmp_path):
    y = spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet")
    path = str(tmp_path / "clustered")
    layout.build_dropoff_clustered(spark, y, path)
    import glob
    import pyarrow.parquet as pq
    files = glob.glob(f"{path}/dropoff_date=2019-0*/*.parquet")
    assert files
    for f in files[:50]:
        v = pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()
        nulls = sum(x is None for x in v)
        assert all(x is None for x in v[:nulls])
        rest = v[nulls:]
        assert rest == sorted(rest)


def test_backfill_rerun_changes_nothing(spark, sf001, tmp_path):
    y = spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet")
    g = spark.read.parquet(f"{sf001}/green_trips_raw.parquet")
    target = str(tmp_path / "backfill")
    first = sorted(spark_rows(layout.backfill(spark, {"yellow": y, "green": g}, target, "2021-01-01", "2021-06-01")))
    size1 = spark.read.parquet(target).count()
    second = sorted(spark_rows(layout.backfill(spark, {"yellow": y, "green": g}, target, "2021-01-01", "2021-06-01")))
    assert first == second
    assert spark.read.parquet(target).count() == size1


def test_backfill_reports_missing_months(spark, sf001, tmp_path):
    y = spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet").where(
        ~F.col("filename").startswith("yellow_tripdata_2021-03"))
    out = {(r["service"], r["month"].month): r for r in
           layout.backfill(spark, {"yellow": y}, str(tmp_path / "t"), "2021-02-01", "2021-04-01").collect()}
    assert out[("yellow", 3)]["status"] == "missing" and out[("yellow", 3)]["rows"] == 0
    assert out[("yellow", 2)]["status"] == "loaded"


def test_delete_keeps_rows_where_predicate_is_null(spark, tmp_path):
    from ridelake.sinks.tables import create_table_as, delete_where
    path = str(tmp_path / "z")
    create_table_as(spark.createDataFrame([(1, "a"), (None, "b"), (142, "c")], "locationid bigint, n string"), path)
    out = sorted(spark_rows(delete_where(spark, path, "locationid = 142", str(tmp_path / "s"))),
                 key=lambda r: r[1])
    assert out == [(1, "a"), (None, "b")]


def test_truncate_keeps_schema(spark, tmp_path):
    from ridelake.sinks.tables import create_table_as, truncate
    path = str(tmp_path / "z")
    df = spark.createDataFrame([(1, "a")], "locationid bigint, n string")
    create_table_as(df, path)
    out = truncate(spark, path)
    assert out.count() == 0 and out.schema == df.schema
    assert spark.read.parquet(path).schema == df.schema


def test_keyed_insert_refuses_conflicts(spark, tmp_path):
    from ridelake.sinks.tables import KeyConflict, insert_keyed
    path = str(tmp_path / "k")
    ok = spark.createDataFrame([("a", 1), ("b", 1)], "record_hash string, batch_id bigint")
    assert insert_keyed(spark, ok, path, "record_hash").count() == 2
    with pytest.raises(KeyConflict):
        insert_keyed(spark, spark.createDataFrame([("c", 2), ("a", 2)], ok.schema), path, "record_hash")
    with pytest.raises(KeyConflict):
        insert_keyed(spark, spark.createDataFrame([("d", 2), ("d", 3)], ok.schema), path, "record_hash")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_cursor_load_is_independent_of_session_time_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        state = {r["run"]: r for r in api.api_load_state(spark, sf001).collect()}
        earliest = api.earliest_loaded_dropoff(spark, sf001).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert state[2]["rows_loaded"] == 0
    import datetime as dt
    assert earliest >= dt.datetime(2009, 6, 15)


def test_multiset_compare_sees_copies_and_nulls(spark):
    ref = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    same = spark.createDataFrame([(2, None), (1, "a"), (1, "a")], ref.schema)
    lost_copy = spark.createDataFrame([(1, "a"), (2, None)], ref.schema)
    null_changed = spark.createDataFrame([(1, "a"), (1, "a"), (2, "")], ref.schema)
    extra = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], ref.schema)
    out = {r["name"]: (r["rows"], r["same"]) for r in layout.multiset_compare(
        ref, {"same": same, "lost": lost_copy, "null": null_changed, "extra": extra}).collect()}
    assert out == {"same": (3, True), "lost": (2, False), "null": (3, False), "extra": (4, False)}


def test_multiset_compare_shuffles_no_rows(spark):
    ref = spark.createDataFrame([(None, 1, 2.5), (1, 1, 0.0)], "a int, b int, `c.d` double")
    moved = spark.createDataFrame([(1, None, 2.5), (1, 1, 0.0)], ref.schema)
    found = layout.multiset_compare(ref, {"moved": moved, "itself": ref})
    assert "hashpartitioning" not in _plan(found)
    assert {r["name"]: r["same"] for r in found.collect()} == {"moved": False, "itself": True}


def test_text_exports_are_compressed(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "'the same words in every row' AS text")
    for fmt in ("csv", "jsonl"):
        path = layout.export_files(rows, str(tmp_path), fmt)
        assert total_size(spark, path) < 200_000
        assert layout.read_export(spark, path, fmt, rows.schema).count() == 20_000


def test_partitioned_write_without_sorting(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW numbers AS SELECT id, id % 3 AS part FROM range(9)")
    spark.sql("CREATE TABLE IF NOT EXISTS unsorted_parts (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)")
    insert = "EXPLAIN INSERT INTO unsorted_parts SELECT * FROM numbers"
    assert "Sort [" in spark.sql(insert).first()[0]
    with without_sorting(spark):
        assert "Sort [" not in spark.sql(insert).first()[0]
    assert "Sort [" in spark.sql(insert).first()[0]
    spark.sql("DROP TABLE unsorted_parts")


def test_append_load_recovers_from_a_stop_before_its_state_row(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/api_trip_pages.parquet")
    dest, state = str(tmp_path / "trips"), str(tmp_path / "_loads")
    first = api.normalized_records(spark, pages, "load_1")
    assert api.load_append(first, dest, state, "load_1")
    n = first.count()
    # a load that wrote its data but stopped before recording its state row
    partial = api.normalized_records(spark, pages, "load_2").limit(10)
    write_load(partial, dest, "_load_id", "load_2")
    seen = {r["_load_id"]: r["count"] for r in
            api.committed(spark, dest, state, "_load_id").groupBy("_load_id").count().collect()}
    assert seen == {"load_1": n}
    assert api.load_append(api.normalized_records(spark, pages, "load_2"), dest, state, "load_2")
    assert not api.load_append(first, dest, state, "load_1")
    seen = {r["_load_id"]: r["count"] for r in
            api.committed(spark, dest, state, "_load_id").groupBy("_load_id").count().collect()}
    assert seen == {"load_1": n, "load_2": n}


def test_recluster_sorts_chosen_partitions_only(spark, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    from ridelake.sinks.tables import recluster
    path = str(tmp_path / "t")
    rows = [(v, d) for d in ("2020-01-01", "2020-01-02") for v in (2, None, 1, 2, 1)]
    df = spark.createDataFrame(rows, "VendorID bigint, d string").withColumn("dropoff_date", F.col("d").cast("date"))
    df.repartition(3).write.partitionBy("dropoff_date").parquet(path)
    untouched = sorted(glob.glob(f"{path}/dropoff_date=2020-01-02/*.parquet"))
    out = recluster(spark, path, "dropoff_date", ["VendorID"], partitions=["2020-01-01"])
    assert out.count() == len(rows)
    files = glob.glob(f"{path}/dropoff_date=2020-01-01/*.parquet")
    values = [v for f in sorted(files) for v in pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()]
    assert len(files) == 1 and values == [None, 1, 1, 2, 2]
    assert sorted(glob.glob(f"{path}/dropoff_date=2020-01-02/*.parquet")) == untouched
    assert all(os.path.exists(f) for f in untouched)


def test_layouts_are_built_once_for_the_same_files(spark, tmp_path):
    import datetime as dt

    def write(vendor):
        rows = [(vendor, dt.datetime(2019, 6, d), dt.datetime(2019, 6, d)) for d in (1, 2)]
        (spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
              .write.mode("overwrite").parquet(str(tmp_path / "yellow_trips_raw.parquet")))
    write(1)
    paths = [layout.kept_layout(spark, str(tmp_path), "yellow_by_pickup_date") for _ in range(2)]
    assert paths[0] == paths[1]
    write(2)
    assert layout.kept_layout(spark, str(tmp_path), "yellow_by_pickup_date") != paths[0]
    assert [r[0] for r in layout.partition_pruned_distinct_vendors(spark, str(tmp_path)).collect()] == [2]
