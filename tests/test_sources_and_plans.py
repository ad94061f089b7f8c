"""Readers, writers, samples, the report bundle, and the shape of the physical plans."""

from __future__ import annotations

import bz2
import os
from collections import Counter

import oracle
import pytest
from contrail import session
from contrail.operators import audits, cancellations, penalty, sampling
from contrail.plans import bundle, jobs
from contrail.sources import flights, reports
from contrail.sources.flights import FIELD_NAMES, RAW_COLUMNS
from pyspark.sql import functions as F


def test_yearly_csv_files_read_by_position(spark, odd_dir, scratch):
    raw = jobs.raw_flights(spark, odd_dir)
    want = oracle.spark_rows(raw.where(raw.source_file.isin("1999.csv.bz2", "2000.csv.bz2")))
    # Write two yearly files, one plain and one bzip2, with a header line.
    for year in (1999, 2000):
        rows = raw.where(raw.source_file == f"{year}.csv.bz2").select(*FIELD_NAMES).collect()
        text = ",".join(FIELD_NAMES) + "\n" + "".join(
            ",".join("" if v is None else v for v in r) + "\n" for r in rows
        )
        assert all("," not in (v or "") and '"' not in (v or "") for r in rows for v in r)
        path = os.path.join(scratch, f"{year}.csv.bz2")
        with open(path, "wb") as f:
            f.write(bz2.compress(text.encode()))
    got = flights.read_flight_csv(spark, flights.yearly_paths(scratch, 1999, 2000))
    # Empty CSV fields read back as null, as empty text does in the yearly files.
    got_rows = oracle.spark_rows(got)
    norm = [tuple(None if v == "" else v for v in r) for r in want]
    assert got_rows == oracle.normalise(norm)


def test_year_range_selects_by_file(spark, odd_dir):
    some = jobs.load_flights_year_range(spark, odd_dir, 2000, 2001)
    files = {r.source_file for r in some.select("source_file").distinct().collect()}
    assert files == {"2000.csv.bz2", "2001.csv.bz2"}
    plan = _plan(some.sparkSession.read.parquet(f"{odd_dir}/flights.parquet").transform(
        lambda raw: flights.select_file_years(raw, 2000, 2001)))
    assert "GreaterThanOrEqual(source_file,2000)" in plan and "LessThan(source_file,2002)" in plan


def test_sample_is_exact_size_without_replacement_and_repeatable(spark, odd_dir):
    raw = jobs.raw_flights(spark, odd_dir)
    first = oracle.spark_rows(sampling.sample_flights(raw, 25, seed=7))
    again = oracle.spark_rows(sampling.sample_flights(raw.repartition(5), 25, seed=7))
    other = oracle.spark_rows(sampling.sample_flights(raw, 25, seed=8))
    assert len(first) == 25 and first == again and first != other
    copies = Counter(tuple(r) for r in raw.collect())
    for row in set(first):
        assert first.count(row) <= copies[row]
    assert sampling.sample_flights(raw.limit(3), 5).count() == 3


def test_sample_by_position_opens_only_the_files_it_needs(spark, odd_dir, scratch):
    raw, path = jobs.raw_flights(spark, odd_dir), f"{scratch}/flights.parquet"
    raw.repartition(9).write.parquet(path)
    found = sampling.sample_flight_table(spark, path, 2, seed=3)
    first, copies = oracle.spark_rows(found), Counter(oracle.spark_rows(raw))
    assert len(first) == 2 and not Counter(first) - copies
    assert first == oracle.spark_rows(sampling.sample_flight_table(spark, path, 2, seed=3))
    every = sampling.sample_flight_table(spark, path, 10**6)
    assert Counter(oracle.spark_rows(every)) == copies
    same = F.xxhash64(*RAW_COLUMNS).alias("same")
    places = spark.read.parquet(path).select(same, F.col("_metadata.file_name").alias("name"))
    needed = {row.name for row in places.join(found.select(same), "same").collect()}
    for name in os.listdir(path):
        if name.endswith(".parquet") and name not in needed:
            with open(f"{path}/{name}", "r+b") as file:  # made unreadable for the test
                file.truncate(10)
    assert oracle.spark_rows(found) == first
    raw.where("false").write.parquet(f"{scratch}/none")
    assert sampling.sample_flight_table(spark, f"{scratch}/none").count() == 0


def test_report_csv_round_trip_is_exact(spark, odd_dir, scratch):
    daily = jobs.cancelled_pct_daily(spark, odd_dir)
    back = reports.report_csv_roundtrip(daily, f"{scratch}/cfpd",
                                        "flight_date DATE, cancelled_pct DOUBLE", ["flight_date"])
    assert sorted(back.collect()) == sorted(daily.collect())
    lines = [r.value for r in spark.read.text(f"{scratch}/cfpd").collect()]
    assert lines == sorted(lines)


def test_key_value_text(spark, odd_dir):
    text = jobs.route_flights_monthly_text(spark, odd_dir).first().line
    key, value = text.split("\t")
    a, b, year, month = key.split(",")
    assert a <= b and year.isdigit() and month.isdigit() and value.isdigit()


@pytest.mark.parametrize("run, plan", [(bundle.report_bundle, bundle.REPORTS),
                                       (bundle.report_bundle_alternate_rules, bundle.ALTERNATE_REPORTS)])
def test_a_stopped_bundle_is_completed_with_one_copy_of_each_report(spark, odd_dir, scratch, run, plan):
    raw, whole = jobs.raw_flights(spark, odd_dir), list(plan)

    def stop(flights):
        raise OSError("stopped part-way")

    plan[3] = bundle.Report(plan[3].name, stop, plan[3].keys, plan[3].value)
    with pytest.raises(OSError, match="part-way"):
        run(raw, f"{scratch}/bundle")
    plan[3] = whole[3]
    for _ in range(2):
        counts = {r.report: r.n_rows for r in run(raw, f"{scratch}/bundle").collect()}
        typed = jobs.typed_flights(spark, odd_dir)
        assert counts == {report.name: report.build(typed).count() for report in whole}
    reports_found = {name for name in os.listdir(f"{scratch}/bundle") if not name.startswith("_")}
    assert reports_found == {report.name for report in whole}


@pytest.mark.parametrize("run, plan", [(bundle.report_bundle, bundle.REPORTS),
                                       (bundle.report_bundle_alternate_rules, bundle.ALTERNATE_REPORTS)])
def test_a_stop_during_a_commit_leaves_one_copy(spark, odd_dir, scratch, monkeypatch, run, plan):
    raw, out = jobs.raw_flights(spark, odd_dir), f"{scratch}/bundle"
    # What an interrupted commit leaves: some part files, no mark of success.
    spark.range(5).selectExpr("'2001-01-01,5.0' AS line").write.text(f"{out}/{plan[0].name}")
    typed = jobs.typed_flights(spark, odd_dir).select(*bundle.REPORT_INPUT_COLUMNS)
    typed.limit(7).write.parquet(f"{out}/{bundle.TYPED_INPUT}")
    for folder in (plan[0].name, bundle.TYPED_INPUT):
        os.rename(f"{out}/{folder}/_SUCCESS", f"{scratch}/{folder}")
    move, moved = session._move, []

    def stopped(spark, source, target):
        moved.append(target)
        if target.endswith(plan[2].name):
            raise OSError("stopped before the report appeared")
        move(spark, source, target)

    monkeypatch.setattr(session, "_move", stopped)
    with pytest.raises(OSError, match="stopped before"):
        run(raw, out)
    monkeypatch.setattr(session, "_move", move)
    counts = {r.report: r.n_rows for r in run(raw, out).collect()}
    assert counts == {report.name: report.build(typed).count() for report in plan}


def test_bundle_lines_are_in_key_order(spark, odd_dir):
    lines = jobs.report_bundle_files(spark, odd_dir).orderBy("report", "line_no").collect()
    daily = [r for r in lines if r.report == "cfpd"]
    assert [r.line_no for r in daily] == list(range(1, len(daily) + 1))
    assert [r.line_key for r in daily] == sorted(r.line_key for r in daily)
    want = {str(r.flight_date): r.cancelled_pct for r in jobs.cancelled_pct_daily(spark, odd_dir).collect()}
    assert {r.line_key: r.line_value for r in daily} == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_scan_once(spark, odd_dir):
    typed = jobs.typed_flights(spark, odd_dir)
    for df in (cancellations.cancelled_pct_daily(typed), penalty.airport_penalty_weekly(typed),
               jobs.delay_halved_pct_by_distance(spark, odd_dir),
               jobs.route_month_profile(spark, odd_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    weekly = _plan(penalty.airport_penalty_weekly(typed))
    assert weekly.count("FileScan parquet") == 1
    daily = _plan(cancellations.cancelled_pct_daily(typed))
    assert "ReadSchema: struct<year:string,month:string,day_of_month:string,cancelled:string>" in daily


def test_audit_delivers_extremes_and_problem_routes(spark, odd_dir, scratch):
    audits.write_distance_audit(jobs.raw_flights(spark, odd_dir), f"{scratch}/audit")
    assert {r.extreme for r in spark.read.parquet(f"{scratch}/audit/extremes").collect()} == {"max", "min"}
    for name, job in (("routes_multiple", jobs.routes_multiple_distances), ("routes_missing", jobs.routes_missing_distance)):
        first = sorted((r.airport_a, r.airport_b) for r in job(spark, odd_dir).collect())[:10]
        found = spark.read.parquet(f"{scratch}/audit/{name}_preview").collect()
        assert sorted((r.airport_a, r.airport_b) for r in found) == first


def test_extremes_read_whole_rows_only_where_the_distance_may_match(spark, odd_dir):
    found = audits.distance_extremes(jobs.raw_flights(spark, odd_dir)).where("extreme = 'max'")
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = found._jdf.queryExecution().explainString(formatted)
    assert plan.count("PushedFilters") == 1 and "LessThanOrEqual(distance," in plan


def test_route_distances_are_moved_to_the_flights(spark, odd_dir):
    plan = _plan(jobs.impute_distance(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
