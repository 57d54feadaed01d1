"""Queries without reference SQL: checked by brute force, round trips and sub-bag laws."""

from __future__ import annotations

import json
from collections import Counter

from compare import bag_diff
from farebox.operators import analyses as A
from farebox.operators import quality as Q
from farebox.plans import jobs, suites
from farebox.plans.build import build_trip_analytics, clean_enriched
from farebox.sources.feeds import TripSources


def test_trip_profile_against_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = {r["trip_type"]: r.asDict() for r in jobs.trip_profile(spark, folder).collect()}
    exact = {r["trip_type"]: r.asDict() for r in jobs.trip_profile_exact(spark, folder).collect()}
    rows = jobs.scope_trips(spark, folder).where("trip_type IN ('yellow', 'green')").select(
        "trip_type", "trip_distance", "trip_duration_min", "fare_amount"
    ).toPandas()
    assert set(got) == set(exact)
    for tt, g in got.items():
        for k in ("trips", "mean_distance_mi_capped", "mean_distance_mi_raw", "mean_duration_min_raw", "mean_fare", "mean_total"):
            assert g[k] == exact[tt][k]
        sub = rows[rows.trip_type == tt]
        for med, col in (("median_distance_mi", "trip_distance"), ("median_duration_min", "trip_duration_min"), ("median_fare", "fare_amount")):
            vals = sorted(sub[col].dropna())
            assert g[med] in set(vals)
            rank = sum(1 for v in vals if v <= g[med])
            assert abs(rank - len(vals) / 2) <= 0.01 * len(vals) + 1


def test_preview_is_a_sub_bag_of_the_source(spark, data_dir):
    folder = data_dir / "odd"
    shown = jobs.preview_source(spark, str(folder)).collect()
    source = spark.read.parquet(str(folder / "yellow_trips.parquet"))
    assert len(shown) == min(5, source.count())
    all_rows = Counter(tuple(r) for r in source.collect())
    for row, n in Counter(tuple(r) for r in shown).items():
        assert all_rows[row] >= n


def _report_rows(report, name):
    return [json.loads(r["row"]) for r in report.where(f"analysis = '{name}'").orderBy("position").collect()]


def test_suites_round_trip_each_analysis(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    t = build_trip_analytics(sources, str(tmp_path / "trips"))
    results = suites.analysis_suite(t, sources.zones)
    report = suites.as_report(results)
    assert {r["analysis"] for r in report.select("analysis").distinct().collect()} == set(results)
    for name, df in results.items():
        direct = [json.loads(json.dumps(r.asDict(), default=str)) for r in df.collect()]
        stored = _report_rows(report, name)
        assert len(stored) == len(direct), name
        for a, b in zip(stored, direct):
            # NULL fields are left out of the JSON rows.
            assert a == {k: v for k, v in b.items() if v is not None}, name
    acceptance = suites.as_report(suites.acceptance_suite(t))
    assert {r["analysis"] for r in acceptance.select("analysis").distinct().collect()} == {
        "borough_volume", "top_pickup_zones", "hourly_volume", "top_routes"
    }
    assert _report_rows(acceptance, "hourly_volume") == [
        {"pickup_hour": r["pickup_hour"], "trips": r["trips"]} for r in A.hourly_volume(t).collect()
    ]


def test_shared_counts_give_each_report_its_own_rows(spark, data_dir):
    t = clean_enriched(sources := TripSources.from_folder(spark, str(data_dir / "odd")))
    shared = suites.analysis_suite(t, sources.zones) | suites.acceptance_suite(t) | suites.post_build_suite(t)
    alone = {name: getattr(Q if name.startswith("report_") else A, name) for name in shared if name != "zone_imbalance"}
    for name, analysis in alone.items():
        direct = analysis(t)
        assert shared[name].dtypes == direct.dtypes, name
        assert not bag_diff(shared[name].collect(), direct.collect()), name
    assert shared["zone_imbalance"].collect() == A.zone_imbalance(t, sources.zones).collect()
    for name in ("hourly_volume", "top_routes", "borough_mix", "report_nulls"):
        assert "FileScan" not in shared[name]._jdf.queryExecution().executedPlan().toString(), name


def test_post_build_report_covers_all_checks(spark, data_dir):
    report = jobs.post_build_report(spark, str(data_dir / "sf0.001"))
    names = Counter(r["analysis"] for r in report.collect())
    assert names["report_date_coverage"] == 1 and names["report_nulls"] == 1
    assert names["report_row_counts"] == names["report_nulls_by_type"] == 3
