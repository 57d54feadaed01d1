"""One job per query: each takes a session and the folder holding the raw tables.

A job reads the raw tables (three trip feeds, the zone lookup, the reply and
statement logs) from ``folder`` and returns a lazy DataFrame.  Analyses run on
the clean, enriched rows built lazily from the raw feeds - one pruned scan per
feed, no shuffle before the analysis's own aggregate.  Jobs that store
something (the analytical table, rejected rows, stream output, replay
outcomes) write to a fresh folder under the session's work root
(``spark.checkpoint.dir``) and return what they stored, read back.

Parameters take the documented defaults; the few without one (the drill-down
day, the refreshed month, the listing filter) use a fixed, stated value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import adhoc as N
from farebox.operators import analyses as A
from farebox.operators import cleaning as C
from farebox.operators import conform as U
from farebox.operators import demand as D
from farebox.operators import enrich as E
from farebox.operators import quality as Q
from farebox.operators import revenue as R
from farebox.operators import scoping as S
from farebox.operators import summaries
from farebox.operators import traffic as T
from farebox.plans import build as B
from farebox.plans import suites
from farebox.session import fresh_folder
from farebox.sources import catalog
from farebox.sources.feeds import (
    FHV_FILES,
    GREEN_FILES,
    REPLIES_FILE,
    STATEMENTS_FILE,
    YELLOW_FILES,
    ZONE_FILE,
    TripSources,
    read_replies,
    read_fhv,
    read_green,
    read_statements,
    read_yellow,
)
from farebox.sources.tables import write_for_scans
from farebox.streaming import ingest

# The day :func:`day_drilldown` breaks down: the spring-forward night of 2025.
DRILLDOWN_DAY = dt.date(2025, 3, 9)
# The month :func:`refresh_month_partitions` rebuilds: the yellow feed's month
# whose files store counts as floating point.
REFRESH_MONTH = 3
# The month :func:`audit_month` audits: March 2025, as a half-open pickup range.
AUDIT_MONTH = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
# The listing :func:`list_trips` returns: the longest metered trips.
LISTING_FILTER = "trip_type IN ('yellow', 'green') AND trip_distance > 20"
LISTING_ORDER = (("trip_distance", False), ("pickup_datetime", True))
# The statement :func:`run_select` runs: trips per pickup borough.
BOROUGH_QUESTION = (
    "SELECT pickup_borough, COUNT(*) AS trips FROM trip_facts "
    "WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough ORDER BY trips DESC"
)
DATABASE = "farebox"


def _f(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _sources(spark: SparkSession, folder: str) -> TripSources:
    return TripSources.from_folder(spark, folder)


def _unified(spark: SparkSession, folder: str) -> DataFrame:
    return B.unified(_sources(spark, folder))


def _clean_without_zones(spark: SparkSession, folder: str) -> DataFrame:
    return B.clean_without_zones(_sources(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return B.clean_enriched(_sources(spark, folder))


def _stored(spark: SparkSession, folder: str) -> tuple[TripSources, DataFrame]:
    sources = _sources(spark, folder)
    return sources, B.build_trip_analytics(sources, fresh_folder(spark, "trip_facts"))


# --- sources, conforming, cleaning, enrichment ---------------------------------

def read_drifted_files(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow feed's files with differing physical types, as one 20-column table."""
    return read_yellow(spark, [_f(folder, n) for n in YELLOW_FILES])


def conform_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow feed (both physical layouts) in the 25-column unified schema, tagged yellow."""
    return U.conform_yellow(read_yellow(spark, [_f(folder, n) for n in YELLOW_FILES]))


def conform_green(spark: SparkSession, folder: str) -> DataFrame:
    """The green feed in the unified schema, tagged green; its own trip-type code is dropped."""
    return U.conform_green(read_green(spark, [_f(folder, n) for n in GREEN_FILES]))


def conform_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """The for-hire feed in the unified schema, tagged fhv; meter columns are NULL."""
    return U.conform_fhv(read_fhv(spark, [_f(folder, n) for n in FHV_FILES]))


def unify_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips of the three feeds in one 25-column bag; repeated rows stay."""
    return _unified(spark, folder)


def keep_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with a 2025 pickup."""
    return C.keep_in_year(_unified(spark, folder))


def keep_valid_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with both location ids; for-hire trips are exempt."""
    return C.keep_valid_locations(_unified(spark, folder))


def keep_valid_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with no dropoff time or a duration of 1 to 86,400 whole seconds."""
    return C.keep_valid_duration(_unified(spark, folder))


def keep_valid_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with a plausible meter reading; for-hire trips are exempt."""
    return C.keep_valid_meter(_unified(spark, folder))


def add_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with pickup and dropoff borough, zone and service zone from the lookup."""
    sources = _sources(spark, folder)
    return E.add_zones(B.unified(sources), sources.zones)


def add_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with date, year, month, weekday, weekday name, hour and day type of the pickup."""
    return E.add_calendar(_unified(spark, folder))


def add_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with the duration in minutes."""
    return E.add_duration(_unified(spark, folder))


def add_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Unified trips with tip as a share of fare."""
    return E.add_tip_rate(_unified(spark, folder))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the build drops, with their first failing rule, stored apart from the table."""
    return B.store_rejected_trips(_sources(spark, folder), fresh_folder(spark, "rejected_trips"))


def describe_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw source's columns with their types, in column order."""
    frames = {
        "yellow": spark.read.parquet(_f(folder, YELLOW_FILES[0])),
        "yellow_float": spark.read.parquet(_f(folder, YELLOW_FILES[1])),
        "green": spark.read.parquet(_f(folder, GREEN_FILES[0])),
        "fhv": spark.read.parquet(_f(folder, FHV_FILES[0])),
        "zones": spark.read.parquet(_f(folder, ZONE_FILE)),
    }
    return catalog.describe_sources(spark, frames)


def preview_source(spark: SparkSession, folder: str) -> DataFrame:
    """Five raw rows of the yellow feed, in any order."""
    return catalog.preview(spark.read.parquet(_f(folder, YELLOW_FILES[0])), 5)


def ensure_database(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespace, register the raw files in it as tables, and count their rows."""
    catalog.ensure_database(spark, DATABASE, fresh_folder(spark, "catalog"))
    paths = {
        "yellow_trips": _f(folder, YELLOW_FILES[0]),
        "yellow_trips_float": _f(folder, YELLOW_FILES[1]),
        "green_trips": _f(folder, GREEN_FILES[0]),
        "fhv_trips": _f(folder, FHV_FILES[0]),
        "taxi_zones": _f(folder, ZONE_FILE),
    }
    catalog.register_external_tables(spark, DATABASE, paths)
    counts = [
        spark.table(f"{DATABASE}.{name}").agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(DATABASE).alias("namespace"), F.lit(name).alias("table_name"), "num_rows"
        )
        for name in paths
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Name the raw feeds, the zone lookup and the unified trips for SQL; count each view."""
    sources = _sources(spark, folder)
    frames = {
        "yellow_trips": sources.yellow,
        "green_trips": sources.green,
        "fhv_trips": sources.fhv,
        "taxi_zones": sources.zones,
        "unified_trips": B.unified(sources),
    }
    catalog.register_views(frames)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS num_rows FROM {name}") for name in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_trip_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored analytical table and return it as read back."""
    return _stored(spark, folder)[1]


def refresh_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table, then rebuild only :data:`REFRESH_MONTH` from the current input."""
    sources = _sources(spark, folder)
    path = fresh_folder(spark, "trip_facts_refreshed")
    B.build_trip_analytics(sources, path)
    return suites.refresh_month_partitions(sources, path, REFRESH_MONTH)


def incremental_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw tables into a fresh analytical table until all input is processed."""
    run = fresh_folder(spark, "ingest")
    streams = ingest.TripStreams.from_folder(spark, folder)
    return ingest.incremental_trip_ingest(streams, f"{run}/table", f"{run}/checkpoint")


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw tables into running daily counts until all input is processed."""
    run = fresh_folder(spark, "daily_volume")
    streams = ingest.TripStreams.from_folder(spark, folder)
    return ingest.stream_daily_volume(streams, f"{run}/counts", f"{run}/checkpoint")


# --- audits and verification ----------------------------------------------------

def audit_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, before cleaning: missing locations, missing or out-of-year pickups, negative and over-a-day durations."""
    return Q.audit_bad_rows(_unified(spark, folder))


def audit_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Per metered feed, before cleaning: non-positive or huge distances, negative fares, non-positive totals, zero passengers."""
    return Q.audit_meters(_unified(spark, folder))


def audit_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire rows and how many lack a dropoff time or a dropoff location."""
    return Q.audit_fhv(_unified(spark, folder))


def fhv_location_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per dispatching base: raw for-hire trips that lack a pickup or dropoff zone, with shares."""
    return Q.fhv_location_gaps(conform_fhv(spark, folder))


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pre-cleaning audit, one row per feed."""
    return Q.data_quality_audit(_unified(spark, folder))


def audit_month(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pre-cleaning audit over the pickups of one month (:data:`AUDIT_MONTH`)."""
    return Q.data_quality_audit(_unified(spark, folder), pickup_range=AUDIT_MONTH)


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: raw rows, rows the cleaning keeps and drops, with shares."""
    return Q.retention_report(_unified(spark, folder))


def report_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per type with each type's share."""
    return Q.report_row_counts(_clean_without_zones(spark, folder))


def report_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last pickup date of the clean trips and the number of months covered."""
    return Q.report_date_coverage(_clean_without_zones(spark, folder))


def report_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips and how many lack borough, distance, fare, dropoff time or tip rate."""
    return Q.report_nulls(_clean(spark, folder))


def report_nulls_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips lacking distance or fare, per type."""
    return Q.report_nulls_by_type(_clean_without_zones(spark, folder))


def post_build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the table, then verify it: counts, coverage, NULLs."""
    _, t = _stored(spark, folder)
    return suites.as_report(suites.post_build_suite(t))


# --- analyses ----------------------------------------------------------------------

def volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per type with percentage shares."""
    return A.volume_by_type(_clean_without_zones(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup month and type."""
    return A.monthly_volume(_clean_without_zones(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup date."""
    return A.daily_volume(_clean_without_zones(spark, folder))


def weekday_vs_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, days seen and average trips per day, weekdays against weekends."""
    return A.weekday_vs_weekend(_clean_without_zones(spark, folder))


def day_of_week_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per weekday, Sunday first."""
    return A.day_of_week_volume(_clean_without_zones(spark, folder))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per hour of day."""
    return A.hourly_volume(_clean_without_zones(spark, folder))


def hourly_volume_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per hour of day, weekdays and weekends apart."""
    return A.hourly_volume_by_day_type(_clean_without_zones(spark, folder))


def borough_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup borough, busiest first."""
    return A.borough_volume(_clean(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones."""
    return A.top_pickup_zones(_clean(spark, folder))


def top_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest dropoff zones."""
    return A.top_dropoff_zones(_clean(spark, folder))


def top_borough_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen busiest directed pickup-to-dropoff borough pairs."""
    return A.top_borough_pairs(_clean(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common directed zone-to-zone routes, by zone name."""
    return A.top_routes(_clean(spark, folder))


def top_routes_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common routes within each metered trip type."""
    return S.top_routes_per_type(_clean(spark, folder))


def trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per metered type: approximate medians and exact means of distance, duration and fare."""
    return A.trip_profile(_clean_without_zones(spark, folder))


def trip_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per metered type: exact lower medians and means of distance, duration and fare."""
    return A.trip_profile_exact(_clean_without_zones(spark, folder))


def tip_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Tipping on metered card trips per type."""
    return A.tip_behavior(_clean_without_zones(spark, folder))


def fare_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare per whole-mile distance bin, 0 to 30 miles."""
    return A.fare_by_distance(_clean_without_zones(spark, folder))


def borough_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup borough: trips of each type and in total."""
    return A.borough_mix(_clean(spark, folder))


def daily_swings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty dates whose trip count changed most against the previous date with trips."""
    return A.daily_swings(_clean_without_zones(spark, folder))


def zone_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup zones whose dropoffs most outnumber their pickups."""
    sources = _sources(spark, folder)
    return A.zone_imbalance(B.clean_without_zones(sources), sources.zones)


def day_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Trips by hour and type on :data:`DRILLDOWN_DAY`."""
    return A.day_drilldown(_clean_without_zones(spark, folder), DRILLDOWN_DAY)


def swing_day_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Trips by hour and type on the date with the largest day-over-day change."""
    return A.swing_day_drilldown(_clean_without_zones(spark, folder))


def top_pickup_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest pickup zones within each pickup borough."""
    return S.top_pickup_zones_per_borough(_clean(spark, folder))


def scope_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The clean trips in scope for a question (no scope set: all of them)."""
    return S.scope_trips(_clean(spark, folder))


def list_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The longest metered trips (:data:`LISTING_FILTER`), at most 100 rows."""
    order = [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in LISTING_ORDER]
    return S.list_trips(_clean(spark, folder), LISTING_FILTER, order, 100)


def run_analysis_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the table once, then run every fixed analysis over it."""
    sources, t = _stored(spark, folder)
    return suites.as_report(suites.analysis_suite(t, sources.zones))


def acceptance_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the four acceptance questions from one pass over the raw feeds."""
    return suites.as_report(suites.acceptance_suite(_clean(spark, folder)))


def holiday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Trips on each federal holiday, the day before and the day after, with the changes."""
    return A.holiday_effect(_clean_without_zones(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What metered trips earned per month and type, and how many totals don't add up."""
    return R.monthly_revenue(_clean_without_zones(spark, folder))


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Metered refunds with the clean trips that they cancel."""
    return R.match_refunds(_unified(spark, folder))


# --- demand and traffic ---------------------------------------------------------------

def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    """December's metered pickups by zone, date and hour: actual ones, and those expected from the weeks before."""
    sources = _sources(spark, folder)
    return D.forecast_demand(B.clean_without_zones(sources), sources.zones)


def zone_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's most unusual hour of the year."""
    sources = _sources(spark, folder)
    return D.zone_surges(B.clean_without_zones(sources), sources.zones)


def incomplete_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which one feed delivered far fewer raw trips than usual while others did not."""
    return D.incomplete_deliveries(_unified(spark, folder))


def base_silences(spark: SparkSession, folder: str) -> DataFrame:
    """The longest time that each for-hire base reported no trips, and how many it may hide."""
    return D.base_silences(conform_fhv(spark, folder))


def active_bases(spark: SparkSession, folder: str) -> DataFrame:
    """How many for-hire bases were at work on each date, in the four weeks up to it, and for the first time."""
    return D.active_bases(conform_fhv(spark, folder))


def profile_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Typical distance, duration and fare of metered trips per month, quarter and year, from stored daily counts."""
    counts = summaries.store_daily_counts(_clean_without_zones(spark, folder), fresh_folder(spark, "daily_counts"))
    return summaries.profile_periods(counts)


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slow travel times between two zones, by hour, on weekdays and weekends."""
    return T.route_travel_times(_clean_without_zones(spark, folder))


def overcharged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Metered trips that cost more than twice the usual fare of their route."""
    return T.overcharged_trips(_clean_without_zones(spark, folder))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips of each type running at the same moment of each day."""
    return T.peak_trips_under_way(_clean_without_zones(spark, folder))


def shareable_rides(spark: SparkSession, folder: str) -> DataFrame:
    """How many cab rides of each route could have been saved by sharing within five minutes."""
    return T.shareable_rides(_clean_without_zones(spark, folder))


def next_pickup_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How soon after a dropoff the next cab passenger appears in the same zone, by hour."""
    return T.next_pickup_gap(_clean_without_zones(spark, folder))


# --- ad-hoc SQL --------------------------------------------------------------------

def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged model reply split into SQL, explanation and whether the model declined."""
    return N.parse_replies(read_replies(spark, _f(folder, REPLIES_FILE)))


def screen_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged statement's screen verdict and reason."""
    return N.screen_statements(read_statements(spark, _f(folder, STATEMENTS_FILE)))


def screen_logged_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged reply parsed, with the screen's verdict on its SQL."""
    return N.screen_logged_replies(read_replies(spark, _f(folder, REPLIES_FILE)))


def score_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: replies declined, refused and accepted, and accepted ones that break a query rule."""
    return N.score_model_replies(read_replies(spark, _f(folder, REPLIES_FILE)))


def run_select(spark: SparkSession, folder: str) -> DataFrame:
    """Screen and run one question's SQL over the analytical rows (one pass over the raw feeds)."""
    return N.run_select(spark, BOROUGH_QUESTION, _clean(spark, folder))


def replay_logged_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, screen and run every logged reply over the analytical rows, stored once in few files."""
    t = write_for_scans(_clean(spark, folder), fresh_folder(spark, "trip_facts"))
    replies = read_replies(spark, _f(folder, REPLIES_FILE))
    return N.replay_logged_replies(spark, replies, t, fresh_folder(spark, "replay_outcomes"))


def replay_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every logged reply, then count the outcomes by status and screen reason."""
    return N.replay_outcome_summary(replay_logged_replies(spark, folder))
