"""Landed gauge readings: latest revision per reading, validation, labelling and audits.

A reading is identified by (site_id, param_code, ts). Rows land more than once: exact
repeats, and revisions with a later ``loaded_at``. The revision rule is an ordinary
aggregate (``max`` of a struct), so Spark combines map-side before the shuffle and a
hot site with very many readings spreads over many keys instead of one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroflux.config import FLOW_CODE, MEASURE_BY_CODE, SPAN_FROM, SPAN_UNTIL, STAGE_CODE
from hydroflux.functions.numeric import has_number, is_missing, nan_to_null
from hydroflux.functions.time import hour_start, utc_clock

READING_KEY = ("site_id", "param_code", "ts")
GAUGE_CODES = (FLOW_CODE, STAGE_CODE)


def revision_rank(value: Column) -> Column:
    """Ordering struct of one landed row: later ``loaded_at`` wins, then a row holding a
    number beats a missing one, then the larger value. ``max`` over it picks the revision
    in force."""
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        has_number(value).alias("has_value"),
        nan_to_null(value).alias("value"),
    )


def in_span(ts: Column, span_from: datetime = SPAN_FROM, span_until: datetime = SPAN_UNTIL) -> Column:
    """Half-open time-span test on an instant column."""
    return (ts >= F.lit(span_from)) & (ts < F.lit(span_until))


def series_name(role: Column, code: Column) -> Column:
    """``<role>_flow`` for discharge, ``<role>_height`` for stage."""
    measure = F.when(code == FLOW_CODE, F.lit(MEASURE_BY_CODE[FLOW_CODE])).when(
        code == STAGE_CODE, F.lit(MEASURE_BY_CODE[STAGE_CODE]))
    return F.concat_ws("_", role, measure)


def latest_revisions(readings: DataFrame, keep_qualifier: bool = False) -> DataFrame:
    """One row per (site_id, param_code, ts): the revision in force, NaN as null.

    Columns: the key, ``value``, ``loaded_at`` (of that revision) and, if asked, ``qualifier``.
    """
    rank = revision_rank(F.col("value"))
    if keep_qualifier:
        rank = F.struct(*[rank[f] for f in ("loaded_at", "has_value", "value")], F.col("qualifier").alias("qualifier"))
    latest = readings.groupBy(*READING_KEY).agg(F.max(rank).alias("r"))
    cols = [*READING_KEY, F.col("r.value").alias("value"), F.col("r.loaded_at").alias("loaded_at")]
    if keep_qualifier:
        cols.append(F.col("r.qualifier").alias("qualifier"))
    return latest.select(*cols)


def catalogued(sites: DataFrame, include_other: bool = False) -> DataFrame:
    """Site catalog projected to (site_id, network_id, role); 'other' sites dropped unless asked."""
    out = sites.select("site_id", "network_id", "role")
    return out if include_other else out.where(F.col("role") != "other")


def labelled_readings(readings: DataFrame, sites: DataFrame, span_from: datetime = SPAN_FROM,
                      span_until: datetime = SPAN_UNTIL) -> DataFrame:
    """:func:`label_measures` keeping the reading time as an instant in ``instant``.

    Key-only predicates (code, span, catalog) run before the revision aggregate, so the
    scan pushes them down; value validity is checked on the revision in force.
    """
    rows = readings.where(F.col("param_code").isin(*GAUGE_CODES) & in_span(F.col("ts"), span_from, span_until))
    # Dealt out by reading first, rows are sorted once, in parts that don't grow with the files.
    rows = rows.join(catalogued(sites), "site_id").repartition(*READING_KEY)
    latest = rows.groupBy("network_id", "role", *READING_KEY).agg(F.max(revision_rank(F.col("value"))).alias("r"))
    return latest.where(~is_missing(F.col("r.value"))).select(
        "network_id",
        "site_id",
        series_name(F.col("role"), F.col("param_code")).alias("series"),
        F.col("ts").alias("instant"),
        F.col("r.value").alias("value"),
    )


def label_measures(readings: DataFrame, sites: DataFrame, span_from: datetime = SPAN_FROM,
                   span_until: datetime = SPAN_UNTIL) -> DataFrame:
    """Current, valid stage and flow readings of catalogued sites, named by role and measure.

    Columns: network_id, site_id, series, ts (UTC clock reading), value.
    """
    rows = labelled_readings(readings, sites, span_from, span_until)
    return rows.select("network_id", "site_id", "series", utc_clock(F.col("instant")).alias("ts"), "value")


def quarantine_readings(readings: DataFrame, sites: DataFrame, span_from: datetime = SPAN_FROM,
                        span_until: datetime = SPAN_UNTIL) -> DataFrame:
    """Landed rows that break a validation rule, each with the first rule broken.

    Rules in order: unknown_site, out_of_span, missing_value, negative_stage. Repeats are
    kept, one output row per input row. NaN values are shown as null.
    """
    known = sites.select("site_id").distinct().withColumn("known", F.lit(True))
    rows = readings.join(known, "site_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_site"))
        .when(~in_span(F.col("ts"), span_from, span_until), F.lit("out_of_span"))
        .when(is_missing(F.col("value")), F.lit("missing_value"))
        .when((F.col("param_code") == STAGE_CODE) & (F.col("value") < 0), F.lit("negative_stage"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "site_id", "param_code", "ts", nan_to_null(F.col("value")).alias("value"),
        "qualifier", "loaded_at", "reason")


def valid_readings(readings: DataFrame, sites: DataFrame, span_from: datetime = SPAN_FROM,
                   span_until: datetime = SPAN_UNTIL) -> DataFrame:
    """Complement of :func:`quarantine_readings`: landed rows breaking no rule."""
    known = sites.select("site_id").distinct()
    rows = readings.join(known, "site_id", "left_semi")
    ok = in_span(F.col("ts"), span_from, span_until) & ~is_missing(F.col("value")) & ~(
        (F.col("param_code") == STAGE_CODE) & (F.col("value") < 0))
    return rows.where(ok)


def station_coverage(readings: DataFrame, sites: DataFrame, span_from: datetime = SPAN_FROM,
                     span_until: datetime = SPAN_UNTIL) -> DataFrame:
    """Per catalogued site, gauge code and UTC date: rows landed, current valid readings,
    distinct hours they cover and the latest landing time.

    The first aggregate collapses each reading's revisions (map-side combined); the
    second rolls readings up to days, where a day holds at most 24 distinct hours.
    """
    rows = readings.where(F.col("param_code").isin(*GAUGE_CODES) & in_span(F.col("ts"), span_from, span_until))
    rows = rows.join(sites.select("site_id"), "site_id", "left_semi")
    per_key = rows.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("landed"),
        F.max("loaded_at").alias("last_loaded"),
        F.max(revision_rank(F.col("value"))).alias("r"),
    )
    utc_ts = utc_clock(F.col("ts"))
    valid = ~is_missing(F.col("r.value"))
    per_key = per_key.select(
        "site_id", "param_code", F.to_date(utc_ts).alias("utc_date"), "landed", "last_loaded",
        valid.alias("valid"), F.when(valid, hour_start(F.col("ts"))).alias("hour"))
    return per_key.groupBy("site_id", "param_code", "utc_date").agg(
        F.sum("landed").alias("landed"),
        F.count_if("valid").alias("readings"),
        F.size(F.collect_set("hour")).cast("bigint").alias("hours"),
        F.max("last_loaded").alias("last_loaded"),
    )


def arrival_lateness(readings: DataFrame, span_from: datetime = SPAN_FROM,
                     span_until: datetime = SPAN_UNTIL, late_hours: float = 24.0) -> DataFrame:
    """Per site, code and UTC date: rows landed, rows landing over ``late_hours`` after
    their reading time, the largest delay in hours, and readings revised within the day."""
    rows = readings.where(in_span(F.col("ts"), span_from, span_until))
    delay = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("ts"))) / F.lit(3_600_000_000.0)
    per_key = rows.withColumn("delay", delay).groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("delay") > late_hours).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
        (F.size(F.collect_set("loaded_at")) > 1).alias("revised"),
    )
    return per_key.groupBy("site_id", "param_code", F.to_date(utc_clock(F.col("ts"))).alias("utc_date")).agg(
        F.sum("landed").alias("landed"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_delay_hours").alias("max_delay_hours"),
        F.count_if("revised").alias("revised_keys"),
    )


MERGED_COLUMNS = ("site_id", "param_code", "ts", "value", "qualifier", "loaded_at", "versions")


def landed_state(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each landed row as a merge state of its own (see :func:`merge_state`)."""
    return rows.select(
        *READING_KEY, *extra_keys,
        F.struct(*[revision_rank(F.col("value"))[f] for f in ("loaded_at", "has_value", "value")],
                 F.col("qualifier").alias("qualifier")).alias("r"),
        F.array(F.col("loaded_at")).alias("versions_seen"),
    )


def merge_state(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Collapse landed rows (or earlier merge states) to one row per reading.

    The state of a reading is the revision in force plus the set of landing times seen.
    Both parts merge by ``max`` and set union, which are associative, commutative and
    idempotent: folding batches in any split, or replaying one, gives the same table.
    ``extra_keys`` are carried columns that depend on the key alone (such as its day).
    """
    if "versions_seen" not in rows.columns:
        rows = landed_state(rows, extra_keys)
    return rows.groupBy(*READING_KEY, *extra_keys).agg(
        F.max("r").alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions_seen")))).alias("versions_seen"),
    )


def merged_view(state: DataFrame) -> DataFrame:
    """Merge state shown as the keyed readings table."""
    return state.select(
        *READING_KEY,
        F.col("r.value").alias("value"),
        F.col("r.qualifier").alias("qualifier"),
        F.col("r.loaded_at").alias("loaded_at"),
        F.size("versions_seen").cast("bigint").alias("versions"),
    )


def merge_readings(readings: DataFrame) -> DataFrame:
    """Keyed readings table: the latest revision of every (site_id, param_code, ts) with
    its qualifier, landing time and number of distinct landings. No row is filtered."""
    return merged_view(merge_state(readings))


def landing_batches(readings: DataFrame, batches: int) -> list[DataFrame]:
    """The readings cut into equal spans of landing time, in that order."""
    first, last = readings.select(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    if first is None:
        return [readings]
    edges = [first + (last - first) * k // batches for k in range(1, batches)]
    bounds = [None, *sorted({e for e in edges if e > first}), None]
    landed = F.col("loaded_at")
    return [
        readings.where((landed >= F.timestamp_micros(F.lit(a)) if a else F.lit(True)) & (landed < F.timestamp_micros(F.lit(b)) if b else F.lit(True)))
        for a, b in zip(bounds, bounds[1:])
    ]
