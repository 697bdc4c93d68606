"""Stage-to-flow ratings: parameters in force, flow estimates and calibration.

Calibration pairs stage with flow at the same instant, splits each site's pairs at the
exact median stage and fits flow = A * stage^B on each side by least squares on
logarithms. The median is exact yet distributed: pairs are first counted per (site,
stage value), so a site with a very large share of all pairs shrinks to its distinct
stage values before the one ordered pass that finds the middle ranks. The fit uses
Spark's ``regr_slope`` / ``regr_intercept`` aggregates, which combine map-side.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroflux.config import FLOW_CODE, STAGE_CODE
from hydroflux.functions.rating import power_branch, rated_flow
from hydroflux.functions.time import utc_clock
from hydroflux.sources.payloads import DEFAULT_CURVE, decode_gauge_payloads, decode_rating_params

PARAMS = ("breakpoint", "low_a", "low_b", "high_a", "high_b")


def effective_rating_params(sites: DataFrame, rating_files: DataFrame) -> DataFrame:
    """Rating in force for every rated site: the site's file when it has all four branch
    coefficients (breakpoint defaulting to 2.5), otherwise the default curve.
    Columns: site_id, network_id, breakpoint, low_a, low_b, high_a, high_b, from_file."""
    rated = sites.where(F.col("role") == "rated").select("site_id", "network_id")
    files = decode_rating_params(rating_files)
    joined = rated.join(files, "site_id", "left")
    use_file = F.coalesce(F.col("complete"), F.lit(False))
    return joined.select(
        "site_id", "network_id",
        *[F.when(use_file, F.col(p)).otherwise(F.lit(DEFAULT_CURVE[p])).alias(p) for p in PARAMS],
        use_file.alias("from_file"),
    )


def flow_from_params(stage_col: str = "stage"):
    """The rating rule applied to ``stage_col`` with the parameter columns in scope."""
    return rated_flow(F.col(stage_col), *[F.col(p) for p in PARAMS])


def rated_flow_estimate(labelled: DataFrame, params: DataFrame) -> DataFrame:
    """Flow estimate for every valid rated-site stage reading.
    Columns: network_id, site_id, ts, stage, flow_est."""
    stages = labelled.where(F.col("series") == "rated_height")
    joined = stages.join(params.drop("network_id"), "site_id")
    return joined.select("network_id", "site_id", utc_clock(F.col("instant")).alias("ts"),
                         F.col("value").alias("stage"), flow_from_params("value").alias("flow_est"))


def pair_stage_flow(payloads: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Positive stage/flow pairs at the same instant per site from raw downloads.

    When a site, code and instant occur several times, the latest download (fetch time,
    then fetch id) counts, and within it the last entry. One aggregate per (site, instant)
    picks the latest stage and the latest flow at once. With ``fetch_id`` as key, pairs are
    formed within each download. Columns: <keys>, ts, stage, flow."""
    rows = decode_gauge_payloads(payloads, with_fetched_at=True).where(
        F.col("param_code").isin(STAGE_CODE, FLOW_CODE) & F.col("ts").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "pos")
    pairs = rows.groupBy(*keys, "ts").agg(
        F.max_by("value", F.when(F.col("param_code") == STAGE_CODE, order)).alias("stage"),
        F.max_by("value", F.when(F.col("param_code") == FLOW_CODE, order)).alias("flow"),
    )
    return pairs.where((F.col("stage") > 0) & (F.col("flow") > 0))


def median_breakpoint(pairs: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Exact median stage per site (mean of the two middle values for an even count) and
    the number of pairs. Columns: <keys>, breakpoint, pairs."""
    counts = pairs.groupBy(*keys, "stage").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("stage")
    ranked = counts.select(
        *keys, "stage", "c",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    first_rank = F.col("upto") - F.col("c") + 1
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1
    mids = ranked.groupBy(*keys).agg(
        F.max(F.when((first_rank <= lower) & (lower <= F.col("upto")), F.col("stage"))).alias("lo"),
        F.max(F.when((first_rank <= upper) & (upper <= F.col("upto")), F.col("stage"))).alias("hi"),
        F.max("n").alias("pairs"),
    )
    return mids.select(*keys, ((F.col("lo") + F.col("hi")) / 2).alias("breakpoint"), F.col("pairs").cast("bigint"))


def selected_median(pairs: DataFrame, keys: tuple[str, ...] = ("site_id",), bins: int = 4096) -> DataFrame:
    """:func:`median_breakpoint` for sites with millions of distinct stages.

    Each round counts a site's stages in ``bins`` equal bins, a mergeable aggregate, and goes on within
    the bin that holds the middle rank. No task ever orders a site's stages. A few rounds end at the exact
    value; each reads ``pairs`` again, so pass a written table.
    """
    counts = pairs.groupBy(*keys).agg(F.count("*").alias("pairs"), F.min("stage").alias("lo"), F.max("stage").alias("hi"))
    middle = F.array(F.floor((F.col("pairs") + 1) / 2), F.floor(F.col("pairs") / 2) + 1)
    asked = counts.select(*keys, "pairs", "lo", "hi", F.explode(middle).alias("rank")).distinct().withColumn("asked", F.col("rank")).checkpoint()
    each = [*keys, "asked"]
    while not asked.where("lo < hi").isEmpty():
        # Halving first keeps the width finite for any two numbers.
        place = F.floor((F.col("stage") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2) * bins)
        inside = pairs.select(*keys, "stage").join(asked.where("lo < hi"), list(keys)).where(F.col("stage").between(F.col("lo"), F.col("hi")))
        found = inside.groupBy(*each, "pairs", "rank", place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("stage").alias("lo"), F.max("stage").alias("hi"))
        upto = F.sum("n").over(Window.partitionBy(*each).orderBy("bin"))
        found = found.withColumn("before", upto - F.col("n")).where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n")))
        narrowed = found.select(*keys, "pairs", "lo", "hi", (F.col("rank") - F.col("before")).alias("rank"), "asked")
        asked = asked.where("lo = hi").unionByName(narrowed).checkpoint()
    return asked.groupBy(*keys).agg(
        ((F.min("lo") + F.max("lo")) / 2).alias("breakpoint"), F.max("pairs").alias("pairs"))


def split_shares(pairs: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """For every stage of a site: how much of ln(flow) two power laws leave unexplained if split there.

    A split has the pairs up to the stage on its low side. Pairs are first reduced to regression moments
    per distinct stage; running sums of these from both ends give the squared residuals of both fits at
    every split in one pass. ``share`` is null where a side has fewer than two distinct stages, and 0
    where a site's flows are all the same. Columns: <keys>, stage, share.
    """
    site = Window.partitionBy(*keys)
    x, y = F.ln("stage"), F.ln("flow")
    # Sums around the site's means keep their digits.
    centres = pairs.groupBy(*keys).agg(F.avg(x).alias("x0"), F.avg(y).alias("y0"), (F.min("flow") == F.max("flow")).alias("flat"))
    near = F.col("y") - F.col("y0")
    stages = pairs.select(*keys, "stage", y.alias("y")).join(centres, list(keys)).groupBy(*keys, "stage", "flat", "x0").agg(
        F.count("*").alias("n"), F.sum(near).alias("sy"), F.sum(near * near).alias("syy"))
    u = F.ln("stage") - F.col("x0")
    stages = stages.select(
        *keys, "stage", "flat", F.lit(1).alias("k"), "n", (F.col("n") * u).alias("sx"), (F.col("n") * u * u).alias("sxx"),
        "sy", (u * F.col("sy")).alias("sxy"), "syy")
    sums = ("k", "n", "sx", "sxx", "sy", "sxy", "syy")
    low = site.orderBy("stage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = site.orderBy(F.col("stage").desc()).rowsBetween(Window.unboundedPreceding, -1)
    running = stages.select(
        *keys, "stage", "flat", *[F.sum(c).over(low).alias(f"low_{c}") for c in sums], *[F.sum(c).over(high).alias(f"high_{c}") for c in sums])

    def residual(side: str):
        n, sx, sxx, sy, sxy, syy = (F.col(f"{side}_{c}") for c in sums[1:])
        along, across = sxx - sx * sx / n, sxy - sx * sy / n
        return F.greatest(syy - sy * sy / n - F.try_divide(across * across, along), F.lit(0.0))

    total = F.max(F.col("low_syy") + F.coalesce("high_syy", F.lit(0.0))).over(site)
    allowed = (F.col("low_k") >= 2) & (F.col("high_k") >= 2)
    share = F.when(F.col("flat"), 0.0).otherwise((residual("low") + residual("high")) / total)
    return running.select(*keys, "stage", F.when(allowed, share).alias("share"))


def calibrate_best(pairs: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Two-branch rating per site, split at the stage that leaves least of ln(flow) unexplained.

    Of equally good stages (within 1e-9) the smallest counts. Sites without an allowed split have null
    parameters. ``median_unexplained`` is the share left by a split at the median stage. Columns: <keys>,
    the parameters, pairs, unexplained, median_unexplained.
    """
    splits = split_shares(pairs, keys).withColumn("least", F.min("share").over(Window.partitionBy(*keys)))
    good = F.when(F.col("share") <= F.col("least") + 1e-9, F.col("stage"))
    medians = median_breakpoint(pairs, keys).withColumnRenamed("breakpoint", "median")
    below = F.when(F.col("stage") <= F.col("median"), F.col("stage"))
    best = splits.join(medians, list(keys)).groupBy(*keys, "pairs").agg(
        F.min(good).alias("breakpoint"), F.min_by("share", good).alias("unexplained"),
        F.max_by("share", below).alias("median_unexplained"))
    fits = fit_power_law(assign_segment(pairs, best.where("breakpoint is not null"), keys), keys)
    branches = fits.groupBy(*keys).agg(*[
        F.max(F.when(F.col("segment") == side, F.col(c))).alias(f"{side}_{c}") for side in ("low", "high") for c in ("a", "b")])
    return best.join(branches, list(keys), "left").select(*keys, *PARAMS, "pairs", "unexplained", "median_unexplained")


def assign_segment(pairs: DataFrame, breakpoints: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Each pair marked 'low' (stage at or below its site's breakpoint) or 'high'."""
    joined = pairs.join(breakpoints.select(*keys, "breakpoint"), list(keys))
    return joined.withColumn(
        "segment", F.when(F.col("stage") <= F.col("breakpoint"), F.lit("low")).otherwise(F.lit("high"))
    ).drop("breakpoint")


def fit_power_law(segmented: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Least squares of ln(flow) on ln(stage) per site and segment: b is the slope and
    a = exp(intercept); null when fewer than two pairs or a single distinct stage.
    Columns: <keys>, segment, n, a, b."""
    x, y = F.ln("stage"), F.ln("flow")
    fit = segmented.groupBy(*keys, "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.min("stage") < F.max("stage")).alias("spread"),
    )
    ok = (F.col("n") >= 2) & F.col("spread")
    return fit.select(
        *keys, "segment", "n",
        F.when(ok, F.exp("intercept")).alias("a"),
        F.when(ok, F.col("slope")).alias("b"),
    )


def calibrate(pairs: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Two-branch rating per site from its pairs.
    Columns: <keys>, breakpoint, low_a, low_b, high_a, high_b, pairs, low_pairs, high_pairs."""
    breaks = median_breakpoint(pairs, keys)
    fits = fit_power_law(assign_segment(pairs, breaks, keys), keys)
    branch = fits.groupBy(*keys).agg(
        *[F.max(F.when(F.col("segment") == seg, F.col(c))).alias(f"{seg}_{c}")
          for seg in ("low", "high") for c in ("a", "b", "n")])
    out = breaks.join(branch, list(keys), "left")
    return out.select(
        *keys, "breakpoint", "low_a", "low_b", "high_a", "high_b", "pairs",
        F.coalesce("low_n", F.lit(0)).cast("bigint").alias("low_pairs"),
        F.coalesce("high_n", F.lit(0)).cast("bigint").alias("high_pairs"),
    )


def calibrate_rating(payloads: DataFrame) -> DataFrame:
    """Two-branch rating per site from raw instantaneous-value downloads."""
    return calibrate(pair_stage_flow(payloads))


def rating_shift_history(payloads: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rating fitted from each download alone, and how it moved since the site's previous one.

    ``pairs`` are :func:`pair_stage_flow` rows keyed by ``fetch_id``; downloads without pairs are
    left out and take no ``run`` number. A shift is null on a site's first run and where either
    parameter is. Columns: fetch_id, site_id, fetched_at, run, pairs, the parameters and their shifts.
    """
    runs = calibrate(pairs, keys=("fetch_id",)).join(payloads.select("fetch_id", "site_id", "fetched_at"), "fetch_id")
    order = Window.partitionBy("site_id").orderBy("fetched_at", "fetch_id")
    return runs.select(
        "fetch_id", "site_id", "fetched_at", F.row_number().over(order).cast("bigint").alias("run"), "pairs", *PARAMS,
        *[(F.col(p) - F.lag(p).over(order)).alias(f"{p}_shift") for p in PARAMS])


def rating_curve_samples(calibration: DataFrame, pairs: DataFrame, points: int = 200) -> DataFrame:
    """Both fitted branches, unadjusted, at ``points`` evenly spaced stages from each
    site's smallest to largest pair stage. Columns: site_id, i, stage, low_flow, high_flow."""
    ranges = pairs.groupBy("site_id").agg(F.min("stage").alias("lo"), F.max("stage").alias("hi"))
    grid = calibration.join(ranges, "site_id").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    stage = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    return grid.withColumn("stage", stage).select(
        "site_id", F.col("i").cast("int").alias("i"), "stage",
        power_branch(F.col("stage"), F.col("low_a"), F.col("low_b")).alias("low_flow"),
        power_branch(F.col("stage"), F.col("high_a"), F.col("high_b")).alias("high_flow"),
    )


def rating_documents(calibration: DataFrame) -> DataFrame:
    """One JSON parameter document per site: piecewise_breakpoint, low_flow {A, B} and
    high_flow {A, B}; null parameters are written as JSON null. Columns: site_id, doc."""
    doc = F.struct(
        F.col("breakpoint").alias("piecewise_breakpoint"),
        F.struct(F.col("low_a").alias("A"), F.col("low_b").alias("B")).alias("low_flow"),
        F.struct(F.col("high_a").alias("A"), F.col("high_b").alias("B")).alias("high_flow"),
    )
    return calibration.select("site_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def with_calibration(rating_files: DataFrame, calibration: DataFrame) -> DataFrame:
    """Rating files in which every wholly calibrated site has its new parameters.

    Other sites keep the file they had. Columns: site_id, updated_at, body.
    """
    whole = calibration.dropna(subset=list(PARAMS))
    fresh = rating_documents(whole).select("site_id", F.current_timestamp().alias("updated_at"), F.col("doc").alias("body"))
    kept = rating_files.select("site_id", "updated_at", "body").join(whole, "site_id", "left_anti")
    return kept.unionByName(fresh)


def ratings_in_use(sites: DataFrame, rating_files: DataFrame, calibration: DataFrame) -> DataFrame:
    """Rating in force per rated site and its ``origin``: 'calibration', 'file' (kept) or 'default'.

    ``rating_files`` is :func:`with_calibration` of the same ``calibration``.
    """
    fresh = calibration.dropna(subset=list(PARAMS)).select("site_id", F.lit(True).alias("fresh"))
    origin = F.when(~F.col("from_file"), "default").when(F.col("fresh"), "calibration").otherwise("file")
    return effective_rating_params(sites, rating_files).join(fresh, "site_id", "left").select(
        "site_id", "network_id", *PARAMS, origin.alias("origin"))


def interpolated_flow(labelled: DataFrame, official: DataFrame) -> DataFrame:
    """Flow of every valid rated-site stage reading by linear interpolation in the site's published table.

    Points without a flow are left out; a stage with several flows takes their mean. Stages
    outside the table, and sites without one, have a null flow. Only the distinct stages of a
    site are placed among its points, so a site with very many readings costs little more than
    any other. Columns: network_id, site_id, ts, stage, flow.
    """
    readings = labelled.where(F.col("series") == "rated_height").select(
        "network_id", "site_id", utc_clock(F.col("instant")).alias("ts"), F.col("value").alias("stage"))
    known = normalize_rating_table(official).where(F.col("flow").isNotNull() & ~F.isnan("flow")).distinct()
    known = known.groupBy("site_id", "stage").agg(F.avg("flow").alias("flow"))
    asked = readings.select("site_id", "stage", F.lit(None).cast("double").alias("flow")).distinct()
    places = known.unionByName(asked).groupBy("site_id", "stage").agg(F.max("flow").alias("flow"))
    point = F.when(F.col("flow").isNotNull(), F.struct("stage", "flow"))
    site = Window.partitionBy("site_id")
    places = places.select(
        "site_id", "stage",
        F.last(point, ignorenulls=True).over(site.orderBy("stage")).alias("lo"),
        F.last(point, ignorenulls=True).over(site.orderBy(F.col("stage").desc())).alias("hi"))
    lo, hi = F.col("lo.flow"), F.col("hi.flow")
    share = (F.col("stage") - F.col("lo.stage")) / (F.col("hi.stage") - F.col("lo.stage"))
    between = F.greatest(F.least(lo, hi), F.least(F.greatest(lo, hi), lo + share * (hi - lo)))
    flow = F.when(F.col("lo.stage") == F.col("hi.stage"), lo).when(lo.isNotNull() & hi.isNotNull(), between)
    return readings.join(places.select("site_id", "stage", flow.alias("flow")), ["site_id", "stage"]).select(
        "network_id", "site_id", "ts", "stage", "flow")


def normalize_rating_table(table: DataFrame, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """A published rating table as <keys>, stage, flow (doubles): the ``indep`` and ``dep``
    columns when both exist (any case), otherwise the first two columns after the keys."""
    names = {c.lower(): c for c in table.columns}
    if "indep" in names and "dep" in names:
        stage, flow = names["indep"], names["dep"]
    else:
        rest = [c for c in table.columns if c not in keys]
        stage, flow = rest[0], rest[1]
    return table.select(*keys, F.col(stage).cast("double").alias("stage"), F.col(flow).cast("double").alias("flow"))


def load_official_rating(official: DataFrame) -> DataFrame:
    """Published rating rows as (site_id, stage, flow) with each site's row count."""
    points = official.groupBy("site_id").agg(F.count(F.lit(1)).alias("points"))
    return normalize_rating_table(official).join(points, "site_id")


def rating_vs_official(official: DataFrame, params: DataFrame) -> DataFrame:
    """Rating in force against each distinct published point with a flow.
    Columns: site_id, stage, flow, est, rel_diff ((est - flow) / flow, null at flow 0)."""
    points = official.where(F.col("dep").isNotNull()).select(
        "site_id", F.col("indep").alias("stage"), F.col("dep").alias("flow")).distinct()
    joined = points.join(params.drop("network_id", "from_file"), "site_id")
    est = flow_from_params("stage")
    return joined.select(
        "site_id", "stage", "flow", est.alias("est"),
        F.when(F.col("flow") != 0, (est - F.col("flow")) / F.col("flow")).alias("rel_diff"),
    )


def reading_pairs(labelled: DataFrame) -> DataFrame:
    """Positive stage/flow pairs per site from current valid readings at the same instant.
    Columns: network_id, site_id, ts (instant), stage, flow."""
    pairs = labelled.groupBy("network_id", "site_id", "instant").agg(
        F.max(F.when(F.col("series").endswith("_height"), F.col("value"))).alias("stage"),
        F.max(F.when(F.col("series").endswith("_flow"), F.col("value"))).alias("flow"),
    )
    return pairs.where((F.col("stage") > 0) & (F.col("flow") > 0)).withColumnRenamed("instant", "ts")


def nearest_pairs(labelled: DataFrame, tolerance: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Each positive flow with the positive stage of its site measured nearest in time.

    Only stages at most ``tolerance`` away count; of two equally near the earlier one does. Sites are cut
    into days, and a stage also joins the neighbouring day if flows there can reach it, so that the
    search within a day is complete and no task holds a site's whole history. Columns: network_id, site_id,
    ts, flow, stage_ts, stage, gap_seconds.
    """
    reach = tolerance // timedelta(microseconds=1)
    width = max(86_400_000_000, reach)
    rows = labelled.where(F.col("value") > 0).select(
        "network_id", "site_id", F.unix_micros("instant").alias("t"), "value", F.col("series").endswith("_height").alias("is_stage"))
    spread = F.when(F.col("is_stage"), F.lit(reach)).otherwise(0)
    days = F.sequence(F.floor((F.col("t") - spread) / width), F.floor((F.col("t") + spread) / width))
    # Spark would merge parts by their compressed size, a small share of what sorting them takes up.
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("day", F.explode(days)).repartition(parts, "network_id", "site_id", "day")
    stage = F.when(F.col("is_stage"), F.struct("t", "value"))
    day = Window.partitionBy("network_id", "site_id", "day")
    # Ranges take in all rows of the same instant.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    near = rows.select(
        "network_id", "site_id", "t", "value", "is_stage",
        F.max(stage).over(day.orderBy("t").rangeBetween(*so_far)).alias("before"),
        F.min(stage).over(day.orderBy(F.col("t").desc()).rangeBetween(*so_far)).alias("after")).where(~F.col("is_stage"))
    later = F.coalesce(F.col("after.t") - F.col("t") < F.col("t") - F.col("before.t"), F.col("before").isNull())
    found = near.withColumn("s", F.when(later, F.col("after")).otherwise(F.col("before")))
    gap = F.col("s.t") - F.col("t")
    return found.where(F.abs(gap) <= reach).select(
        "network_id", "site_id", utc_clock(F.timestamp_micros("t")).alias("ts"), F.col("value").alias("flow"),
        utc_clock(F.timestamp_micros("s.t")).alias("stage_ts"), F.col("s.value").alias("stage"), (gap / 1e6).alias("gap_seconds"))


def calibrate_from_readings(labelled: DataFrame) -> DataFrame:
    """Two-branch rating for every catalogued site reporting both stage and flow."""
    return calibrate(reading_pairs(labelled), keys=("network_id", "site_id"))


def approx_breakpoint(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median pair stage per site from a mergeable quantile sketch.

    The answer is a stage that occurs among the site's pairs, within n / ``accuracy``
    ranks of the lower middle rank; small sites get the exact lower median. The sketch
    has a fixed size per site and merges map-side, so a site holding a large share of
    all pairs costs no more memory than any other.
    """
    return pairs.groupBy("site_id").agg(
        F.percentile_approx("stage", 0.5, accuracy).alias("breakpoint"),
        F.count(F.lit(1)).alias("pairs"),
    )
