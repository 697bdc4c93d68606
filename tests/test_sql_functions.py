"""River functions used from plain SQL give what the jobs give."""

from __future__ import annotations

from hydroflux.plans import jobs, sql

from compare import same_rows


def agree(got, want):
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(got.columns).collect()])
    assert ok, why


def test_plain_sql_gives_the_jobs_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sql.register(spark, root)
    agree(spark.sql("""
        SELECT r.network_id, site_id, ts, value AS stage, rated_flow(value, breakpoint, low_a, low_b, high_a, high_b) AS flow_est
        FROM valid_readings r JOIN ratings_in_force USING (site_id) WHERE series = 'rated_height'"""), jobs.rated_flow_estimate(spark, root))
    agree(spark.sql("SELECT network_id, ts, dayofyear(ts) AS day_of_year, seasonal_cycle(ts) AS seasonal_cycle FROM feature_rows"),
          spark.table("feature_rows"))
    network = spark.table("feature_rows").first()["network_id"]
    agree(spark.sql(f"SELECT * FROM filled_features({network})"), jobs.gap_fill(spark, root).where(f"network_id = {network}"))
    row = spark.sql("""SELECT lake_headroom(900, 911), lake_headroom(912, 911), lake_headroom(NULL, 911), rated_flow(NULL, 1, 1, 1, 1, 1),
        local_label(wall_clock_to_utc(TIMESTAMP_NTZ'2026-01-15 06:00:00', 'America/Chicago'), 'America/Chicago')""").first()
    assert tuple(row) == (11.0, 0.0, None, 0.0, "2026-01-15 06:00 AM")


def test_daily_peaks_use_the_days_highest_stage(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    flows = jobs.rated_flow_estimate(spark, root).selectExpr("network_id", "site_id", "cast(ts as date) day", "stage", "flow_est flow")
    agree(sql.daily_flow_peaks(spark, root), flows.groupBy("network_id", "site_id", "day").agg({"stage": "max", "flow": "max"}).toDF(
        "network_id", "site_id", "day", "stage", "flow"))
