"""Fixed vocabulary shared by every job: parameter codes, roles, model inputs, defaults."""

from __future__ import annotations

from datetime import datetime, timezone

# Gauge parameter codes: discharge (cubic ft/s) and gage height (ft).
FLOW_CODE = "00060"
STAGE_CODE = "00065"
MEASURE_BY_CODE = {FLOW_CODE: "flow", STAGE_CODE: "height"}

# Site roles that feed named series; 'other' sites are catalogued but not modelled.
ROLES = ("headwater", "tributary", "midstream", "rated", "lake", "outlet")
SERIES = tuple(f"{role}_{measure}" for role in ROLES for measure in ("flow", "height"))

# Landed-data sentinel for "no value".
NO_DATA = -999999.0

# Default history span checked by the reading validator, UTC, half-open.
SPAN_FROM = datetime(2025, 10, 1, tzinfo=timezone.utc)
SPAN_UNTIL = datetime(2026, 4, 1, tzinfo=timezone.utc)

# Rating curve used when a site has no usable parameter file:
# breakpoint stage, then (A, B) of flow = A * stage^B below and above it.
DEFAULT_BREAKPOINT = 2.5
DEFAULT_LOW = (38.5, 1.85)
DEFAULT_HIGH = (42.0, 2.1)

# Lake spillway crest (ft) when the network row carries none.
DEFAULT_CREST_FT = 911.0

# Rolling "soil saturation" window in hourly rows, and upstream lag offsets in rows.
SATURATION_ROWS = 72
LAG_ROWS = (3, 6)

# Rain columns of the feature table: the forecast, then the four observed slots.
RAIN_SLOTS = (1, 2, 3, 4)
RAIN_COLUMNS = ("precip_expected_mm",) + tuple(f"precip_{s}" for s in RAIN_SLOTS)

# Forecast horizon in rows and the forecast targets.
HORIZON_ROWS = 6
TARGETS = ("midstream_flow", "rated_flow_est", "lake_height", "outlet_flow")

# The fourteen model inputs, in model order.
MODEL_INPUTS = (
    "headwater_height",
    "tributary_flow",
    "rated_height",
    "headwater_height_3h_ago",
    "headwater_height_6h_ago",
    "tributary_flow_3h_ago",
    "tributary_flow_6h_ago",
    "precip_1",
    "precip_2",
    "precip_3",
    "precip_4",
    "precip_1_saturation",
    "seasonal_cycle",
    "lake_headroom",
)

# A target needs this many complete rows before a forecaster is trained for it.
MIN_TRAINING_ROWS = 10

# Forest settings: trees, leaf size, feature sampling, seed; depth is a parameter.
FOREST_TREES = 150
FOREST_MIN_LEAF = 1
FOREST_SUBSET = "sqrt"
FOREST_SEED = 42
FOREST_DEPTH = 8

# Clock used for published forecast labels.
REPORT_TZ = "America/Chicago"

# Display cards: unit per target, the derived ungauged site and its flow ratio.
CARD_UNITS = {
    "midstream_flow": "CFS",
    "outlet_flow": "CFS",
    "rated_flow_est": "EST. CFS",
    "lake_height": "ft (MSL)",
}
TARGET_ROLE = {
    "midstream_flow": "midstream",
    "rated_flow_est": "rated",
    "lake_height": "lake",
    "outlet_flow": "outlet",
}
DERIVED_SOURCE = "outlet_flow"
DERIVED_RATIO = 0.82
DERIVED_CARD = "derived"
DERIVED_UNIT = "CFS (EST)"
