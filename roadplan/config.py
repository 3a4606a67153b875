"""Fixed vocabularies and tunable parameters of the planning model.

The vocabularies and weights below are part of the model definition: the
cleaning rules, the synthetic delay signal and the planner all depend on them,
so they are kept together here.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 13 incident causes the loader accepts; anything else becomes "others".
KNOWN_CAUSES = (
    "vehicle_breakdown", "others", "pot_holes", "construction", "water_logging",
    "accident", "tree_fall", "road_conditions", "congestion", "public_event",
    "procession", "vip_movement", "protest",
)

# Causes that mark an incident as planned when its event_type is unusable.
PLANNED_CAUSES = ("construction", "public_event", "procession", "vip_movement", "protest")

# Causes that draw crowds and raise the population exposure weight.
HIGH_EXPOSURE_CAUSES = ("public_event", "procession", "vip_movement", "protest", "congestion")

# Vehicle types the loader accepts; anything else becomes null.
VEHICLE_TYPES = (
    "bmtc_bus", "heavy_vehicle", "lcv", "others", "private_bus", "private_car",
    "truck", "ksrtc_bus", "taxi", "auto",
)

# Base delay in minutes per cause, used by the synthetic delay signal.
BASE_DELAY_MIN = {
    "public_event": 35.0, "procession": 30.0, "vip_movement": 25.0, "protest": 28.0,
    "construction": 18.0, "congestion": 22.0, "accident": 20.0, "water_logging": 24.0,
    "road_conditions": 12.0, "pot_holes": 8.0, "tree_fall": 14.0,
    "vehicle_breakdown": 10.0, "others": 6.0,
}
DEFAULT_BASE_DELAY_MIN = 6.0

# Feed kind / provider category (lower-cased, trimmed) -> incident cause.
# Kinds not listed map to public_event.
FEED_KIND_TO_CAUSE = {
    "concerts": "public_event", "festivals": "public_event", "performing-arts": "public_event",
    "sports": "public_event", "community": "public_event", "expos": "public_event",
    "conferences": "public_event", "concert": "public_event", "festival": "public_event",
    "music": "public_event", "match": "public_event", "marathon": "public_event",
    "politics": "protest", "rally": "protest", "protest": "protest",
    "observances": "procession", "procession": "procession",
    "vip": "vip_movement",
    "roadwork": "construction", "construction": "construction",
}
DEFAULT_FEED_CAUSE = "public_event"

# Provider categories that close the road.
CLOSURE_CATEGORIES = ("sports", "concerts", "festivals", "politics")

# Columns a raw event file must have, and the ones that may be missing.
REQUIRED_COLUMNS = ("id", "event_type", "event_cause", "latitude", "longitude", "start_datetime")
OPTIONAL_COLUMNS = (
    "endlatitude", "endlongitude", "priority", "status", "requires_road_closure",
    "authenticated", "end_datetime", "resolved_datetime", "closed_datetime", "created_date",
    "corridor", "zone", "junction", "police_station", "veh_type", "cargo_material", "address",
)

# Text values that stand for a missing value once surrounding white space is removed.
NULL_MARKERS = ("", "NULL", "null", "None", "nan", "NaN")

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class PlanConfig:
    """Parameters of features, targets, analog search and the planner."""

    concurrency_radius_km: float = 3.0
    concurrency_window_hours: float = 3.0
    analog_k: int = 5
    analog_min_support: int = 3
    analog_weight_cap: float = 0.10
    train_quantile: float = 0.7
    seed: int = 42
    duration_cap_min: float = 4320.0
    officer_pool: int = 12
    officers_min: int = 1
    officers_max: int = 4
    mitigation_max: float = 0.35
    mitigation_k: float = 2.0
    walk_forward_min_train_rows: int = 1000
    ledger_rows: int = 30
    max_override: int = 12
    noise_scale: float = 0.15
    synthetic_cap_min: float = 180.0
    # boosted trees
    gbt_rounds: int = 300
    gbt_step: float = 0.05
    gbt_max_depth: int = 4  # 16 leaves; one level more could exceed 31
    gbt_min_rows_per_leaf: int = 30
    gbt_subsample: float = 0.8
    gbt_feature_fraction: float = 0.8


DEFAULT = PlanConfig()
