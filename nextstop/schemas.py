"""Schemas and join keys for the four daily input entities.

A *wave* is one courier's sequence of actions on one day. A *stop* is an order combined with
an action type, either pickup or delivery. A *leg* is a directed edge between two stops of a wave.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TRAIN = "train"
TEST = "test"
DATASETS = (TRAIN, TEST)

PICKUP = "PICKUP"
DELIVERY = "DELIVERY"

# Labels for the total row in reports, and for null strings in dictionaries and groupings.
ALL = "all"
MISSING_TEXT = "nan"

# Fallback distance for an unmeasured leg, used wherever a numeric cost is required.
UNKNOWN_LEG_METRES = 100_000.0

DAY_WAVE_KEY = ("file_date", "courier_id", "wave_index")
WAVE_KEY = ("dataset", *DAY_WAVE_KEY)
CANDIDATE_KEY = ("line_id", *WAVE_KEY)
STOP_KEY = ("tracking_id", "action_type")
LAST_STOP_KEY = ("last_tracking_id", "last_action_type")
LEG_KEY = (*DAY_WAVE_KEY, *LAST_STOP_KEY, *STOP_KEY)
COURIER_DAY_KEY = ("courier_id", "file_date")
DISTANCE_KEY = (
    *DAY_WAVE_KEY,
    "tracking_id",
    "source_type",
    "target_tracking_id",
    "target_type",
)

FIELD_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class Entity:
    """Schema of one daily file type: its folder name and its declared columns, in order."""

    name: str
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        unsupported_types = sorted(set(self.columns.values()) - set(FIELD_TYPES))
        if unsupported_types:
            raise ValueError(
                f"{self.name} columns must be one of {FIELD_TYPES}, not {unsupported_types}"
            )

    def extended(self, **columns: str) -> Entity:
        """Return a copy of this entity with additional columns."""
        return Entity(self.name, {**self.columns, **columns})

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


ACTION = Entity(
    "action",
    {
        "courier_id": "bigint",
        "wave_index": "bigint",
        "tracking_id": "bigint",
        "courier_wave_start_lng": "double",
        "courier_wave_start_lat": "double",
        "action_type": "string",
        "expect_time": "bigint",
    },
)
ORDER = Entity(
    "order",
    {
        "tracking_id": "bigint",
        "weather_grade": "string",
        "aoi_id": "string",
        "shop_id": "string",
        "promise_deliver_time": "bigint",
        "estimate_pick_time": "bigint",
        "order_note": "string",
    },
)
DISTANCE = Entity(
    "distance",
    {
        "courier_id": "bigint",
        "wave_index": "bigint",
        "tracking_id": "bigint",
        "source_type": "string",
        "target_tracking_id": "bigint",
        "target_type": "string",
        "leg_distance": "double",
    },
)
COURIER = Entity(
    "courier",
    {"courier_id": "bigint", "courier_level": "bigint", "courier_speed": "double"},
)
ENTITIES = (ACTION, ORDER, DISTANCE, COURIER)
