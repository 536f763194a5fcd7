"""Scalar expressions and aggregate measures."""

from .measures import avg2, champion_measures, kda, rate, win_flag, win_rate, wins
from .scalar import (
    EPOCH_MS_THRESHOLD,
    REGION_LABELS,
    bool_to_text,
    composite_key,
    duration_minutes,
    epoch_seconds,
    epoch_to_date,
    epoch_to_timestamp,
    patch_of,
    platform_prefix,
    region_label,
    region_order,
    ratio2,
    round2,
    safe_divide,
    short_id,
)

__all__ = [
    "EPOCH_MS_THRESHOLD",
    "REGION_LABELS",
    "avg2",
    "bool_to_text",
    "champion_measures",
    "composite_key",
    "duration_minutes",
    "epoch_seconds",
    "epoch_to_date",
    "epoch_to_timestamp",
    "kda",
    "patch_of",
    "platform_prefix",
    "rate",
    "region_label",
    "region_order",
    "ratio2",
    "round2",
    "safe_divide",
    "short_id",
    "win_flag",
    "win_rate",
    "wins",
]
