"""Column functions: labels, display attributes and time arithmetic."""

from agora.functions.columns import (
    canonical_text,
    double_text,
    duration_micros,
    edge_caption,
    edge_key,
    edge_weight,
    horizon_start,
    interval,
    snapshot_time,
    user_label,
    vertex_kind,
    vertex_size,
    zero_if_null,
)

__all__ = [
    "canonical_text",
    "double_text",
    "duration_micros",
    "edge_caption",
    "edge_key",
    "edge_weight",
    "horizon_start",
    "interval",
    "snapshot_time",
    "user_label",
    "vertex_kind",
    "vertex_size",
    "zero_if_null",
]
