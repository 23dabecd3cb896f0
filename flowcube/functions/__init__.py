"""Column expressions for flows: time parts, ports, traffic classes, rounding."""

from flowcube.functions.columns import (
    day_period,
    direction,
    flow_type,
    hour_of_day,
    is_attack,
    is_missing,
    is_privileged,
    minute_of_hour,
    period_order,
    round_half_up,
    rule_label,
    safe_ratio,
    second_of_minute,
    service_type,
    time_bucket,
)

__all__ = [
    "day_period",
    "direction",
    "flow_type",
    "hour_of_day",
    "is_attack",
    "is_missing",
    "is_privileged",
    "minute_of_hour",
    "period_order",
    "round_half_up",
    "rule_label",
    "safe_ratio",
    "second_of_minute",
    "service_type",
    "time_bucket",
]
