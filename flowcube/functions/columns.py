"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcube import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, floating: bool = True) -> Column:
    """True when a value is NULL, or NaN for a floating column (infinities count as present)."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def hour_of_day(ts="event_ts") -> Column:
    return F.hour(_col(ts))


def minute_of_hour(ts="event_ts") -> Column:
    return F.minute(_col(ts))


def second_of_minute(ts="event_ts") -> Column:
    """Whole seconds of the minute (fractions are truncated)."""
    return F.second(_col(ts))


def time_bucket(ts="event_ts", minutes: int = config.BUCKET_MINUTES) -> Column:
    """Floor a TIMESTAMP_NTZ to a multiple of `minutes` within its hour.

    Works on the microsecond offset from the epoch so the result keeps the
    TIMESTAMP_NTZ type (date_trunc would turn it into a zoned TIMESTAMP).
    """
    ts = _col(ts)
    width = minutes * 60 * 1_000_000
    offset = F.pmod(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts),
        F.lit(width),
    )
    return F.timestamp_add("MICROSECOND", -offset, ts)


def day_period(hour) -> Column:
    """Afternoon period of an hour of day; NULL outside the periods."""
    hour = _col(hour)
    expr = None
    for start, end, name in config.PERIODS:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def period_order(period) -> Column:
    """Sort ordinal of a period: early, mid, late, then NULL last."""
    period = _col(period)
    expr = None
    for i, (_, _, name) in enumerate(config.PERIODS):
        cond = period == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(config.PERIODS)))


def service_type(port) -> Column:
    """Service name of a destination port: named ports, then range classes."""
    port = _col(port)
    expr = None
    for p, name in config.SERVICE_PORTS.items():
        cond = port == p
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return (
        expr.when(port == 0, F.lit("Unknown"))
        .when(port < config.PRIVILEGED_BELOW, F.lit("Well-Known"))
        .when(port < config.DYNAMIC_FROM, F.lit("Registered"))
        .otherwise(F.lit("Dynamic/Private"))
    )


def is_privileged(port) -> Column:
    return (_col(port) < config.PRIVILEGED_BELOW).cast("int")


def is_attack(label="label") -> Column:
    """1 unless the label is exactly the benign marker (case and spaces count)."""
    return F.when(_col(label) == config.BENIGN_LABEL, F.lit(0)).otherwise(F.lit(1))


def flow_type(attack, syn="syn_count", ack="ack_count") -> Column:
    attack, syn, ack = _col(attack), _col(syn), _col(ack)
    return (
        F.when(attack == 1, F.lit("attack"))
        .when((syn > 0) & (ack == 0), F.lit("syn_only"))
        .when(ack > 0, F.lit("established"))
        .otherwise(F.lit("other"))
    )


def direction(fwd="fwd_packets", bwd="bwd_packets") -> Column:
    """Heavier direction by packets; ties count as inbound."""
    return F.when(_col(fwd) > _col(bwd), F.lit("outbound_heavy")).otherwise(
        F.lit("inbound_heavy")
    )


def round_half_up(c, digits: int) -> Column:
    """Round a double to `digits` decimals, ties up, infinities kept.

    Scaled rounding of the double (x * 10^d rounded, divided back) rather
    than decimal rounding, so results agree with other SQL engines.
    """
    scale = float(10**digits)
    return (F.round(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)).cast("double")


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL for a zero denominator (no ANSI error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rule_label(antecedents) -> Column:
    """Readable label of a rule: its antecedent items joined with ' + '."""
    return F.array_join(F.array_sort(_col(antecedents)), " + ")
