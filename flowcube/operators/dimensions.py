"""Star schema over clean flows: time, port and traffic dimensions and the fact.

Flow attributes (time parts, service, traffic class) are plain column
expressions, so OLAP jobs can derive them from the stored fact's event_ts and
dst_port without joining the dimensions back.  Surrogate ids come from the
range-partitioned ordinal operator, never from a single-task window over
fact-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube import config
from flowcube.functions import columns as C
from flowcube.operators.joins import shared_if_small
from flowcube.operators.ordinals import dense_row_number
from flowcube.sources.store import written

TRAFFIC_KEYS = ["label", "flow_type", "is_attack", "direction"]
TIME_COLUMNS = ["time_id", "event_ts", "hour", "minute", "second", "time_bucket", "period"]
PORT_COLUMNS = ["port_id", "dst_port", "service_type", "is_privileged"]
TRAFFIC_COLUMNS = ["traffic_id"] + TRAFFIC_KEYS
FACT_COLUMNS = (
    ["flow_id", "time_id", "port_id", "traffic_id"] + config.FEATURES + ["label", "event_ts"]
)
# The largest possible port dimension: one row per 16-bit port number.


def with_time_parts(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    return df.withColumns(
        {
            "hour": C.hour_of_day(ts),
            "minute": C.minute_of_hour(ts),
            "second": C.second_of_minute(ts),
            "time_bucket": C.time_bucket(ts),
        }
    ).withColumn("period", C.day_period("hour"))


def with_port_parts(df: DataFrame, port: str = "dst_port") -> DataFrame:
    return df.withColumns(
        {"service_type": C.service_type(port), "is_privileged": C.is_privileged(port)}
    )


def with_traffic_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("is_attack", C.is_attack("label")).withColumns(
        {"flow_type": C.flow_type("is_attack"), "direction": C.direction()}
    )


def with_flow_attributes(df: DataFrame) -> DataFrame:
    """Clean flows plus every dimension attribute, computed inline."""
    return with_traffic_parts(with_port_parts(with_time_parts(df)))


def time_members(flows: DataFrame) -> DataFrame:
    return with_time_parts(flows.select("event_ts").distinct())


def port_members(flows: DataFrame) -> DataFrame:
    return with_port_parts(flows.select("dst_port").distinct())


def traffic_members(flows: DataFrame) -> DataFrame:
    """Distinct traffic combinations with the smallest record_id having each."""
    return (
        with_traffic_parts(flows)
        .groupBy(*TRAFFIC_KEYS)
        .agg(F.min("record_id").alias("first_seen"))
    )


def build_dim_time(flows: DataFrame, num_partitions=None) -> DataFrame:
    """One row per distinct timestamp; time_id 1..n in time order."""
    return dense_row_number(time_members(flows), ["event_ts"], "time_id", num_partitions).select(
        *TIME_COLUMNS
    )


def build_dim_port(flows: DataFrame) -> DataFrame:
    """One row per distinct port; port_id 1..n in port order.

    At most 65,536 rows exist, so a single ordered window over the distinct
    ports is bounded by the port domain, not by the data.
    """
    return (
        port_members(flows)
        .withColumn("port_id", F.row_number().over(Window.orderBy("dst_port")).cast("long"))
        .select(*PORT_COLUMNS)
    )


def build_dim_traffic(flows: DataFrame, num_partitions=None) -> DataFrame:
    """Distinct traffic combinations numbered in first-seen record order."""
    return dense_row_number(
        traffic_members(flows), ["first_seen"], "traffic_id", num_partitions
    ).select(*TRAFFIC_COLUMNS)


def attach_keys(
    flows: DataFrame, dim_time: DataFrame, dim_port: DataFrame, dim_traffic: DataFrame
) -> DataFrame:
    """Look up the three surrogate keys of each flow.

    The port and traffic dimensions are broadcast after a check of their
    size, so the flows aren't shuffled on their few keys.  The time dimension
    grows with the data, so it is shuffle-joined; adaptive execution splits a
    hot timestamp's partition.
    """
    keyed = with_traffic_parts(flows)
    return (
        keyed.join(dim_time.select("event_ts", "time_id"), "event_ts", "left")
        .join(shared_if_small(dim_port.select("dst_port", "port_id")), "dst_port", "left")
        .join(shared_if_small(dim_traffic), TRAFFIC_KEYS, "left")
    )


def build_fact(
    flows: DataFrame,
    dim_time: DataFrame,
    dim_port: DataFrame,
    dim_traffic: DataFrame,
    num_partitions=None,
    keep_record_id: bool = False,
) -> DataFrame:
    """Fact rows: flow_id 1..n in record_id order, keys, features, label, time.

    A flow_id already on the input (numbered at ingest) is kept.
    """
    numbered = (
        flows
        if "flow_id" in flows.columns
        else dense_row_number(flows, ["record_id"], "flow_id", num_partitions)
    )
    cols = FACT_COLUMNS + (["record_id"] if keep_record_id else [])
    return attach_keys(numbered, dim_time, dim_port, dim_traffic).select(*cols)


def build_star(flows: DataFrame, num_partitions=None, keep_record_id: bool = False) -> dict:
    """The four warehouse tables of a clean flow table, as lazy DataFrames."""
    dim_time = build_dim_time(flows, num_partitions)
    dim_port = build_dim_port(flows)
    dim_traffic = build_dim_traffic(flows, num_partitions)
    fact = build_fact(flows, dim_time, dim_port, dim_traffic, num_partitions, keep_record_id)
    return {
        "dim_time": dim_time,
        "dim_port": dim_port,
        "dim_traffic": dim_traffic,
        "fact_flows": fact,
    }


def star_join(tables: dict) -> DataFrame:
    """Each fact row with its time, port and traffic attributes."""
    fact = tables["fact_flows"].drop("label", "event_ts")
    return (
        fact.join(tables["dim_time"], "time_id", "inner")
        .join(shared_if_small(tables["dim_port"]), "port_id", "inner")
        .join(shared_if_small(tables["dim_traffic"]), "traffic_id", "inner")
        .select(
            "flow_id",
            "event_ts",
            "hour",
            "minute",
            "second",
            "time_bucket",
            "period",
            "dst_port",
            "service_type",
            "is_privileged",
            "label",
            "flow_type",
            "is_attack",
            "direction",
            *config.FEATURES,
        )
    )


def _append_members(old: DataFrame, candidates: DataFrame, keys, order, id_col, cols, parts):
    """New members of a dimension, numbered after the old maximum id."""
    fresh = candidates.join(old.select(*keys), keys, "left_anti")
    base = max_id(old, id_col)
    numbered = dense_row_number(fresh, order, "__n", parts)
    return numbered.select(
        *[
            (F.lit(base) + F.col("__n")).cast("long").alias(id_col) if c == id_col else F.col(c)
            for c in cols
        ]
    )


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 when empty (one scalar reaches the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def append_batch(tables: dict, batch: DataFrame, num_partitions=None) -> dict:
    """New rows to add to a warehouse for a batch of clean flows.

    Flows already in the fact (by record_id) are ignored, so a repeated
    batch adds nothing.  New dimension members get ids after each
    dimension's maximum; existing members keep theirs.  Returns the rows to
    append per table (each may be empty).
    """
    fact = tables["fact_flows"]
    # Most batches repeat few flows, so whole rows needn't be shuffled to leave those out.
    loaded = written(batch.select("record_id").join(fact.select("record_id"), "record_id", "left_semi"), "loaded-flows")
    fresh = batch.drop("flow_id").join(shared_if_small(loaded), "record_id", "left_anti")
    new_time = _append_members(
        tables["dim_time"], time_members(fresh), ["event_ts"], ["event_ts"],
        "time_id", TIME_COLUMNS, num_partitions,
    )
    new_port = _append_members(
        tables["dim_port"], port_members(fresh), ["dst_port"], ["dst_port"],
        "port_id", PORT_COLUMNS, num_partitions,
    )
    new_traffic = _append_members(
        tables["dim_traffic"], traffic_members(fresh), TRAFFIC_KEYS, ["first_seen"],
        "traffic_id", TRAFFIC_COLUMNS, num_partitions,
    )
    base = max_id(fact, "flow_id")
    numbered = dense_row_number(fresh, ["record_id"], "__n", num_partitions).withColumn(
        "flow_id", (F.lit(base) + F.col("__n")).cast("long")
    )
    all_time = tables["dim_time"].unionByName(new_time)
    all_port = tables["dim_port"].unionByName(new_port)
    all_traffic = tables["dim_traffic"].unionByName(new_traffic)
    new_fact = attach_keys(numbered, all_time, all_port, all_traffic).select(
        *FACT_COLUMNS, "record_id"
    )
    return {
        "dim_time": new_time,
        "dim_port": new_port,
        "dim_traffic": new_traffic,
        "fact_flows": new_fact,
    }
