"""Reader for raw flow CSV exports.

Every field is read as a string, headers are matched after trimming, only
the used columns are kept, and numbers are parsed explicitly: empty and
'NaN' become NULL, 'Infinity' / 'inf' (either sign) become infinities.
Field values are not trimmed, so labels keep their padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.sources.flows import FLOW_RECORD_COLUMNS, USED_FLOW_COLUMNS

# Export headers (after trimming) and the column each one feeds.
CSV_HEADERS = {
    "Record Id": "record_id",
    "Timestamp": "event_ts",
    "Flow Duration": "flow_duration",
    "Total Fwd Packets": "fwd_packets",
    "Total Backward Packets": "bwd_packets",
    "Total Length of Fwd Packets": "fwd_bytes",
    "Total Length of Bwd Packets": "bwd_bytes",
    "Flow Bytes/s": "bytes_per_sec",
    "Flow Packets/s": "packets_per_sec",
    "Packet Length Mean": "pkt_len_mean",
    "Packet Length Std": "pkt_len_std",
    "SYN Flag Count": "syn_count",
    "ACK Flag Count": "ack_count",
    "Down/Up Ratio": "down_up_ratio",
    "Average Packet Size": "pkt_size_avg",
    "Destination Port": "dst_port",
    "Label": "label",
}
_POS_INF = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF = ("-inf", "-infinity")


def parse_double(c: Column) -> Column:
    t = F.lower(F.trim(c))
    return (
        F.when(c.isNull() | t.isin("", "nan", "+nan", "-nan"), F.lit(None).cast("double"))
        .when(t.isin(*_POS_INF), F.lit(float("inf")))
        .when(t.isin(*_NEG_INF), F.lit(float("-inf")))
        .otherwise(F.trim(c).try_cast("double"))
    )


def parse_as(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return parse_double(c)
    if isinstance(dtype, T.TimestampNTZType):
        # No time zone takes part, so times that a zone skips stay as they are.
        return F.trim(c).try_cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return c
    return F.trim(c).try_cast(dtype)


def read_flows_csv(spark: SparkSession, path: str, headers: dict = CSV_HEADERS) -> DataFrame:
    """Raw flows of a CSV export with our column names and types; copies kept."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    by_trimmed = {}
    for name in raw.columns:
        by_trimmed.setdefault(name.strip(), name)
    wanted = {ours: header for header, ours in headers.items()}
    missing = [wanted[c] for c in USED_FLOW_COLUMNS if wanted.get(c) not in by_trimmed]
    if missing:
        raise ValueError(f"{path}: missing used column(s) {missing}")
    types = dict(FLOW_RECORD_COLUMNS)
    return raw.select(
        *[
            parse_as(F.col(f"`{by_trimmed[wanted[c]]}`"), types[c]).cast(types[c]).alias(c)
            for c in USED_FLOW_COLUMNS
        ]
    )
