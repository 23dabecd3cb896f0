"""Small helpers for building hand-made flow rows in tests."""

import datetime as dt

from flowcube.sources.flows import USED_FLOW_SCHEMA

BASE = dt.datetime(2026, 3, 13, 13, 0, 0)


def flow(record_id, minute=0, label="BENIGN", port=80, **kw):
    """A complete flow row with sensible defaults; keyword arguments override."""
    row = {
        "record_id": record_id,
        "event_ts": BASE + dt.timedelta(minutes=minute),
        "dst_port": port,
        "flow_duration": 1000,
        "fwd_packets": 2,
        "bwd_packets": 1,
        "fwd_bytes": 100,
        "bwd_bytes": 50,
        "bytes_per_sec": 150000.0,
        "packets_per_sec": 3000.0,
        "pkt_len_mean": 60.0,
        "pkt_len_std": 5.0,
        "syn_count": 0,
        "ack_count": 1,
        "down_up_ratio": 0.0,
        "pkt_size_avg": 50.0,
        "label": label,
    }
    row.update(kw)
    return row


def frame(spark, rows):
    names = USED_FLOW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], USED_FLOW_SCHEMA)
