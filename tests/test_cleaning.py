
from flowcube.operators import cleaning
from tests.helpers import flow, frame


def test_complete_rows_drop_null_and_nan_keep_infinity(spark):
    rows = [
        flow(1),
        flow(2, bytes_per_sec=float("inf")),
        flow(3, bytes_per_sec=float("nan")),
        flow(4, label=None),
        flow(5, event_ts=None),
        flow(6, packets_per_sec=float("-inf")),
        flow(1),  # a redelivered copy
    ]
    raw = frame(spark, rows)
    clean = cleaning.clean_flows(raw)
    assert sorted(r.record_id for r in clean.collect()) == [1, 2, 6]
    untimed = cleaning.incomplete_flows(raw)
    assert sorted(r.record_id for r in untimed.collect()) == [1, 1, 2, 5, 6]


def test_quarantine_names_first_missing_column(spark):
    rows = [flow(1), flow(2, event_ts=None, label=None), flow(3, pkt_len_std=float("nan"), dst_port=None),
            flow(4, label=None), flow(4, label=None)]
    q = {r.record_id: r.reason for r in cleaning.quarantine(frame(spark, rows)).collect()}
    assert q == {2: "event_ts", 3: "pkt_len_std", 4: "label"}


def test_profile_counts_present_values(spark):
    rows = [flow(1), flow(2, bytes_per_sec=float("nan")), flow(3, bytes_per_sec=float("inf"))]
    prof = {r.column_name: r for r in cleaning.profile(frame(spark, rows)).collect()}
    assert prof["bytes_per_sec"].non_null == 2
    assert prof["bytes_per_sec"].data_type == "double"
    assert prof["event_ts"].data_type == "timestamp_ntz"
    assert prof["record_id"].row_count == 3 and prof["record_id"].column_count == 17


def test_missing_declared_column_is_an_error(spark, tmp_path):
    import pytest

    from flowcube.sources.flows import read_flow_records

    # A made-up flow table that lacks the label column.
    rows = [flow(1)]
    frame(spark, rows).drop("label").write.parquet(str(tmp_path / "flow_records.parquet"))
    with pytest.raises(ValueError, match="label"):
        read_flow_records(spark, str(tmp_path))


def test_csv_reader_parses_markers_and_keeps_padding(spark, tmp_path):
    import pytest

    from flowcube.sources.csv import CSV_HEADERS, read_flows_csv

    headers = [" " + h for h in CSV_HEADERS] + [" Extra"]
    values = {
        "Record Id": "7", "Timestamp": "2026-03-13 13:00:00.000001", "Flow Duration": "10",
        "Total Fwd Packets": "1", "Total Backward Packets": "1", "Total Length of Fwd Packets": "5",
        "Total Length of Bwd Packets": "6", "Flow Bytes/s": "inf", "Flow Packets/s": "-Infinity",
        "Packet Length Mean": "NaN", "Packet Length Std": "", "SYN Flag Count": "1",
        "ACK Flag Count": "0", "Down/Up Ratio": "1.0", "Average Packet Size": "Infinity",
        "Destination Port": "80", "Label": " BENIGN",
    }
    line = ",".join(values[h] for h in CSV_HEADERS) + ",x"
    path = tmp_path / "flows.csv"
    path.write_text(",".join(headers) + "\n" + line + "\n")
    row = read_flows_csv(spark, str(path)).first()
    assert row.bytes_per_sec == float("inf") and row.packets_per_sec == float("-inf")
    assert row.pkt_len_mean is None and row.pkt_len_std is None
    assert row.pkt_size_avg == float("inf") and row.label == " BENIGN" and row.dst_port == 80
    (tmp_path / "bad.csv").write_text(" Record Id, Label\n1,BENIGN\n")
    with pytest.raises(ValueError):
        read_flows_csv(spark, str(tmp_path / "bad.csv"))


def test_sorted_partitions_stay_small_however_large_the_input(spark):
    from flowcube.plans.flows import data_partitions

    for gigabytes in (1, 6, 60):
        assert (gigabytes << 30) / data_partitions(spark, gigabytes << 30) <= 16 << 20
    assert data_partitions(spark, 1) == spark.sparkContext.defaultParallelism
