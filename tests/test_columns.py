import datetime as dt


from flowcube.functions import columns as C


def test_service_types_and_privilege(spark):
    ports = [0, 80, 1023, 1024, 3306, 49151, 49152]
    df = spark.createDataFrame([(p,) for p in ports], "p int")
    got = df.select("p", C.service_type("p").alias("s"), C.is_privileged("p").alias("priv")).collect()
    by_port = {r.p: (r.s, r.priv) for r in got}
    assert by_port == {
        0: ("Unknown", 1),
        80: ("HTTP", 1),
        1023: ("Well-Known", 1),
        1024: ("Registered", 0),
        3306: ("MySQL", 0),
        49151: ("Registered", 0),
        49152: ("Dynamic/Private", 0),
    }


def test_periods_by_hour(spark):
    df = spark.createDataFrame([(h,) for h in (11, 12, 14, 16, 18)], "h int")
    got = [r.p for r in df.orderBy("h").select(C.day_period("h").alias("p")).collect()]
    assert got == [None, "early_afternoon", "mid_afternoon", "late_afternoon", None]


def test_bucket_boundary(spark):
    ts = [dt.datetime(2026, 3, 13, 13, 4, 59, 999999), dt.datetime(2026, 3, 13, 13, 5, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [r.b for r in df.orderBy("ts").select(C.time_bucket("ts").alias("b")).collect()]
    assert got == [dt.datetime(2026, 3, 13, 13, 0), dt.datetime(2026, 3, 13, 13, 5)]
    assert dict(df.select(C.time_bucket("ts").alias("b")).dtypes)["b"] == "timestamp_ntz"


def test_flow_types_direction_and_attack_flag(spark):
    rows = [("BENIGN", 1, 0, 3, 3), ("BENIGN", 1, 1, 1, 2), ("BENIGN", 0, 0, 4, 1), ("benign", 0, 1, 1, 1)]
    df = spark.createDataFrame(rows, "label string, syn long, ack long, fwd long, bwd long")
    out = df.select(
        C.is_attack("label").alias("a"),
        C.flow_type(C.is_attack("label"), "syn", "ack").alias("t"),
        C.direction("fwd", "bwd").alias("d"),
    ).collect()
    assert [r.t for r in out] == ["syn_only", "established", "other", "attack"]
    assert [r.a for r in out] == [0, 0, 0, 1]
    assert [r.d for r in out] == ["inbound_heavy", "inbound_heavy", "outbound_heavy", "inbound_heavy"]


def test_round_half_up_keeps_infinity(spark):
    df = spark.createDataFrame([(2.675,), (float("inf"),), (1.005,)], "x double")
    got = [r.r for r in df.select(C.round_half_up("x", 2).alias("r")).collect()]
    assert got[0] == 2.68 and got[1] == float("inf")
