import random

import pandas as pd

from flowcube.operators.ordinals import dense_row_number, running_sums


def test_dense_row_number_is_gap_free_and_partition_independent(spark):
    keys = random.Random(3).sample(range(10**6), 5000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, g long")
    a = {r.k: r.n for r in dense_row_number(df, ["k"], "n", num_partitions=3).collect()}
    b = {r.k: r.n for r in dense_row_number(df.repartition(11), ["k"], "n", num_partitions=17).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert [a[k] for k in sorted(keys)] == list(range(1, 5001))


def test_dense_row_number_composite_order_with_hot_key(spark):
    # One group key holds a third of the rows.
    rows = [(0 if i % 3 == 0 else i % 50, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, i long")
    out = dense_row_number(df, ["g", "i"], "n", num_partitions=6).toPandas()
    expect = pd.DataFrame(rows, columns=["g", "i"]).sort_values(["g", "i"]).reset_index(drop=True)
    got = out.sort_values("n").reset_index(drop=True)
    assert (got[["g", "i"]].values == expect.values).all()


def test_running_sums_match_pandas(spark):
    rows = [(i, (i * 37) % 11) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = running_sums(df, ["k"], ["v"], num_partitions=5).orderBy("k").toPandas()
    expect = pd.Series([v for _, v in rows]).cumsum()
    assert (got["cum_v"].values == expect.values).all()
