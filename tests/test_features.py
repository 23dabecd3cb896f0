import numpy as np
from pyspark.sql import functions as F

from flowcube.operators import features as FT
from flowcube.operators.quantiles import approx_quantiles, quantile_map
from flowcube.operators import sampling
from flowcube.operators.sampling import sample_exact, stratified_split


def test_median_imputation_of_infinities(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, float("inf"))], "record_id long, pkt_len_std double")
    m = quantile_map(df, ["pkt_len_std"], 0.5, finite_only=True)
    assert m == {"pkt_len_std": 2.0}
    out = FT.impute_non_finite(df, m, ["pkt_len_std"]).orderBy("record_id").collect()
    assert [r.pkt_len_std for r in out] == [1.0, 3.0, 2.0]


def test_exact_quantiles_match_numpy_with_duplicates_and_infinities(spark):
    rng = np.random.default_rng(1)
    a = np.concatenate([rng.integers(0, 20, 3001).astype(float), [np.inf, np.inf]])
    b = rng.normal(size=len(a))
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = quantile_map(df, ["a", "b"], 0.5)
    assert got["a"] == float(np.median(a))
    assert abs(got["b"] - float(np.median(b))) < 1e-12
    q15 = quantile_map(df, ["b"], 0.15)["b"]
    assert abs(q15 - float(np.quantile(b, 0.15))) < 1e-12


def test_approx_median_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    est = approx_quantiles(df, ["x"], 0.5, 0.001).first().value
    assert abs(est - 5000) <= 10


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "record_id long, a double, b double")
    p = FT.scaler_params(df, ["a", "b"])
    assert p == {"a": (2.0, 1.0), "b": (5.0, 1.0)}
    out = FT.standardize(df, p).orderBy("record_id").collect()
    assert [r.a for r in out] == [-1.0, 1.0] and [r.b for r in out] == [0.0, 0.0]


def test_sample_exact_size_and_reruns(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "record_id")
    a = {r.record_id for r in sample_exact(df, 700, 42).collect()}
    b = {r.record_id for r in sample_exact(df.repartition(7), 700, 42).collect()}
    assert len(a) == 700 and a == b
    assert sample_exact(df, 10000, 42).count() == 5000


def test_split_takes_the_first_rows_of_each_class_by_hash(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_ROWS", 3)
    monkeypatch.setattr(sampling, "BIN_BITS", 5)
    rows = spark.range(7000).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") < 2, "rare").when(F.col("id") % 7 == 0, "some").when(F.col("id") % 3 > 0, "most").alias("c"),
    )
    split = stratified_split(rows, "c", 0.2, 42)
    found = split.withColumn("u", sampling.uniform_hash("record_id", 42, 1)).toPandas()
    for _, group in found.groupby("c", dropna=False):
        n_test = int(0.2 * len(group) + 0.5)
        expected = set(group.sort_values("u").record_id[:n_test])
        assert set(group[group.split == "test"].record_id) == expected
    assert stratified_split(rows.limit(0), "c").count() == 0
    same_key = spark.createDataFrame([(1, "a")] * 10 + [(None, "a")] * 2, "record_id long, c string")
    assert stratified_split(same_key, "c", 0.2).filter("record_id = 1").select("split").distinct().count() == 1


def test_stratified_split_keeps_class_shares(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("record_id"), (F.col("id") % 3 == 0).cast("int").alias("c"))
    out = stratified_split(df, "c", 0.2, 42)
    counts = {(r.c, r.split): r["count"] for r in out.groupBy("c", "split").count().collect()}
    assert abs(counts[(1, "test")] - 0.2 * 333) <= 1
    assert abs(counts[(0, "test")] - 0.2 * 667) <= 1
    assert out.count() == 1000
