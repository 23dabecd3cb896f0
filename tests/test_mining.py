from pyspark.sql import functions as F

from flowcube.operators import mining


def test_every_split_of_one_frequent_set(spark):
    tx = spark.createDataFrame([(i, ["a", "b", "ATTACK"]) for i in range(10)], "record_id long, items array<string>")
    sets = mining.frequent_itemsets(tx, 0.1, 4)
    assert sets.count() == 7
    rules = mining.association_rules(sets, 0.7)
    assert rules.count() == 12
    sigs = mining.signatures(rules)
    assert sigs.count() == 5
    row = rules.filter(F.size("consequents") == 2).first()
    assert row.conviction == float("inf") and row.lift == 1.0


def test_support_threshold_and_max_length(spark):
    rows = [(i, ["a", "b", "c", "d", "e"] if i < 5 else ["a"]) for i in range(100)]
    tx = spark.createDataFrame(rows, "record_id long, items array<string>")
    sets = {tuple(r["items"]): r.support for r in mining.frequent_itemsets(tx, 0.05, 4).collect()}
    assert sets[("a",)] == 1.0
    assert ("a", "b", "c", "d", "e") not in sets
    assert sets[("a", "b", "c", "d")] == 0.05
    assert len(sets) == 5 + 10 + 10 + 5
