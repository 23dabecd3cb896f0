"""Appending to a stored warehouse."""

from flowcube.operators import dimensions as dims
from tests.helpers import flow, frame


def test_an_append_leaves_out_loaded_flows_without_shuffling_whole_rows(spark, monkeypatch, request):
    flows = frame(spark, [flow(i, minute=i) for i in range(8)])
    tables = dims.build_star(flows.where("record_id < 5"), 2, keep_record_id=True)
    number, plans = dims.dense_row_number, []

    def noted(df, order, name, *args):
        if order == ["record_id"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return number(df, order, name, *args)

    monkeypatch.setattr(dims, "dense_row_number", noted)
    # Tables of a few rows would be broadcast anyway.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    added = dims.append_batch(tables, flows.where("record_id > 2"), 2)
    assert [r.record_id for r in added["fact_flows"].orderBy("flow_id").collect()] == [5, 6, 7]
    assert len(plans) == 1 and "hashpartitioning(record_id" not in plans[0]
