"""Components of a link table in which one node holds most links."""

from fraudlane.operators.components import _attach_minimum, connected_components


def test_join_on_a_hub_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        hub = spark.range(200_000).selectExpr("0L AS u", "id + 1 AS v").repartition(16)
        star = _attach_minimum(hub.union(spark.range(1000).selectExpr("id + 1 AS u", "id + 2 AS v")))
        assert star.where("m <> least(u, 1)").count() == 999  # only the hub and its first neighbour see one so small
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hub_and_chain(spark):
    links = spark.range(5000).selectExpr("7L AS a", "id + 100 AS b").union(spark.range(40).selectExpr("id + 10000 AS a", "id + 10001 AS b"))
    found = connected_components(links, "a", "b").groupBy("component_id").count().collect()
    assert {r["component_id"]: r["count"] for r in found} == {7: 5001, 10000: 41}
