"""A salted join returns the same rows as a regular join and distributes a hot key across tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgerank.operators.lookup import salted_join
from lodgerank.session import session_settings, create_small_df


def test_salted_join_distributes_hot_key_with_map_and_variant_columns(
    spark, small_limits
):
    unhashable_exprs = (
        "array(struct(map('id', id) AS tags)) AS nested",
        "parse_json(string(id)) AS parsed",
    )
    skewed_df = spark.range(200).selectExpr(
        "id", "greatest(id - 197, 0) AS key", *unhashable_exprs
    )
    lookup_df = create_small_df(
        spark, [(0, "hot"), (1, "rare")], "key long, label string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(skewed_df, lookup_df, skewed_df.groupBy("key").count())
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.label) for row in actual) == list(
        enumerate(["hot"] * 198 + ["rare", None])
    )
    assert all(row.nested[0].tags == {"id": row.id} for row in actual)
    assert len({row.task for row in actual if row.key == 0}) > 1
