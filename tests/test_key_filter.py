"""Tests for pre-filtering the large side of a join by join key."""

from tillwatch.operators.key_filter import possible_matches


def test_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "nullif(concat('t', id), 't0') AS name")
    candidates = possible_matches(df, df.where("id % 10 = 0"), ["name"]).toPandas()
    assert (candidates.id % 10 == 0).sum() == 20_000 and len(candidates) < 20_100


def test_keeps_all_matches_when_key_types_differ(spark):
    int_keys = spark.range(5).selectExpr("int(id) AS id")
    assert possible_matches(spark.range(5), int_keys, ["id"]).count() == 5
