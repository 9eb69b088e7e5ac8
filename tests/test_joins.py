import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import get_physical_plan, collect_rows, collect_values
from tests.costs import stage_rows
from threadmill.operators import joins
from threadmill.operators.integrity import deduplicate_by_key
from threadmill.operators.joins import is_small, lookup_join, materialize_together
from threadmill.runtime import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE int(id % 2000) END AS key"
    return materialize(spark.range(12_000).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(spark.range(1500).selectExpr("id AS key", "-id AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_join, skewed, lookup, how):
    joined = lookup_join(skewed, lookup, "key", how, ["id"])
    assert collect_rows(joined) == collect_rows(skewed.join(lookup, "key", how))


def test_lookup_join_spreads_hot_keys_across_partitions(
    spark, no_broadcast, skewed, lookup
):
    def max_partition_fraction(df):
        partition_ids = df.select(
            spark_partition_id().alias("task"), "value"
        ).toPandas()["task"]
        return partition_ids.value_counts(normalize=True).max()

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.44
        assert (
            max_partition_fraction(lookup_join(skewed, lookup, "key", "left", ["id"]))
            < 0.31
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_large_lookup_is_not_shuffled_for_small_input(spark, skewed):
    large_lookup = spark.range(5, 3_000_000).selectExpr("id AS key", "-id AS value")
    assert not is_small(large_lookup)
    joined = lookup_join(skewed, large_lookup, "key", "inner", ["id"])
    assert "SortMergeJoin" not in get_physical_plan(joined)
    assert joined.count() == skewed.where("key >= 5").count()


def test_lookup_join_respects_broadcast_threshold(no_broadcast, skewed, lookup):
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, lookup, "key", "inner", ["id"])
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bitmap_join_matches_plain_join(spark, either_join, how):
    numbers = [
        None,
        -(2**63),
        1 - 2**63,
        2**40,
        2**63 - 2,
        2**63 - 1,
        *range(-130, 130),
    ]
    pairs = [(file_no, number) for file_no in (None, 0, 1) for number in numbers]
    df, keys = (
        spark.createDataFrame(p * 2, "file_no long, n long")
        for p in (pairs, pairs[::3])
    )
    joined = joins.bitmap_join(df, joins.pack_key_bitmap(keys), how)
    assert collect_rows(joined) == collect_rows(df.join(keys, keys.columns, how))


@pytest.mark.parametrize("times", [2, 3, 4, 5])
def test_duplicate_key_bitmap_contains_all_duplicates(spark, times):
    duplicates = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    numbers = [*duplicates * times, *set(range(-1_000, 1_000)).difference(duplicates)]
    keys = materialize(spark.createDataFrame(list(zip(numbers)), "n long"))
    actual = set(
        collect_values(
            joins.bitmap_join(keys, joins.pack_duplicate_key_bitmap(keys), "left_semi"),
            "n",
        )
    )
    assert actual == {*duplicates, *(range(-128, 128) if times > 2 else [])}


def test_keys_are_partially_deduplicated_before_shuffle(skewed):
    plan = get_physical_plan(deduplicate_by_key(skewed, "key", ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_materialize_together_returns_separate_tables(spark):
    tables = {
        "a": spark.range(2),
        "b": spark.sql("SELECT 'x' AS name"),
        "c": spark.range(0),
    }
    materialized = materialize_together(tables)
    assert {name: collect_rows(df) for name, df in materialized.items()} == {
        "a": [(0,), (1,)],
        "b": [("x",)],
        "c": [],
    }


def test_materialize_together_does_not_buffer_rows(spark):
    tables = {name: spark.range(20_000).toDF(name) for name in "abc"}
    with stage_rows(spark) as write_stages:
        materialized = materialize_together(tables)
    with stage_rows(spark) as read_stages:
        assert len(materialized["b"].collect()) == 20_000
    assert not any(stage.bytes_held for stage in write_stages)
    assert sum(stage.scanned for stage in read_stages) == 20_000


def test_materialize_together_partitions_each_large_table_by_its_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    tables = {
        name: session.range(0, 20_000, numPartitions=4).toDF(name) for name in "abcd"
    }
    materialized = materialize_together(tables | {"empty": session.range(0)})

    assert collect_rows(materialized["empty"]) == []
    for name, df in tables.items():
        assert collect_rows(materialized[name]) == collect_rows(df)
        partition_counts = materialized[name].groupBy(spark_partition_id()).count()
        assert collect_values(partition_counts, "count") == [5_000] * 4
