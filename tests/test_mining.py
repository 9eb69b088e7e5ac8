"""Tests for baskets, frequent itemsets and association rules."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth

from tests import brute_force
from tests.builders import create_export_df
from tests.compare import assert_same_rows, collect_rows
from tests.odd_forum import TAGS, generate_edge_case_forum
from threadmill.operators.baskets import (
    matrix_to_baskets,
    build_question_baskets,
    tag_matrix,
)
from threadmill.operators.itemsets import min_support_count
from threadmill.operators.rules import (
    RULE_METRICS,
    Limits,
    mine_itemsets,
    mine_rules,
    format_rules,
)

FIVE_BASKETS = ["abc", "abc", "ab", "a", ""]


def create_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], "items array<string>"
    )


def collect_support_counts(itemsets):
    return {tuple(row["items"]): row.support_count for row in itemsets.collect()}


def test_sparse_and_wide_baskets_both_match_tags_literally(spark):
    rows = generate_edge_case_forum()["question_posts"]
    questions = create_export_df(spark, "question_posts", rows)
    expected = [
        (sorted(t for t in TAGS if f"<{t}>" in (row["tag_list"] or "")),)
        for row in rows
    ]
    assert_same_rows(
        build_question_baskets(questions, TAGS).select("items").collect(), expected
    )
    assert_same_rows(matrix_to_baskets(tag_matrix(questions, TAGS)).collect(), expected)


def test_matrix_to_baskets_treats_nonzero_values_as_present(spark):
    matrix = spark.sql("SELECT 'id 1', 2, 0, int(NULL), -1")
    tag_matrix = matrix.toDF("row_label", "001 <d>", "002 <c>", "003 <b>", "004 <a>")
    assert collect_rows(matrix_to_baskets(tag_matrix)) == [(["a", "d"],)]


@pytest.mark.parametrize(
    "share, total, least",
    [(0.07, 100, 7), (0.01, 700, 7), (0.01, 701, 8), (0.001, 10**15, 10**12)],
)
def test_min_support_count_is_exact(share, total, least):
    assert min_support_count(share, total) == least


def test_itemsets_match_brute_force_and_fp_growth(spark, either_join):
    rng = random.Random(1)
    baskets = [
        set(rng.choices("aaabbbccddefghi", k=rng.randrange(9))) for _ in range(400)
    ]
    baskets += ["abcdefghijklmn"] * 3
    support_counts = collect_support_counts(
        mine_itemsets(create_baskets_df(spark, baskets), Limits(support=0.02))
    )

    assert support_counts == brute_force.frequent_itemsets(baskets, min_count=9)
    assert max(map(len, support_counts)) >= 5
    fp_growth_itemsets = (
        FPGrowth(minSupport=0.02)
        .fit(create_baskets_df(spark, baskets))
        .freqItemsets.collect()
    )
    assert support_counts == {
        tuple(sorted(items)): count for items, count in fp_growth_itemsets
    }


def test_max_size_limits_itemsets_from_large_basket(spark):
    baskets = [[f"tag{n}" for n in range(40)], ["tag1"]]
    support_counts = collect_support_counts(
        mine_itemsets(create_baskets_df(spark, baskets), max_size=3)
    )
    assert support_counts == brute_force.frequent_itemsets(
        baskets, min_count=1, max_size=3
    )


def test_support_denominator_includes_empty_baskets(spark):
    support_counts = collect_support_counts(
        mine_itemsets(create_baskets_df(spark, FIVE_BASKETS), Limits(support=0.5))
    )
    assert support_counts == {("a",): 4, ("b",): 3, ("a", "b"): 3}


def test_rules_allow_multi_item_consequents_and_use_inclusive_thresholds(spark):
    rules = mine_rules(
        create_baskets_df(spark, FIVE_BASKETS), Limits(support=0.4, confidence=0.5)
    )
    metrics_by_rule = {
        row[:2]: row[2:]
        for row in collect_rows(
            format_rules(rules), "antecedent", "consequent", *RULE_METRICS
        )
    }
    assert len(metrics_by_rule) == 12
    assert metrics_by_rule["a", "b"] == pytest.approx((3, 0.75, 0.8, 0.75, 1.25, 0.12))
    assert metrics_by_rule["a", "b|c"] == pytest.approx((2, 0.5, 0.8, 0.5, 1.25, 0.08))
    assert metrics_by_rule["c", "a|b"] == pytest.approx((2, 1.0, 0.4, 1.5, 5 / 3, 0.16))
