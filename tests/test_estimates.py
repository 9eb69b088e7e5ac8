"""Test that estimates meet their error bounds, even on inputs too large for exact sketches."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.builders import read_rows, records, write_exports
from tests.compare import collect_rows, run_sql
from threadmill.operators import estimates
from threadmill.operators.activity import ACTIVITIES
from threadmill.queries import activity_sql
from threadmill.queries import estimates as reports


@pytest.fixture(params=["odd_dir", "data_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_badges(spark):
    """Return badges split in thirds: one hot user, a long tail of users, and single-badge users."""
    user_id_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 600000 DIV (id + 1) ELSE id END"
    )
    return spark.range(600_000).selectExpr(
        "id AS badge_id", f"{user_id_expr} AS user_id"
    )


def assert_heavy_hitters(estimated_counts, user_ids):
    counts, total = Counter(user_ids), len(user_ids)
    assert {
        user_id for user_id, count in counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for user_id, estimate in estimated_counts.items():
        assert counts[user_id] >= 0.001 * total
        assert abs(estimate - counts[user_id]) <= 0.0005 * total


def assert_approx_quantiles(cuts, values):
    values = np.asarray(values)
    assert [cut_no for cut_no, _ in cuts] == (list(range(1, 32)) if len(values) else [])
    assert sorted(cuts, key=lambda cut: cut[1]) == cuts
    for cut_no, cut_value in cuts:
        assert cut_value in values
        assert (values < cut_value).sum() <= (cut_no / 32 + 0.002) * len(values) + 1
        assert (values <= cut_value).sum() >= (cut_no / 32 - 0.002) * len(values) - 1


def test_approx_distinct_counts_within_error_bounds(spark, folder):
    rows = collect_rows(reports.approx_distinct_keys(spark, folder))
    assert len(rows) == 14
    for table, column, n_records, n_null, estimate in rows:
        values = [row[column] for row in read_rows(folder, table)]
        assert (n_records, n_null) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_approx_most_active_users_within_error_bounds(spark, folder):
    rows = collect_rows(reports.approx_busiest_users(spark, folder))
    for table, activity in ACTIVITIES.items():
        user_ids = [row[activity.user_column] for row in read_rows(folder, table)]
        estimated_counts = {
            user_id: estimate for name, user_id, estimate in rows if name == table
        }
        assert_heavy_hitters(
            estimated_counts, [user_id for user_id in user_ids if user_id is not None]
        )


def test_approx_feature_quantiles_within_error_bounds(spark, folder):
    rows = collect_rows(reports.approx_feature_quantiles(spark, folder))
    columns, matrix = run_sql(activity_sql.EXTENDED_MATRIX, folder)
    for index, feature in list(enumerate(columns))[2:]:
        assert_approx_quantiles(
            [row[1:] for row in rows if row[0] == feature],
            [row[index] for row in matrix],
        )


def test_error_bounds_hold_beyond_sketch_capacity(many_badges):
    user_ids = many_badges.toPandas()["user_id"].tolist()
    exports = {"badges": many_badges}
    assert_heavy_hitters(
        dict(
            collect_rows(
                estimates.estimate_most_active_users(exports), "user_id", "est_records"
            )
        ),
        user_ids,
    )
    cuts = estimates.estimate_quantile_cuts(many_badges, ["user_id"])
    assert_approx_quantiles(collect_rows(cuts, "cut_no", "cut_value"), user_ids)
    assert dict(
        collect_rows(
            estimates.estimate_distinct_ids(exports), "column_name", "est_distinct"
        )
    ) == {
        "badge_id": pytest.approx(len(user_ids), rel=0.03),
        "user_id": pytest.approx(len(set(user_ids)), rel=0.03),
    }


def test_frequent_tag_sets_are_exact_for_small_input(spark, odd_dir):
    vocabulary = {row["tag_name"] for row in read_rows(odd_dir, "tag_names")} - {
        None,
        "",
    }
    tag_lists = [row["tag_list"] or "" for row in read_rows(odd_dir, "question_posts")]
    baskets = [
        [tag for tag in vocabulary if f"<{tag}>" in tag_list] for tag_list in tag_lists
    ]
    assert collect_rows(reports.approx_frequent_tag_sets(spark, odd_dir)) == sorted(
        ("|".join(tags), len(tags), count / len(tag_lists))
        for tags, count in brute_force.frequent_itemsets(
            baskets, len(tag_lists) / 100
        ).items()
    )


def test_support_is_exact_for_large_input(spark, tmp_path):
    supports = {"a": 0.3, "b": 0.04, "c": 0.01, "d": 0.0099}
    tag_exprs = ", ".join(
        f"if(id % 10000 < {s * 10000:.0f}, '<{t}>', '')" for t, s in supports.items()
    )
    questions = spark.range(1_200_000).selectExpr(f"concat({tag_exprs}) AS tag_list")
    questions.write.parquet(str(tmp_path / "question_posts.parquet"))
    folder = write_exports(tmp_path, {"tag_names": records("tag_name", *supports)})

    actual = collect_rows(
        reports.approx_frequent_tag_sets(spark, folder), "tag_set", "est_support"
    )
    expected = sorted(["a", "b", "c", "a|b", "a|c", "b|c", "a|b|c"])
    assert actual == [(tag_set, supports[tag_set[-1]]) for tag_set in expected]
