"""Test that every report expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.compare import assert_matches_sql
from threadmill.queries import (
    activity,
    activity_sql,
    csv_files,
    csv_files_sql,
    loading,
    loading_sql,
    tags,
    tags_sql,
    trees,
    trees_sql,
)

SQL = {
    loading.load_users: loading_sql.STORED_USERS,
    loading.load_posts: loading_sql.STORED_POSTS,
    loading.load_badges: loading_sql.STORED_BADGES,
    loading.load_comments: loading_sql.STORED_COMMENTS,
    loading.load_post_history: loading_sql.STORED_HISTORY,
    loading.load_votes: loading_sql.STORED_VOTES,
    loading.load_forum_database: loading_sql.RECORD_RECONCILIATION,
    loading.resume_stopped_load: loading_sql.LOADED_KEYS,
    loading.load_by_delivery: loading_sql.DELIVERED_KEYS,
    loading.delivery_accounts: loading_sql.RECONCILIATION_PER_DELIVERY,
    loading.recover_late_orphans: loading_sql.RECOVERED_KEYS,
    loading.load_rejects: loading_sql.SKIPPED_RECORDS,
    loading.load_repair_counts: loading_sql.REPAIR_COUNTS,
    loading.foreign_key_audit: loading_sql.FOREIGN_KEY_VIOLATIONS,
    loading.repeated_key_report: loading_sql.DUPLICATE_KEYS,
    csv_files.csv_write_round_trip: csv_files_sql.REVISIONS_ROUND_TRIP,
    activity.activity_counts: activity_sql.COUNTS_PER_ACTIVITY,
    activity.activity_matrix: activity_sql.CORE_MATRIX,
    activity.activity_matrix_extended: activity_sql.EXTENDED_MATRIX,
    activity.training_set: activity_sql.LABELLED_USERS,
    activity.redefine_matrix_view: activity_sql.EXTENDED_MATRIX,
    activity.activity_matrix_upsert: activity_sql.MATRIX_CHANGES,
    activity.cascade_delete_users: activity_sql.ROWS_REMOVED_WITH_USERS,
    activity.cascade_delete_posts: activity_sql.REMOVED_POSTS,
    activity.activity_matrix_after_deletes: activity_sql.MATRIX_AFTER_DELETES,
    tags.tag_question_counts: tags_sql.QUESTIONS_PER_TAG,
    tags.tag_baskets: tags_sql.BASKETS,
    tags.frequent_tag_sets: tags_sql.FREQUENT_ITEMSETS,
    tags.mine_tag_rules: tags_sql.VOCABULARY_RULES,
    tags.tag_rules_all_tags: tags_sql.ALL_TAG_RULES,
    tags.tag_rule_threshold_sweep: tags_sql.COUNTS_PER_THRESHOLD,
    tags.productive_tag_rules: tags_sql.PRODUCTIVE_RULES,
    tags.tag_rules_on_later_questions: tags_sql.HOLDOUT_RULE_METRICS,
    tags.suggest_tags: tags_sql.RECOMMENDED_TAGS,
    tags.tag_rules_by_reputation_class: tags_sql.RULES_PER_CLASS,
    tags.frequent_asker_tag_sets: tags_sql.FREQUENT_ASKER_ITEMSETS,
    tags.badge_reputation_rules: tags_sql.BADGE_RULES,
    tags.replace_tag_matrix_table: tags_sql.MATRIX_COLUMN_TOTALS,
    tags.exchange_with_external_database: tags_sql.MATRIX_FLAGS,
    trees.tree_gini: trees_sql.GINI_TREE,
    trees.tree_entropy: trees_sql.ENTROPY_TREE,
    trees.tree_root_split_scores: trees_sql.ROOT_SPLIT_SCORES,
    trees.score_probe_users: trees_sql.PROBE_SCORES,
    trees.tree_node_report_new_users: trees_sql.NEW_USER_NODE_VISITS,
    trees.tree_leaf_rules: trees_sql.LEAF_RANGES,
    trees.tree_feature_importance: trees_sql.FEATURE_IMPORTANCE,
    trees.compare_trees: trees_sql.TREE_COMPARISON,
    trees.tree_cross_validation: trees_sql.FOLD_ACCURACY,
    trees.tree_calibration: trees_sql.CALIBRATION,
    trees.tree_min_split_sweep: trees_sql.FIT_PER_MIN_SPLIT,
    trees.tree_from_tags: trees_sql.TAG_TREE,
}


def parametrize_reports(*reports):
    return pytest.mark.parametrize(
        "report", reports, ids=lambda report: report.__name__
    )


@parametrize_reports(*SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, report):
    assert_matches_sql(report(spark, odd_dir), SQL[report], odd_dir)


@parametrize_reports(
    loading.load_post_history,
    activity.training_set,
    tags.mine_tag_rules,
    trees.tree_entropy,
)
def test_matches_sql_on_realistic_data(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), SQL[report], data_dir)


@parametrize_reports(
    loading.load_post_history,
    loading.load_rejects,
    activity.cascade_delete_users,
    tags.suggest_tags,
    trees.score_probe_users,
)
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, no_broadcast, report):
    assert_matches_sql(report(spark, odd_dir), SQL[report], odd_dir)


@parametrize_reports(
    loading.load_forum_database,
    loading.foreign_key_audit,
    activity.activity_matrix_upsert,
    tags.mine_tag_rules,
    tags.tag_rule_threshold_sweep,
    trees.tree_feature_importance,
)
def test_matches_sql_on_empty_exports(spark, empty_dir, report):
    assert_matches_sql(report(spark, empty_dir), SQL[report], empty_dir)
