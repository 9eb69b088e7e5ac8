"""Reports on tags, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.tags import row_label, format_itemset
from threadmill.operators import baskets, rule_analysis, rules
from threadmill.operators.activity import select_study_users
from threadmill.operators.itemsets import SUPPORT
from threadmill.operators.rules import Limits
from threadmill.plans import tag_rules
from threadmill.queries.inputs import read_forum_tables, read_questions_and_tags
from threadmill.runtime import new_scratch_path
from threadmill.schema import BADGES, POSTS, USERS
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export
from threadmill.sources.jdbc import JdbcDatabase

TAG_SET_COLUMNS = (f"{format_itemset('items')} AS tag_set", "size(items) AS n_tags")
_RULE_COLUMNS = ("antecedent", "consequent", *rules.RULE_METRICS)
_BRIEF_RULE_COLUMNS = ("antecedent", "consequent", SUPPORT, "confidence")


def tag_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions per listed tag and flag whether the tag is in the vocabulary."""
    return baskets.count_questions_per_tag(*read_questions_and_tags(spark, data_dir))


def tag_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's basket of vocabulary tags."""
    label_expr = f"{row_label('post_id')} AS row_label"
    return _read_question_baskets(spark, data_dir).selectExpr(
        "post_id", label_expr, *TAG_SET_COLUMNS
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets of vocabulary tags that occur in at least 1% of the questions."""
    itemsets = rules.mine_itemsets(_read_question_baskets(spark, data_dir))
    return itemsets.selectExpr(
        *TAG_SET_COLUMNS, SUPPORT, f"{SUPPORT} / n_baskets AS support"
    )


def mine_tag_rules(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Store the tag matrix and mine it for association rules between vocabulary tags."""
    db = db or Database.scratch(spark)
    return tag_rules.mine_and_store(db, *read_questions_and_tags(spark, data_dir))


def tag_rules_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules over all listed tags, requiring at least 0.1% support and five questions."""
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    mined_rules = rules.mine_rules(
        baskets.build_unfiltered_baskets(questions, tag_names),
        Limits(support=0.001, baskets=5),
        among=baskets.get_distinct_tags(tag_names),
    )
    return rules.format_rules(mined_rules).select(*_RULE_COLUMNS)


def tag_rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules for twelve combinations of support and confidence thresholds."""
    return rule_analysis.sweep_thresholds(
        _read_question_baskets(spark, data_dir), (1, 2, 5), (5, 25, 50, 75)
    )


def productive_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with higher confidence than every more general rule, and their improvement."""
    itemsets = rules.mine_itemsets(_read_question_baskets(spark, data_dir))
    productive_rules = rule_analysis.find_productive_rules(itemsets, Limits.confidence)
    return rules.format_rules(productive_rules).select(
        *_BRIEF_RULE_COLUMNS, "improvement"
    )


def tag_rules_on_later_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the first delivery's questions and validate them on later deliveries."""
    posts = read_forum_tables(spark, data_dir, [USERS.name, POSTS.name])[POSTS.name]
    holdout_flags = posts.selectExpr("post_id", "delivery_no <> 1 AS held_out")
    validated_rules = rule_analysis.mine_and_validate_rules(
        baskets.join_posts(_read_question_baskets(spark, data_dir), holdout_flags)
    )
    return rules.format_rules(validated_rules).select(
        *_BRIEF_RULE_COLUMNS, "n_applied", "n_confirmed", "held_out_confidence"
    )


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three tags per question using the association rules."""
    question_baskets = _read_question_baskets(spark, data_dir)
    merged_baskets = baskets.merge_baskets(question_baskets, "post_id")
    suggestions = rule_analysis.recommend_items(
        merged_baskets, rules.mine_rules(question_baskets), "post_id"
    )
    return suggestions.withColumnRenamed("item", "tag_name")


def tag_rules_by_reputation_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine tag rules separately for questions from high- and low-reputation users."""
    tables = read_forum_tables(spark, data_dir, [USERS.name, POSTS.name])
    labelled_baskets = baskets.label_baskets_by_owner(
        _read_question_baskets(spark, data_dir),
        tables[POSTS.name],
        select_study_users(tables[USERS.name]),
    )
    mined_rules = rules.mine_rules_by_label(labelled_baskets, Limits(baskets=5))
    return rules.format_rules(mined_rules).select("label", *_RULE_COLUMNS, "n_baskets")


def frequent_asker_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of up to three tags with at least 1% support, using one basket per asker."""
    posts = read_forum_tables(spark, data_dir, [USERS.name, POSTS.name])[POSTS.name]
    asker_baskets = baskets.build_asker_baskets(
        _read_question_baskets(spark, data_dir), posts
    )
    return rules.mine_itemsets(asker_baskets, max_size=3).selectExpr(
        *TAG_SET_COLUMNS, f"{SUPPORT} AS n_askers", f"{SUPPORT} / n_baskets AS support"
    )


def badge_reputation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that predict a user's reputation class from up to three of their badges."""
    tables = read_forum_tables(spark, data_dir, [USERS.name, BADGES.name])
    badges = (
        tables[BADGES.name]
        .filter("badge_name <> ''")
        .withColumnRenamed("badge_name", "item")
    )
    return rules.mine_class_rules(
        select_study_users(tables[USERS.name]), badges
    ).selectExpr(f"{format_itemset('items')} AS badge_set", "* EXCEPT (items)")


def export_tag_matrix(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Write the tag matrix of the raw question files to a CSV folder and return its rows."""
    files, tag_names = (
        read_export(spark, data_dir, name) for name in ("csv_files", "tag_names")
    )
    output_path = db.path(tag_rules.TAG_MATRIX_CSV) if db else new_scratch_path(spark)
    return baskets.matrix_to_flags(
        tag_rules.export_matrix(files, tag_names, output_path)
    )


def refresh_tag_rules(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Report the tag rules added, retained or removed after applying question files and deletes."""
    db = db or Database.scratch(spark)
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    matrix = baskets.tag_matrix(questions, baskets.build_vocabulary(tag_names))
    tag_rules.store_and_mine_matrix(db, matrix)
    files, delete_requests = (
        read_export(spark, data_dir, name) for name in ("csv_files", "delete_requests")
    )
    return tag_rules.refresh_rules(db, files, tag_names, delete_requests)


def replace_tag_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored table of tag lists with the wide tag matrix and return its column totals."""
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    db = Database.scratch(spark)
    db.replace_table(tag_rules.TAG_MATRIX, questions.select("post_id", "tag_list"))
    matrix = baskets.tag_matrix(questions, baskets.build_vocabulary(tag_names))
    return baskets.compute_matrix_column_totals(
        db.replace_table(tag_rules.TAG_MATRIX, matrix)
    )


def exchange_with_external_database(
    spark: SparkSession, data_dir: str, outside: JdbcDatabase | None = None
) -> DataFrame:
    """Publish the tag matrix to a JDBC database (the session's by default) and read it back."""
    outside = outside or JdbcDatabase.from_session(spark)
    published_matrix = tag_rules.publish_matrix(
        *read_questions_and_tags(spark, data_dir), outside
    )
    return baskets.matrix_to_flags(published_matrix)


def _read_question_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    return baskets.build_question_baskets(
        questions, baskets.build_vocabulary(tag_names)
    )
