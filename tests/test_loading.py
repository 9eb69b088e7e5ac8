"""Tests for loads, deletes and the stored matrix, using a forum small enough to verify by hand."""

import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import (
    SMALL_FORUM_KEYS,
    SMALL_FORUM_MATRIX,
    open_database,
    create_export_df,
    create_export_dfs,
    read_rows,
    records,
    small_forum,
    write_exports,
)
from tests.compare import get_physical_plan, collect_rows, stored_keys
from tests.costs import stage_rows, written_plans
from threadmill.operators import joins
from threadmill.operators.activity import build_activity_matrix
from threadmill.operators.integrity import build_clean_tables, repair_records
from threadmill.plans.deletion import apply_delete_requests
from threadmill.plans.loading import (
    QUARANTINE,
    load,
    load_and_account,
    load_deliveries,
    load_deliveries_and_account,
)
from threadmill.plans.matrix import (
    STORED_MATRIX,
    define_matrix_view,
    refresh_stored_matrix,
)
from threadmill.queries.activity import (
    activity_matrix_after_deletes,
    activity_matrix_extended,
)
from threadmill.queries.loading import create_tables_if_absent, load_forum_database
from threadmill.runtime import materialize
from threadmill.schema import USERS
from threadmill.sources.exports import read_exports


@pytest.fixture
def forum(spark):
    return create_export_dfs(spark, small_forum())


def create_delete_requests(spark, *rows):
    """Create a DataFrame of delete requests from `(user_id, post_id, day)` tuples."""
    requests = [
        (user_id, post_id, datetime(2016, 1, day)) for user_id, post_id, day in rows
    ]
    return create_export_df(
        spark, "delete_requests", records("user_id post_id requested_at", *requests)
    )


def test_invalid_values_are_repaired_without_dropping_rows(spark):
    raw = records(
        "user_id reputation age display_name website_url creation_date",
        (None, None, None, None, "", "0000-01-01 00:00:00"),
        (2**40, 2**31, -(2**40), "🙂" * 256, " ", "2015-03-08 02:30:00"),
    )
    repaired = repair_records(create_export_df(spark, USERS.name, raw), USERS)
    assert collect_rows(repaired, *list(raw[0])[2:]) == [
        (0, 0, None, "", None, None),
        (2**40, 2**31 - 1, -(2**31), "🙂" * 255, " ", datetime(2015, 3, 8, 2, 30)),
    ]


def test_load_is_idempotent(db, forum, either_join):
    load(db, forum)
    reconciliation = load_and_account(db, forum)
    assert stored_keys(db) == SMALL_FORUM_KEYS
    assert collect_rows(build_activity_matrix(db.forum())) == SMALL_FORUM_MATRIX
    assert ("posts", 6, 1, 5, 0) in collect_rows(reconciliation)


def test_failed_load_resumes_from_storage(spark, db, forum):
    failing_votes = (
        forum["votes"].repartition(2).withColumn("vote_type", raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        load(db, forum | {"votes": failing_votes})
    assert stored_keys(db) == SMALL_FORUM_KEYS | {"votes": []}
    files = db.read("posts").inputFiles()

    reopened_db = open_database(spark, db.location)
    load(reopened_db, forum)
    assert stored_keys(reopened_db) == SMALL_FORUM_KEYS
    assert reopened_db.read("posts").inputFiles() == files


def test_orphaned_delivery_rows_are_recovered_only_by_full_load(spark, db):
    users = records("user_id delivery_no", (1, 1), (2, 2))
    posts = records(
        "post_id owner_user_id delivery_no", (10, 2, 1), (11, 2, 1), (11, 1, 2)
    )
    exports = create_export_dfs(spark, {"user_info": users, "posts": posts})
    for _ in range(2):
        assert [delivery.number for delivery in load_deliveries(db, exports)] == [1, 2]
        assert collect_rows(db.read("posts"), "post_id", "owner_user_id") == [(11, 1)]
    load(db, exports)
    assert collect_rows(db.read("posts"), "post_id", "owner_user_id") == [
        (10, 2),
        (11, 1),
    ]


def test_reused_delivery_number_inserts_new_records_and_skips_replays(spark, db):
    def load_user_delivery(*user_ids):
        exports = create_export_dfs(
            spark, {"user_info": records("user_id", *zip(user_ids))}
        )
        return collect_rows(load_deliveries_and_account(db, exports))

    assert load_user_delivery(1, 2, 3) == [(1, "user_info", 3, 0, 0, 3)]
    assert load_user_delivery(9) == [(1, "user_info", 1, 0, 0, 1)]
    version = db.table("user_info").version
    assert load_user_delivery(1, 2, 3) == [(1, "user_info", 3, 0, 3, 0)]
    assert (
        stored_keys(db)["user_info"] == [1, 2, 3, 9]
        and db.table("user_info").version == version
    )


def test_quarantine_preserves_raw_values(db, forum):
    load_and_account(db, forum, keep_skipped=True)
    quarantined = db.read(QUARANTINE).filter("table_name = 'badges'")
    raw_json = '{"badge_id":203,"user_id":99,"badge_name":null,"badge_date":null}'
    assert collect_rows(quarantined, "reason", "raw_values") == [
        ("missing_user", raw_json)
    ]


def test_missing_tables_are_created_with_expected_schema(spark, odd_dir):
    schema_rows = collect_rows(create_tables_if_absent(spark, odd_dir))
    n_users = len({row["user_id"] or 0 for row in read_rows(odd_dir, USERS.name)})
    assert len(schema_rows) == 36
    for table, column, column_no, column_type, n_rows in schema_rows:
        raw_columns = list(read_rows(odd_dir, table)[0])[2:]
        assert raw_columns[column_no - 1] == column
        assert n_rows == (n_users if table == USERS.name else 0)
        if column.endswith("_id"):
            assert column_type == "bigint"
        elif column.endswith("_date"):
            assert column_type == ("date" if table == "votes" else "timestamp_ntz")
        else:
            is_numeric = column.endswith(
                ("reputation", "age", "score", "_type", "_amount")
            )
            assert column_type == ("int" if is_numeric else "string")


def test_user_delete_cascades_to_their_rows_except_votes(spark, db, forum):
    load(db, forum)
    for _ in range(2):
        removed = apply_delete_requests(
            db,
            create_delete_requests(spark, (1, None, 5), (None, None, 1), (99, 77, 1)),
        )
        assert removed.count() == 11
        assert stored_keys(db) == {
            "user_info": [2, 3, 4, 5, 6],
            "posts": [12, 13],
            "badges": [202],
            "post_comments": [103],
            "post_history": [301],
            "votes": [402, 404],
        }


def test_null_request_timestamp_is_logged_and_backfilled_by_later_request(
    spark, db, forum
):
    load(db, forum)
    undated_request = create_export_df(spark, "delete_requests", [{"user_id": 1}])
    assert (
        collect_rows(apply_delete_requests(db, undated_request), "first_requested_at")
        == [(None,)] * 11
    )
    updated_log = apply_delete_requests(db, create_delete_requests(spark, (1, None, 5)))
    assert (
        collect_rows(updated_log, "first_requested_at")
        == [(datetime(2016, 1, 5),)] * 11
    )


def test_matrix_refresh_handles_loads_deletes_and_compaction(spark, db, forum):
    def refresh_and_verify():
        changes = collect_rows(refresh_stored_matrix(db), "user_id", "change_kind")
        assert collect_rows(db.read(STORED_MATRIX)) == collect_rows(
            db.read("counted_anew")
        )
        return changes

    define_matrix_view(db, "counted_anew")
    load(db, forum)
    assert refresh_and_verify() == [(user_id, "insert") for user_id in (1, 2, 3, 5)]

    # User 99 voted before their account was exported.
    load(
        db,
        create_export_dfs(
            spark, {"user_info": records("user_id reputation", (99, 500))}
        ),
    )
    assert refresh_and_verify() == refresh_and_verify() == [(99, "insert")]
    assert (99, 500, 0, 0, 0, 0, 1) in collect_rows(db.read(STORED_MATRIX))

    apply_delete_requests(db, create_delete_requests(spark, (1, None, 1)))
    assert refresh_and_verify() == [(1, "delete"), (2, "update")]

    load(db, {"badges": forum["badges"]})
    db.table("badges").compact()
    assert refresh_and_verify() == [(99, "update")]


def test_replayed_request_does_not_shuffle_removal_log(spark, tmp_path, db):
    posts = records("post_id owner_user_id", *((n, 1) for n in range(2_000)))
    tables = {"user_info": records("user_id", (1,)), "posts": posts}
    load(db, read_exports(spark, write_exports(tmp_path, tables), tables))
    request = materialize(create_delete_requests(spark, (1, None, 5)))
    logged_rows = collect_rows(apply_delete_requests(db, request))

    with stage_rows(spark) as stages:
        replay_log = apply_delete_requests(db, request)
    assert len(logged_rows) == 2_001 and collect_rows(replay_log) == logged_rows
    assert sum(stage.shuffled for stage in stages) < 100


def test_full_refresh_shuffles_counts_and_totals_once_each(
    spark, tmp_path, db, no_broadcast
):
    tables = {
        "user_info": records("user_id reputation", *((n, 500) for n in range(2_000)))
    }
    load(db, read_exports(spark, write_exports(tmp_path, tables), tables))
    refresh_stored_matrix(db)
    db.table("user_info").delete(spark.sql("SELECT 7L AS user_id"))
    db.table("user_info").compact()

    with stage_rows(spark) as stages:
        changes = refresh_stored_matrix(db)
    assert collect_rows(changes, "user_id", "change_kind") == [(7, "delete")]
    assert sum(stage.shuffled for stage in stages) <= 4_000


def test_activity_matrix_prunes_string_columns(spark, odd_dir):
    plan = get_physical_plan(activity_matrix_extended(spark, odd_dir))
    read_schemas = [
        line.split("ReadSchema")[1] for line in plan.splitlines() if "FileScan" in line
    ]
    assert read_schemas and not any("string" in schema for schema in read_schemas)


def test_long_text_is_shuffled_once_when_parent_tables_are_large(
    spark, odd_dir, no_broadcast
):
    plan = get_physical_plan(
        build_clean_tables(read_exports(spark, odd_dir))["post_history"]
    )
    text_branch = plan[: plan.index("FileScan")]
    assert "history_text" in plan[plan.index("FileScan") :].splitlines()[0]
    assert text_branch.count("Exchange") == 1


@pytest.mark.parametrize(
    ("id_step", "most_shuffled"), [(1, 4_000), (10**12 + 1, 45_000)]
)
def test_rerun_filters_existing_records_before_joins(
    spark, tmp_path, id_step, most_shuffled
):
    session = spark.newSession()
    ids = [n * id_step for n in range(1, 10_001)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    users = records("user_id delivery_no", *((n, 1) for n in ids), (-1, 2))
    posts = records(
        "post_id owner_user_id", (ids[0], -1), *zip(ids, ids), (-5, -1), (-5, -1)
    )
    tables = {"user_info": users, "posts": posts}
    exports = read_exports(session, write_exports(tmp_path, tables), tables)
    db = open_database(session, str(tmp_path / "db"))
    list(load_deliveries(db, exports))

    with stage_rows(session) as stages:
        inserted = load(db, {"posts": exports["posts"]})
    assert collect_rows(inserted["posts"], "post_id", "seq_no") == [(-5, 10_002)]
    assert db.read("posts").count() == 10_001
    assert sum(stage.shuffled for stage in stages) < most_shuffled


@pytest.mark.parametrize(("n_repeated", "most_with_text"), [(10, 20), (10_000, 20_000)])
def test_text_rows_are_ranked_only_for_duplicate_keys(
    spark, tmp_path, n_repeated, most_with_text
):
    session = spark.newSession()
    originals = [(n, f"first {n}") for n in range(10_000)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    users = records(
        "user_id about_me", *originals, *((n, "later") for n in range(n_repeated))
    )
    exports = read_exports(
        session, write_exports(tmp_path, {"user_info": users}), ["user_info"]
    )
    clean_users = build_clean_tables(exports)["user_info"]

    with stage_rows(session) as stages:
        assert collect_rows(clean_users, "user_id", "about_me") == originals
    assert sum(stage.shuffled for stage in stages) <= most_with_text


@pytest.mark.parametrize(("id_step", "most_ranked"), [(1, 200), (10**12 + 1, 10_005)])
def test_narrow_rows_are_ranked_only_for_candidate_duplicates(
    spark, tmp_path, id_step, most_ranked
):
    session = spark.newSession()
    originals = [(n * id_step, 1) for n in range(10_000)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    orphan = (500 * id_step, 99)
    duplicates = [(n * id_step, 2) for n in (1_000, 2_000, 2_000)]
    badges = records("badge_id user_id", orphan, *originals, *duplicates, (None, 2))
    tables = {"user_info": records("user_id", (1,), (2,)), "badges": badges[::-1]}
    exports = read_exports(session, write_exports(tmp_path, tables), tables)
    clean_badges = build_clean_tables(exports, long_text=False)["badges"]

    with stage_rows(session) as stages:
        assert collect_rows(clean_badges, "badge_id", "user_id") == originals
    assert sum(stage.shuffled for stage in stages) <= most_ranked


def test_load_with_reconciliation_checks_each_foreign_key_once(
    spark, odd_dir, no_broadcast, monkeypatch
):
    salt_calls = []
    salts_per_key = joins._salts_per_key
    monkeypatch.setattr(
        joins,
        "_salts_per_key",
        lambda *args: salt_calls.append(args) or salts_per_key(*args),
    )
    with written_plans() as plans:
        plans.append(get_physical_plan(load_forum_database(spark, odd_dir)))
    assert len(re.findall(r"Join \[\w+_id#\d+L, salt#", "".join(plans))) == 7
    assert len(salt_calls) == 5


def test_delete_preview_loads_each_table_once(spark, odd_dir, no_broadcast):
    with written_plans() as plans:
        plans.append(get_physical_plan(activity_matrix_after_deletes(spark, odd_dir)))
    assert "".join(plans).count("ReadSchema: struct<seq_no:bigint,history_id") == 1
