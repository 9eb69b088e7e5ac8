"""Tests that streaming matches batch results with out-of-order data and mid-batch failures."""

from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.builders import (
    SMALL_FORUM_KEYS,
    SMALL_FORUM_MATRIX,
    arrow_table,
    open_database,
    create_export_df,
    create_export_dfs,
    records,
    small_forum,
)
from tests.compare import assert_same_rows, collect_rows, stored_keys, collect_values
from tests.costs import stage_rows, written_plans
from tests.odd_forum import generate_edge_case_forum
from threadmill.operators.trees.fit import TreeSpec, fit_trees
from threadmill.plans.deletion import apply_delete_requests
from threadmill.plans.loading import load
from threadmill.plans.matrix import STORED_MATRIX
from threadmill.plans.reputation import store_trees
from threadmill.runtime import materialize
from threadmill.schema import FORUM_TABLES, HISTORY, USERS, VOTES
from threadmill.sources.exports import stream_export
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.layouts import (
    PAIR_RULES,
    REJECTED_FILES,
    REMOVED_ROWS,
    STREAM_SCORES,
)
from threadmill.streaming import loading
from threadmill.streaming.deletion import start_deletes
from threadmill.streaming.loading import start_load, start_user_file_ingest
from threadmill.streaming.scoring import start_scoring
from threadmill.streaming.tag_pairs import start_pair_rules


class StreamingHarness:
    """Manage an input directory and a database, reopening the database from disk on every run."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.files = count()
        self.db = open_database(spark, str(folder / "database"))

    def deliver(self, name, rows):
        folder = self.inbox / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(name, rows), folder / f"{next(self.files)}.parquet")

    def stream(self, name):
        return stream_export(self.spark, str(self.inbox), name, files_per_batch=1)

    def run(self, start_query, *args, **kwargs):
        self.db = open_database(self.spark, self.db.location)
        start_query(self.db, *args, **kwargs).awaitTermination()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@contextmanager
def stop_after_write(table_name):
    """Inject a failure after the next write to `table_name` and assert that the stream fails."""
    original_write = KeyedTable._write

    def write_then_fail(table, *args):
        previous_version = table.version
        result = original_write(table, *args)
        if table.name.endswith(f".{table_name}") and table.version != previous_version:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.mark.parametrize("stopped_at", ["votes", "activity_totals"])
def test_late_record_with_lower_seq_no_replaces_row_and_updates_counts(
    spark, site, stopped_at
):
    forum = small_forum()
    votes = forum.pop("votes")
    load(site.db, create_export_dfs(spark, forum))

    def run_stream():
        site.run(start_load, {"votes": site.stream("votes")}, keep_matrix=True)

    site.deliver(
        "votes", records("vote_id post_id user_id", (400, 10, 5), first_seq_no=50)
    )
    run_stream()
    assert (5, 181, 0, 0, 0, 0, 1) in collect_rows(site.db.read(STORED_MATRIX))

    site.deliver("votes", votes)
    with stop_after_write(stopped_at):
        run_stream()
    site.deliver(
        "votes", records("vote_id post_id user_id", (404, 10, 3), first_seq_no=60)
    )
    run_stream()
    assert stored_keys(site.db) == SMALL_FORUM_KEYS
    assert collect_rows(site.db.read(STORED_MATRIX)) == SMALL_FORUM_MATRIX


def test_comments_are_buffered_until_parent_posts_arrive(spark, site):
    forum = small_forum()
    load(site.db, create_export_dfs(spark, {"user_info": forum["user_info"]}))

    def run_stream():
        site.run(
            start_load, {name: site.stream(name) for name in ("posts", "post_comments")}
        )

    def collect_comments(table_name):
        return collect_rows(site.db.read(table_name), "comment_id", "post_id")

    later_duplicate = records(
        "comment_id post_id user_id", (100, 13, 3), first_seq_no=50
    )
    site.deliver("post_comments", forum["post_comments"] + later_duplicate)
    site.deliver("posts", [post for post in forum["posts"] if post["post_id"] == 13])
    run_stream()
    assert collect_comments("post_comments") == [(100, 13), (103, 13)]
    assert collect_comments("post_comments_waiting") == [
        (100, 10),
        (101, 12),
        (102, 77),
    ]

    site.deliver("posts", forum["posts"])
    with stop_after_write("post_comments"):
        run_stream()
    run_stream()
    assert collect_comments("post_comments") == [(100, 10), (101, 12), (103, 13)]
    assert collect_comments("post_comments_waiting") == [(102, 77)]


def test_retries_only_pending_records_whose_parent_arrived(spark, site):
    def run_stream():
        site.run(
            start_load, {name: site.stream(name) for name in ("posts", "post_comments")}
        )

    load(site.db, create_export_dfs(spark, {"user_info": records("user_id", (1,))}))
    pending_comments = [(n, n, 1) for n in range(1, 51)]
    site.deliver(
        "post_comments", records("comment_id post_id user_id", *pending_comments)
    )
    site.deliver("posts", [])
    run_stream()
    # One parent is batch loaded while the stream is stopped; the other arrives via the stream.
    load(
        site.db,
        create_export_dfs(spark, {"posts": records("post_id owner_user_id", (7, 1))}),
    )
    site.deliver("posts", records("post_id owner_user_id", (9, 1), first_seq_no=2))
    run_stream()

    table = site.db.table("post_comments_waiting")
    assert collect_rows(table.changes(table.version.number - 1), "post_id", "sign") == [
        (7, -1),
        (9, -1),
    ]
    assert collect_values(site.db.read("post_comments"), "post_id") == [7, 9]


def test_micro_batch_shuffles_long_text_once(spark, db, no_broadcast):
    export_dfs = create_export_dfs(spark, small_forum())
    history_df = export_dfs.pop(HISTORY.name)
    duplicated_df = materialize(history_df.union(history_df))
    load(db, export_dfs)
    with written_plans() as plans:
        loading._upsert_earliest(db, HISTORY, duplicated_df, "batch")
    assert stored_keys(db) == SMALL_FORUM_KEYS
    above_first_scan, first_scan = plans[-1].split("FileScan", 1)
    assert (
        "history_text" in first_scan.splitlines()[0]
        and above_first_scan.count("Exchange") == 1
    )


@pytest.fixture
def large_forum(spark, db):
    """Create 300,000 users with one post each, one vote per post, and 300,000 deletion log rows."""
    ids_df = spark.range(300_000, numPartitions=30)
    for name in ("user_info", "posts", "votes"):
        table = db.table(name)
        id_exprs = dict.fromkeys(FORUM_TABLES[name].id_columns, "id")
        select_exprs = [
            f"{id_exprs.get(column, 'NULL')} AS {column}"
            for column in table.read().columns
        ]
        table.append(ids_df.selectExpr(*select_exprs))
    log_exprs = ["'posts' AS table_name", "NULL AS first_requested_at"]
    log_exprs += [
        f"-id - 1 AS {c}" for c in ("row_id", "user_id", "post_id", "post_owner_id")
    ]
    db.table(REMOVED_ROWS).append(ids_df.selectExpr(*log_exprs))
    return db


def test_small_batch_skips_most_stored_data(spark, large_forum, no_broadcast):
    votes = records(
        "vote_id post_id", (400_000, 299_990), (400_001, 5), (400_002, 300_000)
    )
    batch_df = materialize(create_export_df(spark, VOTES.name, votes))
    with stage_rows(spark) as stages:
        loading._upsert_earliest(large_forum, VOTES, batch_df, "batch")
    assert large_forum.read(VOTES.name).count() == 300_002
    assert sum(stage.scanned for stage in stages) < 30_000


def test_small_delete_skips_most_stored_data_and_log_rows(
    spark, large_forum, no_broadcast
):
    requests_df = materialize(
        create_export_df(spark, "delete_requests", [{"user_id": 1234}])
    )
    with stage_rows(spark) as stages:
        log_df = apply_delete_requests(large_forum, requests_df)
    assert collect_values(log_df.filter("row_id >= 0"), "table_name") == [
        "posts",
        "user_info",
        "votes",
    ]
    assert max(stage.scanned for stage in stages) < 50_000
    assert max(stage.shuffled for stage in stages) < 1000


@pytest.mark.parametrize("stopped_at", [REMOVED_ROWS, "posts"])
def test_partial_delete_resumes_and_late_requests_backdate_log(spark, site, stopped_at):
    def send_delete_request(user_id, post_id, day):
        row = {
            "user_id": user_id,
            "post_id": post_id,
            "requested_at": datetime(2016, 1, day),
        }
        site.deliver("delete_requests", [row])

    load(site.db, create_export_dfs(spark, small_forum()))
    send_delete_request(1, None, day=9)
    with stop_after_write(stopped_at):
        site.run(start_deletes, site.stream("delete_requests"))
    remaining_keys = stored_keys(site.db)
    assert 1 in remaining_keys["user_info"]
    assert set(collect_values(site.db.read("votes"), "post_id")) <= set(
        remaining_keys["posts"]
    )

    site.run(start_deletes, site.stream("delete_requests"))
    send_delete_request(2, None, day=3)
    site.run(start_deletes, site.stream("delete_requests"))
    request_days_df = site.db.read(REMOVED_ROWS).selectExpr(
        "row_id", "day(first_requested_at)"
    )
    user_2_keys = [2, 12, 100, 101, 301, 302, 402, 404]
    user_1_keys = [1, 10, 11, 200, 201, 300, 400, 401]
    assert collect_rows(request_days_df) == sorted(
        [(k, 3) for k in user_2_keys] + [(k, 9) for k in user_1_keys]
    )
    assert sum(stored_keys(site.db).values(), []) == [3, 4, 5, 6, 13, 202, 103]


def test_ingests_user_files_arriving_in_reverse_order(site):
    files = sorted(
        generate_edge_case_forum()["csv_files"], key=lambda file: -file["file_no"]
    )
    site.deliver("csv_files", files[:20])
    with stop_after_write(REJECTED_FILES):
        site.run(start_user_file_ingest, site.stream("csv_files"))
    site.deliver("csv_files", files[20:])
    site.run(start_user_file_ingest, site.stream("csv_files"))

    valid_records = brute_force.parse_valid_records(files, USERS.name)
    inserted_records = brute_force.insert_records(
        {USERS.name: set()}, USERS.name, valid_records
    )
    users_df = site.db.read(USERS.name).select("file_no", "seq_no", *USERS.columns)
    assert_same_rows(
        users_df.collect(),
        [brute_force.clean_user(r).values() for _, r in inserted_records],
    )
    rejected = [
        f["file_no"]
        for f in files
        if f["feed"] == USERS.name and brute_force.find_malformed_integers(f)
    ]
    assert rejected and collect_values(
        site.db.read(REJECTED_FILES), "file_no"
    ) == sorted(rejected)


def test_pair_counts_are_retained_while_below_min_support(site):
    def run_stream():
        site.run(start_pair_rules, site.stream("question_posts"), ["a", "b"])

    site.deliver(
        "question_posts", [{"tag_list": "<a><b>"}] + [{"tag_list": None}] * 197
    )
    run_stream()
    assert site.db.read(PAIR_RULES).isEmpty()

    site.deliver("question_posts", [{"tag_list": "<b><a><b>"}, {"tag_list": "<a>"}])
    with stop_after_write(PAIR_RULES):
        run_stream()
    run_stream()
    expected = [("a", "b", 2, 2 / 3, 200 / 3), ("b", "a", 2, 1.0, 200 / 3)]
    assert_same_rows(site.db.read(PAIR_RULES).collect(), expected)


def test_scores_each_probe_exactly_once_including_duplicates(spark, site):
    def run_stream():
        site.run(start_scoring, site.stream("probe_users"), "by_posts", ["num_posts"])

    users_df = spark.range(20).selectExpr("id AS num_posts", "int(id > 9) AS label")
    store_trees(
        site.db,
        fit_trees(users_df, [TreeSpec("by_posts", ["num_posts"])]),
        ["by_posts"],
    )
    probes = records("probe_id num_posts", (1, -4), (1, -4), (2, 500), (3, None))
    site.deliver("probe_users", probes)
    with stop_after_write(STREAM_SCORES):
        run_stream()
    site.deliver("probe_users", probes[:1])
    run_stream()
    assert collect_rows(site.db.read(STREAM_SCORES)) == [
        *[(1, "TL", 0.0, 0)] * 3,
        (2, "TR", 1.0, 1),
        (3, None, None, None),
    ]
