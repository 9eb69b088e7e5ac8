"""Test that CSV blobs stored in a table are parsed consistently with Python's csv module."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import create_export_df, read_rows
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from threadmill.plans.loading import ingest_files
from threadmill.queries import csv_files, loading, tags
from threadmill.schema import FORUM_TABLES
from threadmill.sources import csv_blobs
from threadmill.sources.layouts import REJECTED_FILES


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_forum_files(input_dir):
    return [
        file
        for file in read_rows(input_dir, "csv_files")
        if file["feed"] in FORUM_TABLES
    ]


def read_question_files(input_dir):
    return [
        file
        for file in read_rows(input_dir, "csv_files")
        if file["feed"] == "question_posts"
    ]


def parse_questions(input_dir):
    return [
        (
            file["file_no"],
            record_no,
            *map(dict(zip(header, row)).get, ("Id", "Title", "Tags")),
        )
        for file in read_question_files(input_dir)
        for header, rows in [brute_force.parse_file(file)]
        for record_no, row in enumerate(rows, 1)
    ]


def parse_by_position(files):
    return [
        (file["file_no"], record_no, file["feed"], *(row + [None] * 9)[:9])
        for file in files
        for record_no, row in enumerate(brute_force.parse_file(file)[1], 1)
    ]


def make_file_rows(feed, *contents):
    return [
        {"file_no": n, "feed": feed, "file_bytes": data}
        for n, data in enumerate(contents, 1)
    ]


def read_by_position(spark, files):
    split_df = csv_blobs.split_forum_files(create_export_df(spark, "csv_files", files))
    return csv_blobs.parse_fields_by_position(split_df)


def test_forum_files_map_columns_by_position(spark, folder):
    records = csv_files.csv_read_by_position(spark, folder)
    assert_same_rows(records.collect(), parse_by_position(read_forum_files(folder)))


# Randomly generated CSV test data, mostly malformed.
_CSV_FRAGMENTS = [
    b",",
    b'"',
    b'""',
    b"\n",
    b"\r",
    b"a",
    b" ",
    b"\\",
    b"\xff",
    b"\xe2\x80\xa8",
    b"\x00",
]
_CSV_BYTES_STRATEGY = st.lists(st.sampled_from(_CSV_FRAGMENTS), max_size=25).map(
    b"".join
)


@settings(max_examples=10)
@given(st.lists(_CSV_BYTES_STRATEGY, min_size=50, max_size=50))
def test_malformed_quote_handling_matches_csv_module(spark, contents):
    files = make_file_rows(
        "user_info", *(b"header\n" + content for content in contents)
    )
    assert_same_rows(read_by_position(spark, files).collect(), parse_by_position(files))


def test_large_field_is_not_split_or_truncated(spark):
    body = 'a"\n,' * 300_000
    content = 'header\n1,,"' + body.replace('"', '""') + '",2,\n'
    records = read_by_position(spark, make_file_rows("posts", content.encode()))
    assert collect_rows(records, "field_1", "field_3", "field_4") == [("1", body, "2")]


def test_question_files_map_columns_by_name(spark, folder):
    assert_same_rows(
        csv_files.csv_read_windows_1252(spark, folder).collect(),
        parse_questions(folder),
    )


def test_infers_single_schema_from_all_values(spark, folder):
    n_files = defaultdict(int)
    values = defaultdict(list)
    for header, rows in map(brute_force.parse_file, read_question_files(folder)):
        for column_index, name in enumerate(header):
            n_files[name] += 1
            values[name] += [row[column_index] for row in rows if row[column_index]]

    def infer_type(texts):
        if texts and all(map(brute_force.is_integer, texts)):
            return "bigint"
        number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        return (
            "double"
            if texts and all(re.fullmatch(number_pattern, t) for t in texts)
            else "string"
        )

    expected = [
        (name, n_files[name], len(v), infer_type(v))
        for name, v in values.items()
        if name
    ]
    assert_same_rows(
        csv_files.csv_infer_column_types(spark, folder).collect(), expected
    )


def test_rejects_file_with_malformed_integer(spark, folder):
    expected = [
        (file["file_no"], file["feed"], len(brute_force.parse_file(file)[1]))
        + (len({record_no for record_no, _ in errors}), not errors)
        + min(errors, default=(None, None))
        for file in read_forum_files(folder)
        for errors in [brute_force.find_malformed_integers(file)]
    ]
    assert {accepted for *_, accepted, _, _ in expected} == {True, False}
    assert_same_rows(csv_files.csv_validate_files(spark, folder).collect(), expected)


def test_valid_user_files_are_cast_and_cleaned(spark, folder):
    users = brute_force.parse_valid_records(read_forum_files(folder), "user_info")
    expected = [brute_force.clean_user(user).values() for user in users]
    assert_same_rows(csv_files.csv_coerce_users(spark, folder).collect(), expected)


def test_ingest_matches_row_by_row_inserts(spark, folder):
    keys = defaultdict(set)
    for table in FORUM_TABLES:
        sorted_records = sorted(
            read_rows(folder, table), key=lambda record: record["seq_no"]
        )
        brute_force.insert_records(keys, table, sorted_records)
    expected = [
        (table, key, record["file_no"], record["record_no"])
        for table in FORUM_TABLES
        for records in [
            brute_force.parse_valid_records(read_forum_files(folder), table)
        ]
        for key, record in brute_force.insert_records(keys, table, records)
    ]
    assert_same_rows(loading.ingest_csv_files(spark, folder).collect(), expected)


def test_ingest_is_idempotent_for_rows_and_rejection_reports(spark, db):
    files = create_export_df(
        spark,
        "csv_files",
        make_file_rows("user_info", b"h\n1,5,Ann\n", b"h\n2,5\n3,many\n"),
    )
    ingest_files(db, files)
    assert all(df.isEmpty() for df in ingest_files(db, files).values())
    assert collect_rows(db.read("user_info"), "user_id", "display_name") == [(1, "Ann")]
    assert collect_rows(db.read(REJECTED_FILES)) == [
        (2, "user_info", 2, 1, False, 2, 2)
    ]


def test_exported_tag_matrix_has_one_row_per_question(spark, folder, db):
    tag_rows = sorted(read_rows(folder, "tag_names"), key=lambda row: row["seq_no"])[
        :100
    ]
    vocabulary = dict.fromkeys(row["tag_name"] for row in tag_rows if row["tag_name"])
    expected = [
        (
            id_text and f"id {id_text}",
            "".join("01"[f"<{t}>" in (tag_list or "")] for t in vocabulary),
        )
        for _, _, id_text, _, tag_list in parse_questions(folder)
    ]
    tags.export_tag_matrix(spark, folder, db)
    assert_same_rows(tags.export_tag_matrix(spark, folder, db).collect(), expected)


def test_rejected_user_files_are_recorded_and_logged(spark, odd_dir, db, caplog):
    csv_files.csv_coerce_users(spark, odd_dir, db)
    rejected = sorted(
        (file["file_no"], *errors[0])
        for file in read_rows(odd_dir, "csv_files")
        if file["feed"] == "user_info"
        and (errors := brute_force.find_malformed_integers(file))
    )
    report = db.read(REJECTED_FILES)
    assert (
        rejected
        and collect_rows(report, "file_no", "first_bad_record", "first_bad_field")
        == rejected
    )
    assert f"Refused {len(rejected)} malformed files" in caplog.text


@pytest.mark.parametrize(
    "report", [csv_files.csv_read_by_position, csv_files.csv_validate_files]
)
def test_files_are_split_once_and_never_shuffled(spark, odd_dir, report):
    plan = get_physical_plan(report(spark, odd_dir))
    assert plan.count("makeValid") == 1
    assert "Exchange" not in plan
