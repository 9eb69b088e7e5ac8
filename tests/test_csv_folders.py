"""Tests for reading and writing CSV files. All corrupt bytes are synthetic test data."""

import csv
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import collect_rows, collect_values
from tests.costs import stage_rows
from threadmill.operators.baskets import build_vocabulary
from threadmill.runtime import new_scratch_path
from threadmill.schema import ARRIVAL_ORDER, BADGES
from threadmill.sources.csv_folders import (
    read_exported_csv,
    read_csv,
    read_records,
    write_csv,
)
from threadmill.sources.csv_lines import (
    WINDOWS_1252,
    MalformedExportError,
    parse_csv_records,
)
from threadmill.sources.input_folder import read_input

_TEXT_STRATEGY = st.none() | st.text(
    alphabet=',"\\\r\n \t#a🙂\x00\ufeff\x85', max_size=8
)


@settings(max_examples=8)
@given(st.lists(st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY), min_size=100, max_size=100))
def test_arbitrary_text_round_trips(spark, pairs):
    def normalize_text(text):
        return (text or "").replace("\r\n", "\n").replace("\r", "\n") or None

    schema = "a string, n int, b string"
    folder = new_scratch_path(spark)
    write_csv(
        spark.createDataFrame([(a, n, b) for n, (a, b) in enumerate(pairs)], schema),
        folder,
    )
    expected = [
        (n, normalize_text(a), normalize_text(b)) for n, (a, b) in enumerate(pairs)
    ]
    assert (
        collect_rows(read_exported_csv(spark, folder, schema), "n", "a", "b")
        == expected
    )


def test_export_is_readable_by_csv_module(spark, tmp_path):
    write_csv(
        spark.createDataFrame([(1, ' "c:\\", \n')], "n int, text string"), str(tmp_path)
    )
    rows = [
        row
        for file in tmp_path.glob("*.csv")
        for row in csv.DictReader(file.open(newline=""))
    ]
    assert rows == [{"n": "1", "text": ' "c:\\", \n'}]


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(7, 9), str(tmp_path))
    assert collect_values(read_exported_csv(spark, str(tmp_path)), "id") == [7, 8]

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_csv_infers_types_and_decodes_windows_1252(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"Id,Rating,a.b `c`\n1,2,\x93q\x94\x80\x81\xe9\n2,0.5,\n"
    )
    df = read_csv(spark, str(tmp_path), encoding=WINDOWS_1252)
    assert df.dtypes == [("Id", "bigint"), ("Rating", "double"), ("a.b `c`", "string")]
    assert collect_rows(df) == [(1, 2.0, "“q”€\ufffdé"), (2, 0.5, None)]


def test_read_csv_matches_reordered_and_duplicate_columns_by_name(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"\xef\xbb\xbfa,b,a\r\n1,x,2\n")
    (tmp_path / "2.csv").write_bytes(b"B,b,a\n0,y,3\r\n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b", "a", "B"]
    assert collect_rows(df) == [(1, "x", 2, None), (3, "y", None, 0)]


def test_read_records_maps_columns_by_position_and_preserves_order(spark, tmp_path):
    folder = tmp_path / "an export 100%"
    folder.mkdir()
    (folder / "part 10.csv").write_bytes(
        b'x\r\n 5 ,+1,"x\r\ny ""q""",\r\n\r\n4,,"c:\\",d,e\r\n'
    )
    (folder / "part 9.csv").write_bytes(
        b'\xef\xbb\xbfa,b,c,d\n9,3000000000,bad\xff!,""\n8,1,NA\n'
    )
    records = read_records(spark, str(folder), BADGES).sort(*ARRIVAL_ORDER)
    assert list(map(tuple, records.select(BADGES.columns).collect())) == [
        (9, 3000000000, "bad\ufffd!", None),
        (8, 1, "NA", None),
        (5, 1, 'x\ny "q"', None),
        (4, None, "c:\\", "d"),
    ]


@pytest.mark.parametrize(
    "header_ending, endings",
    [("\r\n", ["\n"]), ("\n", ["\r\n"]), ("\r", ["\r"]), ("\n", ["\n", "\r\n", "\r"])],
)
def test_parses_mixed_line_endings(spark, tmp_path, header_ending, endings):
    rng = random.Random(0)
    fields = [
        "a",
        "",
        *(f'"{text}"' for text in ["", "\r", "\n", "c\r\n", "\r\r\nd", '""\r']),
    ]
    fields += ['"x"y', 'x"y']
    lines = [f"{n},,{rng.choice(fields)},{rng.choice(fields)}" for n in range(400)]
    content = f"h{header_ending}{''.join(line + rng.choice(endings) for line in lines)}".encode()
    (tmp_path / "badges.csv").write_bytes(content)

    _, rows = brute_force.parse_file({"feed": "badges", "file_bytes": content})
    records = read_input(spark, str(tmp_path), BADGES.name)
    assert collect_rows(records, *BADGES.columns) == [
        (int(key), *rest) for key, *rest in rows
    ]


@pytest.mark.parametrize(
    "block_bytes, batch_lines, broadcast_bytes",
    [(13, 10_000, "10m"), (200, 10_000, "10m"), (1000, 3, "10m"), (700, 7, "-1")],
)
def test_parser_matches_csv_module_for_arbitrary_file_splits(
    spark, tmp_path, block_bytes, batch_lines, broadcast_bytes
):
    tokens = [
        b",",
        b',"',
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        "🙂".encode(),
        b"\xff",
    ]
    content = b"header\n" + b"".join(random.Random(block_bytes).choices(tokens, k=1500))
    # Close any open quoted field; otherwise this suffix is parsed as plain text.
    content += b'a"a'
    (tmp_path / "large.csv").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)

    records = parse_csv_records(session, str(tmp_path)).filter("record_no > 0")
    _, expected = brute_force.parse_file({"feed": "user_info", "file_bytes": content})
    actual = [
        (record_no, (fields + [None] * 9)[:9])
        for _, record_no, fields in collect_rows(records)
    ]
    assert actual == list(enumerate(expected, 1))


def test_shuffles_only_records_crossing_block_or_batch_boundaries(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "h\n" + "".join(f'{n},"a\nb\nc"\n' for n in range(20_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    with stage_rows(session) as stages:
        records = collect_rows(
            parse_csv_records(session, str(tmp_path)).filter("record_no > 0")
        )
    assert records == [(1, n + 1, [str(n), "a\nb\nc"]) for n in range(20_000)]
    # Six blocks in eleven batches have ten boundaries, each of which may split one record in two.
    assert 0 < sum(stage.shuffled for stage in stages) <= 2 * 10


def test_empty_files_and_folders_have_no_records(spark, tmp_path):
    assert read_records(spark, str(tmp_path), BADGES).isEmpty()
    for name, content in {
        "1.csv": "",
        "2.csv": "\n\r\n",
        "3.csv": "h",
        "4.csv": "\nh\n7",
    }.items():
        (tmp_path / name).write_text(content)
    assert collect_rows(
        read_records(spark, str(tmp_path), BADGES), "badge_id", "seq_no"
    ) == [(7, 1)]


def test_malformed_integer_raises_with_file_and_column_name(spark, tmp_path):
    (tmp_path / "1.csv").write_text("header\n1,1\n")
    (tmp_path / "2.csv").write_text("header\n2,1\n3,12.5\nx,1\n")
    with pytest.raises(
        MalformedExportError, match=r"2\.csv: user_id is not an integer: '12.5'"
    ):
        read_records(spark, str(tmp_path), BADGES)


@pytest.mark.parametrize("name", ["badges", "question_posts", "delete_requests"])
def test_unterminated_quote_raises_with_file_name(spark, tmp_path, name):
    (tmp_path / f"{name}.csv").write_text('Id,Tags\n1,1\n2,"open\n' + "3,1\n" * 5000)
    with pytest.raises(
        MalformedExportError, match=f"{name}.csv: the file ends inside quotes"
    ):
        read_input(spark, str(tmp_path), name)


def test_rejects_quoted_field_exceeding_max_record_bytes(spark, tmp_path):
    (tmp_path / "large.csv").write_text('h\n1,"open\n' + "2,1\n" * 500 + '3,closed"\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    with pytest.raises(MalformedExportError, match="large.csv: a quoted field runs on"):
        parse_csv_records(session, str(tmp_path), max_record_bytes=1000)


def test_delete_requests_are_parsed_strictly(spark, tmp_path):
    file = tmp_path / "delete_requests.csv"
    file.write_text("h\n7, 1 ,,2016-01-02 03:04:05\n8,,+2,\n")
    expected = [(7, 1, None, datetime(2016, 1, 2, 3, 4, 5)), (8, None, 2, None)]
    assert collect_rows(read_input(spark, str(tmp_path), "delete_requests")) == expected

    file.write_text("h\n7,1,,last week\n")
    with pytest.raises(
        MalformedExportError, match="requested_at is not a time: 'last week'"
    ):
        read_input(spark, str(tmp_path), "delete_requests")


def test_missing_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "tag_names.csv").write_text("Name\npython\n")
    with pytest.raises(
        MalformedExportError, match="tag_names.csv: it has no column Tag"
    ):
        read_input(spark, str(tmp_path), "tag_names")


def test_reads_tag_inputs_from_csv(spark, tmp_path):
    (tmp_path / "tag_names.csv").write_text("Count,Tag\r\n9,007\n8,1\n7,\n6,007\n5,0\n")
    (tmp_path / "question_posts.csv").write_bytes(b"Tags,Id\n<\x9c>,4\n")
    assert build_vocabulary(read_input(spark, str(tmp_path), "tag_names"), size=4) == [
        "007",
        "1",
    ]
    assert collect_rows(read_input(spark, str(tmp_path), "question_posts")) == [
        (4, "<œ>")
    ]
