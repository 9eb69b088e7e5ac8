"""Tests for the database, keyed tables, scratch storage and external JDBC databases."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.readwriter import DataFrameWriter

from tests.builders import open_database
from tests.compare import collect_rows, collect_values
from threadmill import runtime
from threadmill.sources import keyed_table
from threadmill.sources.database import Database
from threadmill.sources.jdbc import JdbcDatabase
from threadmill.sources.keyed_table import TableSchema


def open_table(db):
    return db.table(
        "things", TableSchema({"id": "bigint", "name": "string"}, key=["id"])
    )


def reopen_table(db):
    """Reopen the table from its files alone, simulating an application restart."""
    return open_table(open_database(db.spark, db.location))


def create_things_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS things(id, name)")


def test_appends_merges_and_deletes_persist_across_restart(spark, db):
    table = open_table(db)
    table.append(create_things_df(spark, (1, "a"), (2, "b"), (3, "c")))
    initial_df = table.read()
    table.merge(
        create_things_df(spark, (2, "B")).selectExpr(
            "struct(id) AS old", "struct(*) AS new"
        )
    )
    table.delete(create_things_df(spark, (1, "a"), (3, "c")).select("id"))
    table.append(create_things_df(spark, (3, "again")))

    assert (
        collect_rows(table.read())
        == collect_rows(reopen_table(db).read())
        == [(2, "B"), (3, "again")]
    )
    assert collect_rows(initial_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert collect_rows(table.changes(after=1, through=2)) == [
        (2, None, -1),
        (2, "B", 1),
    ]


def test_failed_write_commits_no_rows(spark, db):
    table = open_table(db)
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, '', raise_error('stop')) AS name"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert table.read().isEmpty() and reopen_table(db).read().isEmpty()

    table.append(create_things_df(spark, (1, "a")))
    assert collect_rows(reopen_table(db).read()) == [(1, "a")]


def test_uncommitted_files_are_ignored(spark, tmp_path):
    db = open_database(spark, str(tmp_path / "it's 100% here"))
    open_table(db).append(create_things_df(spark, (1, "a")), label="first")
    (success_marker,) = tmp_path.glob("*/things/*/_SUCCESS")
    success_marker.unlink()

    table = reopen_table(db)
    assert table.read().isEmpty()
    table.append(create_things_df(spark, (1, "b")), label="first")
    assert collect_rows(table.read()) == [(1, "b")]


def test_append_is_idempotent_per_label(spark, db):
    open_table(db).append(create_things_df(spark, (1, "a")), label="batch-1")
    table = reopen_table(db)
    assert collect_rows(
        table.append(create_things_df(spark, (2, "b")), label="batch-1")
    ) == [(1, "a", 1)]
    assert collect_values(table.read(), "id") == [1]
    with pytest.raises(ValueError, match="label"):
        table.append(create_things_df(spark, (2, "b")), label="../elsewhere")


def test_stale_writer_is_rejected_until_refreshed(spark, db):
    stale_table = open_table(db)
    reopen_table(db).append(create_things_df(spark, (1, "a")), label="other")
    with pytest.raises(RuntimeError, match="another writer"):
        stale_table.append(create_things_df(spark, (1, "b")))

    stale_table.refresh()
    stale_table.append(create_things_df(spark, (2, "b")))
    assert collect_rows(stale_table.read()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_returns_obsolete_directories(spark, tmp_path):
    db = open_database(spark, str(tmp_path))
    table = open_table(db)
    table.append(create_things_df(spark, (1, "a"), (2, "b")))
    table.delete(create_things_df(spark, (1, "a")))
    obsolete_dirs = table.compact()

    assert obsolete_dirs == [
        f"file:{folder}" for folder in sorted(tmp_path.glob("things/*-change"))
    ]
    assert len(obsolete_dirs) == 2
    assert collect_rows(reopen_table(db).read()) == [(2, "b")]
    assert all("snapshot" in file for file in table.read().inputFiles())


def test_compaction_rewrites_large_snapshot_only_after_row_removal(
    spark, tmp_path, monkeypatch
):
    def compact_and_verify(*expected_names):
        obsolete_dirs = table.compact(purge=True)
        files = set(tmp_path.rglob("*.parquet"))
        assert collect_values(spark.read.parquet(*map(str, files)), "name") == list(
            expected_names
        )
        assert collect_values(db.read("things"), "name") == list(expected_names)
        assert collect_values(reopen_table(db).read(), "name") == list(expected_names)
        assert not {f"file:{file.parents[1]}" for file in files} & set(obsolete_dirs)
        return files

    monkeypatch.setattr(keyed_table, "MIN_KEPT_BYTES", 1, raising=False)
    db = open_database(spark, str(tmp_path))
    table = open_table(db)
    table.append(create_things_df(spark, (1, "a"), (2, "b")))
    first_files = compact_and_verify("a", "b")

    table.append(create_things_df(spark, (3, "c"), (4, "d")))
    table.delete(create_things_df(spark, (3, "c")))
    second_files = compact_and_verify("a", "b", "d")
    assert first_files < second_files

    table.merge(
        create_things_df(spark, (4, "e")).selectExpr(
            "struct(id) AS old", "struct(*) AS new"
        )
    )
    assert compact_and_verify("a", "b", "e") & second_files == first_files

    table.delete(create_things_df(spark, (1, "a")))
    assert collect_values(table.read(), "name") == ["b", "e"]
    assert not compact_and_verify("b", "e") & first_files


def test_compaction_merges_small_snapshot_with_new_rows(spark, db):
    table = open_table(db)
    for row in [(1, "a"), (2, "b")]:
        table.append(create_things_df(spark, row))
        table.compact()
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]
    assert len(table.read().inputFiles()) == 1


def test_replace_table_overwrites_schema_and_persists_across_restart(spark, db):
    db.replace_table("product", create_things_df(spark, (1, "a")))
    assert collect_rows(
        db.replace_table("product", spark.sql("SELECT 0.5D AS share"))
    ) == [(0.5,)]

    reopened_db = open_database(spark, db.location)
    assert reopened_db.product("product").dtypes == [("share", "double")]
    with pytest.raises(FileNotFoundError):
        reopened_db.product("other")


@pytest.mark.parametrize("name", ["posts", "..", ""])
def test_replace_table_rejects_reserved_and_invalid_names(spark, db, name):
    with pytest.raises(ValueError):
        db.replace_table(name, spark.range(1))


def test_database_name_cannot_be_reused_for_another_location(spark, db, tmp_path):
    with pytest.raises(ValueError, match="already has a database"):
        Database(spark, db.name, str(tmp_path))


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    with runtime.scratch_scope(spark):
        paths = runtime.run_concurrently(
            spark, lambda _: runtime.new_scratch_path(spark), "ab"
        ).values()
        for path in paths:
            spark.range(1).write.parquet(path)
        assert all(
            path.startswith(checkpoint_dir) and runtime.list_folder(spark, path)
            for path in paths
        )
    assert not any(runtime.list_folder(spark, path) for path in paths)


def test_scratch_database_is_dropped_on_scope_exit(spark):
    with runtime.scratch_scope(spark):
        db = Database.scratch(spark)
        open_table(db).append(create_things_df(spark, (1, "a")))
    assert not spark.catalog.databaseExists(db.name)


def test_detach_preserves_table_files(spark, db):
    open_table(db).append(create_things_df(spark, (1, "a")))
    db.detach()
    assert not spark.catalog.listTables(db.name)
    assert collect_rows(open_table(db).read()) == [(1, "a")]


def test_jdbc_database_is_configured_from_session(spark):
    session = spark.newSession()
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:mysql://db.example/forum",
        "password": "made-up",
        "connections": "3",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.threadmill.jdbc.{name}", value)
    jdbc_db = JdbcDatabase.from_session(session)
    assert jdbc_db == JdbcDatabase(
        settings["url"], {"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(jdbc_db)


def test_jdbc_write_recovers_from_duplicates_caused_by_task_retry(spark, monkeypatch):
    original_write, modes = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if not modes:
            original_write(writer, url, table, "append", properties)
        modes.append(mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    jdbc_db = JdbcDatabase.from_session(spark)
    jdbc_db.replace_table("numbers", spark.range(20))
    numbers_df = jdbc_db.read_table(spark, "numbers", split_by="id")
    assert collect_values(numbers_df, "id") == list(range(20)) and len(modes) == 2
    assert numbers_df.rdd.getNumPartitions() == jdbc_db.connections


def test_jdbc_writes_exact_columns_and_reads_externally_written_tables(spark):
    jdbc_db = JdbcDatabase.from_session(spark)
    long_name = "<a long tag> " + "x" * 80
    labels = [None, "", "id 7", "id 10", "no digit"]
    df = spark.createDataFrame(
        [(label, 1) for label in labels], "row_label string, n int"
    )
    jdbc_db.replace_table("published", df.toDF("row_label", long_name))
    assert spark.read.jdbc(jdbc_db.url, "published").columns == ["row_label", long_name]

    df.write.jdbc(jdbc_db.url, "written_by_others", "overwrite")
    for split_by in (None, "row_label", "n"):
        assert collect_rows(
            jdbc_db.read_table(spark, "written_by_others", split_by)
        ) == collect_rows(df)


def test_jdbc_write_raises_on_truncated_column_name(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda w, *args: original_write(w._df.toDF("sho").write, *args),
    )
    with pytest.raises(ValueError, match="does not keep the column name 'shortened'"):
        JdbcDatabase.from_session(spark).replace_table(
            "cut", spark.range(1).toDF("shortened")
        )


def test_purge_removes_only_current_run_data_and_preserves_labels(spark, tmp_path):
    previous_db = open_database(spark, str(tmp_path))
    open_table(previous_db).append(create_things_df(spark, (1, "earlier run")))
    table = reopen_table(previous_db)
    table.append(create_things_df(spark, (2, "gone"), (3, "stays")), label="mine")
    table.delete(create_things_df(spark, (2, "gone")))
    table.compact(purge=True)

    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert collect_values(on_disk_df, "name") == ["earlier run", "earlier run", "stays"]
    reopened_table = reopen_table(previous_db)
    reopened_table.append(create_things_df(spark, (2, "gone")), label="mine")
    assert (
        collect_values(reopened_table.read(), "id")
        == collect_values(table.read(), "id")
        == [1, 3]
    )
