import csv
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from estate_audit.storage import files
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.storage.tables import read_table, write_table
from tests.support import make_dataframe, rows

COLUMNS = {"site": "string", "name": "string", "amount": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["site", "name"], COLUMNS, locality="ascii(site)"
    )


@pytest.fixture
def batch(spark):
    return lambda *records: make_dataframe(
        spark, "site string, name string, amount int", records
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "x"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        '\\"',
    ]
    texts += ["#1", "Büro\xa0😀", "\ufeffmark", "null", "", None]
    records = [(text, number or None) for number, text in enumerate(texts)]
    df = make_dataframe(spark, "text string, number int", records)
    write_table(df.toDF('a "b",\nc', "number"), f"{tmp_path}/report", "csv")

    expected = sorted(
        (text or "", str(number or "")) for number, text in enumerate(texts)
    )
    assert rows(read_table(spark, f"{tmp_path}/report")) == expected
    csv_reader_rows = []
    for part_file in (tmp_path / "report").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ['a "b",\nc', "number"]
        csv_reader_rows += map(tuple, records)
    assert sorted(csv_reader_rows) == expected


def test_write_table_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))


def test_default_output_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert files.resolve_output_dir(configured_session, None, "audit").startswith(
        "hdfs:///shared/audit-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.resolve_output_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), None, "audit"
        )


def test_materialized_deletes_files_on_context_exit(spark):
    with files.materialized(spark.range(3), "numbers") as numbers_df:
        paths = numbers_df.inputFiles()
        assert numbers_df.count() == 3
    assert not any(files.exists(spark, path) for path in paths)


def test_merge_inserts_updates_and_deletes(table, batch):
    merge_clauses = {
        "update_when": "new.amount <> 0",
        "update": {"amount": "old.amount + new.amount"},
        "delete_when": "old.amount + new.amount = 0",
    }
    table.merge(0, batch(("a", None, 1), ("a", "x", 2), ("a", "y", 3)), **merge_clauses)
    second_batch_df = batch(
        ("a", None, 10), ("a", "x", -2), ("a", "y", 0), (None, None, 5)
    )
    table.merge(1, second_batch_df, **merge_clauses)
    table.merge(1, second_batch_df, **merge_clauses)
    assert rows(table.read()) == [(None, None, 5), ("a", None, 11), ("a", "y", 3)]
    assert rows(table.changes(1), "_change") == [("delete",), ("insert",), ("update",)]


def test_replace_changes_only_specified_groups(table, batch):
    other_records = [("b", "x", 4), ("c", "x", 5)]
    table.merge(0, batch(("a", "x", 1), ("a", "y", 2), ("a", "z", 3), *other_records))
    group_keys_df = batch(("a",), ("b",)).select("site")
    table.replace(
        1, batch(("a", "x", 1), ("a", "y", None), ("a", None, 6)), group_keys_df
    )
    assert rows(table.read()) == [
        ("a", None, 6),
        ("a", "x", 1),
        ("a", "y", None),
        ("c", "x", 5),
    ]
    assert table.changes(1).count() == 4


def test_batch_reads_and_writes_only_affected_partition(table, batch, tmp_path):
    table.merge(0, batch(("a", "x", 1), ("a", "y", 2), ("b", "x", 3)))
    [other_partition_file] = tmp_path.glob(f"data/0-*/part={ord('b') % 8}/*.parquet")
    original_bytes = other_partition_file.read_bytes()
    other_partition_file.write_bytes(b"unreadable")
    table.merge(1, batch(("a", "x", 4)))
    table.replace(2, batch(("a", "x", 5)), batch(("a",)).select("site"))
    assert rows(table.read_groups(batch(("a",)).select("site"))) == [("a", "x", 5)]
    other_partition_file.write_bytes(original_bytes)
    assert [path.name for path in tmp_path.glob("data/1-*/part=*")] == [
        f"part={ord('a') % 8}"
    ]
    assert rows(table.read(1)) == [("a", "x", 4), ("a", "y", 2), ("b", "x", 3)]
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_retention_deletes_only_old_versions_written_by_same_instance(
    spark, table, batch, tmp_path
):
    table.merge(0, batch(("a", "x", 0), ("b", "x", 0)))
    reopened_table = KeyedTable(
        spark, table.path, table.key, COLUMNS, table.locality, keep_versions=2
    )
    for batch_id in (1, 2, 3):
        reopened_table.merge(batch_id, batch(("a", "x", batch_id)))
    assert list(tmp_path.glob(f"data/0-*/part={ord('a') % 8}/*.parquet"))
    assert not list(tmp_path.glob("data/1-*/part=*"))
    assert [rows(table.read(n)) for n in (2, 3)] == [
        [("a", "x", n), ("b", "x", 0)] for n in (2, 3)
    ]


@pytest.mark.parametrize("locality", [None, "ascii(site)"])
def test_repartitioned_copy_preserves_rows_and_supports_upserts(
    spark, batch, tmp_path, locality
):
    source_table = KeyedTable(
        spark, str(tmp_path / "original"), ["site", "name"], COLUMNS, locality
    )
    target_table = KeyedTable(spark, str(tmp_path), ["site", "name"], COLUMNS, locality)
    records = [(chr(code), "x", code) for code in range(40, 127)]
    source_table.merge(0, batch(*records))
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 11)
    try:
        target_table.merge(1, source_table.read())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_shuffle_partitions)
    assert len(list(tmp_path.glob("data/1-*/part=*"))) == 11
    assert rows(target_table.read()) == records and source_table.batches() == [0]
    target_table.merge(2, batch(("~", "x", 0)))
    assert rows(target_table.read()) == [*records[:-1], ("~", "x", 0)]
    assert len(list(tmp_path.glob("data/2-*/part=*"))) == 1


def test_keyed_table_does_not_expose_maintenance_methods():
    assert not {"resize", "superseded"} & set(dir(KeyedTable))


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = files.IterationCheckpointer(spark, "numbers")
    first_df = checkpointer.advance(spark.range(3))
    paths = first_df.inputFiles()
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert rows(second_df) == [(1,), (2,), (3,)]
    assert not any(files.exists(spark, path) for path in paths)


def test_failed_batch_leaves_table_unchanged(table, batch):
    table.merge(0, batch(("a", "x", 1)))
    divide_by_zero_expr = expr("int(4 / (amount - 2))")
    failing_df = (
        batch(("a", "x", 2)).repartition(1).withColumn("amount", divide_by_zero_expr)
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.merge(1, failing_df)
    assert table.batches() == [0] and rows(table.read()) == [("a", "x", 1)]
    table.merge(1, batch(("a", "x", 2)))
    assert rows(table.read()) == [("a", "x", 2)]


def test_merge_rejects_out_of_order_batch(table, batch):
    table.merge(5, batch())
    with pytest.raises(ValueError, match="too late"):
        table.merge(4, batch())


def test_directory_listing_preserves_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    assert (
        files.children(spark, str(tmp_path))
        == files.children(spark, f"{tmp_path}/none")
        == []
    )
    names = ["100%20", "a, b", "part=1", "two\nlines"]
    for name in (*names, "_attempt", ".hidden"):
        (tmp_path / name).mkdir()
    assert files.children(spark, str(tmp_path)) == names
