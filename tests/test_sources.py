import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import NAN, assert_rows_equal
from tillwise.errors import DataError
from tillwise.session import run_concurrently, session_settings
from tillwise.sources.delimited import read_csv_table, write_csv_table
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import (
    checkpoint_root,
    materialize,
    scratch_scope,
    successive_tables,
)
from tillwise.sources.tables import read_job_output, read_source, union_by_name

# Synthetic values that break naive CSV readers and writers.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    " pad ",
    "#1",
    "é配送😀",
    "null",
]


def test_csv_round_trip_preserves_special_characters_and_microseconds(
    spark, table, folder
):
    timestamp = datetime(2010, 3, 28, 1, 30, 0, 123456)
    rows = [(text, timestamp, 0.1 + 0.2, text) for text in EDGE_CASE_STRINGS]
    source_df = table(
        "a string, t timestamp_ntz, x double, b string", [*rows, ("", None, NAN, None)]
    )
    write_csv_table(source_df, f"{folder}/out")
    actual_df = read_csv_table(spark, f"{folder}/out", source_df.schema)
    assert_rows_equal(actual_df, [*rows, (None,) * 4], rel=0)


def test_csv_columns_are_matched_by_header_and_cast_to_schema(spark, folder):
    text = "\ufeffx,id,note\r\nNaN,9007199254740993.0,kept\r\n1.5,,\r\n,1.0E7,\r\n"
    Path(folder, "in.csv").write_bytes(text.encode())
    df = read_source(
        spark, f"{folder}/in.csv", "id bigint, x double, unused int", ["id"]
    )
    assert df.dtypes == [("x", "double"), ("id", "bigint"), ("note", "string")]
    assert_rows_equal(
        df, [(None, 9007199254740993, "kept"), (1.5, None, None), (None, 10**7, None)]
    )
    with pytest.raises(DataError, match="absent: a, b"):
        read_source(spark, f"{folder}/in.csv", required=["a", "id", "b"])


def test_double_ids_are_cast_to_bigint(spark, table):
    ids_df = read_source(spark, table("id double", [(111.0,), (NAN,)]), "id bigint")
    assert [row.id for row in ids_df.collect()] == [111, None]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("double", 0.7), ("string", "0.5"), ("string", "2.09"), ("string", "29E-1")],
)
def test_integer_cast_rejects_fractional_values(spark, table, kind, value):
    with pytest.raises(
        Exception, match=f"quantity must be a whole number, not {value}"
    ):
        read_source(
            spark, table(f"quantity {kind}", [(value,)]), "quantity bigint"
        ).collect()


@pytest.mark.parametrize("last", ['"say ""hi"", 9"""', '"two\nlines"'])
def test_large_csv_is_split_across_partitions_even_with_multiline_values(
    spark, folder, last
):
    Path(folder, "big.csv").write_text(
        "id,text\n" + f"1,{'x' * 100}\n" * 100_000 + f"2,{last}\n"
    )
    df = read_source(spark, f"{folder}/*.csv", "id int")
    partition_totals_df = (
        df.selectExpr("id", "spark_partition_id() AS task").groupBy("task").sum("id")
    )
    totals = [total for _, total in partition_totals_df.collect()]
    assert sum(totals) == 100_002 and max(totals) < 50_000


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(700, 10_000), (9_000, 3)])
def test_multiline_values_are_preserved_across_split_boundaries(
    spark, folder, split_bytes, batch_rows
):
    rng, expected = random.Random(0), []
    fragments = [
        *EDGE_CASE_STRINGS,
        "\n",
        "\n\n",
        "\r",
        '"\n"',
        ',"',
        "\n1,plain,row\n",
        " \n ",
    ]
    for filename in ("1.csv", "2.csv"):
        rows = [
            [str(k), *("".join(rng.choices(fragments, k=4)) for _ in "ab")]
            for k in range(200)
        ]
        rows.insert(
            100,
            ["long", "a line without quotes, of which there are many\n" * 60, "end"],
        )
        with Path(folder, filename).open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows([["id", "first\nnote", "second"], *rows])
        expected += rows
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(batch_rows)
    with session_settings(spark, settings):
        actual_df = read_csv_table(spark, folder)
    assert actual_df.columns == ["id", "first\nnote", "second"]
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_reader_handles_mixed_line_endings_blank_lines_and_unescaped_quotes(
    spark, folder, line_breaks
):
    text = '\n \na,b,c\r\n1,x,12" plate\n\n2, y ,""\r\n   \n3,"q""",z\r4,#,"w"'
    Path(folder, "in.csv").write_bytes(text.encode())
    df = read_csv_table(spark, folder, line_breaks=line_breaks)
    assert df.columns == ["a", "b", "c"]
    assert_rows_equal(
        df,
        [
            ("1", "x", '12" plate'),
            ("2", " y ", None),
            ("3", 'q"', "z"),
            ("4", "#", "w"),
        ],
    )


@pytest.mark.parametrize("value", ["1", '"two\nlines"'])
def test_csv_files_with_mismatched_headers_are_rejected(spark, folder, value):
    Path(folder, "1.csv").write_text("a,b\n1,2\n")
    Path(folder, "2.csv").write_text(f"b,a\n2,{value}\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_source(spark, folder).collect()


def test_successive_tables_deletes_previous_checkpoint(spark):
    with successive_tables(spark) as checkpoint:
        first_df = checkpoint(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
        assert_rows_equal(checkpoint(first_df.selectExpr("id + 1")), [(1,), (2,), (3,)])
        assert files and not any(file.exists() for file in files)


def test_reads_catalog_tables_and_job_outputs(spark, table, folder):
    df = table("a int", [(1,)])
    df.createOrReplaceTempView("one_row")
    with Output(spark, folder).publish() as version:
        version.write("result", df)
    assert_rows_equal(read_source(spark, "table:one_row"), [(1,)])
    assert_rows_equal(read_job_output(spark, folder, "result"), [(1,)])
    assert_rows_equal(
        read_job_output(spark, f"{version.path}/result", "result"), [(1,)]
    )
    with pytest.raises(FileNotFoundError):
        read_source(spark, f"{folder}/nothing")


def test_union_by_name_aligns_columns_and_keeps_duplicates(table):
    union_df = union_by_name(
        [table("a int, b int", [(1, 2)]), table("c int, b int, a int", [(None, 2, 1)])]
    )
    assert_rows_equal(union_df, [(1, 2, None)] * 2)


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
def test_only_successful_runs_publish_new_output_version(spark, table, folder, format):
    output = Output(spark, folder)
    assert output.latest() is None
    for value in (1, 2):
        with output.publish() as version:
            version.write("t", table("a int, b double", [(value, None)]), format)
            version.facts["value"] = value
    with pytest.raises(RuntimeError), output.publish() as version:
        version.write("t", table("a int", [(3,)]), format)
        raise RuntimeError("stopped")
    assert output.open().facts == {"value": 2}
    assert_rows_equal(output.open().read("t"), [(2, None)])
    assert_rows_equal(output.open("v1").read("t"), [(1, None)])
    with pytest.raises(FileNotFoundError):
        output.open("v3")


def test_materialize_writes_to_checkpoint_dir(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        files = [Path(file.removeprefix("file:")) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
