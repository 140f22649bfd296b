"""Tests for batch files, CSV exports, the table store and scratch space. All data is synthetic."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from breachlake import TableStore
from breachlake.functions.delimited import COMMA_DIALECT, SEMICOLON_DIALECT
from breachlake.functions.text import BYTE_ORDER_MARK
from breachlake.operators.frames import create_literal_df
from breachlake.scratch import Scratch, get_shared_folder
from breachlake.session import apply_defaults, overridden
from breachlake.sources import exports
from breachlake.sources.batch_files import (
    LINES_SCHEMA,
    read_batch_files,
    write_batch_files,
)
from breachlake.sources.exports import export_csv, open_export
from tests.samples import EDGE_CASE_NAMES
from tests.support import MANY_PARTITIONS_CONF, to_multiset, rows_of

EXPORT_SCHEMA = "nombre string, dia date, costo decimal(15,2)"


def list_part_files(export) -> list[Path]:
    return sorted(Path(export.path).glob("part-*"))


def test_line_numbers_are_preserved_across_file_splits(spark, scratch, tmp_path):
    large_file_lines = [f"línea {number}\r" for number in range(1, 3001)]
    (tmp_path / "grande 1+1.csv").write_bytes("\n".join(large_file_lines).encode())
    (tmp_path / "vacio.csv").touch()
    (tmp_path / "enero").mkdir()
    (tmp_path / "enero" / "vacio.csv").write_bytes(b"a\rb\n\nc\n")

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        files = read_batch_files(spark, str(tmp_path), scratch)

    lines = [
        ("enero/vacio.csv", n, line) for n, line in enumerate(["a\rb", "", "c"], 1)
    ]
    lines += [("grande 1+1.csv", n, line) for n, line in enumerate(large_file_lines, 1)]
    assert sorted(rows_of(files.lines)) == [
        (n, *line) for n, line in enumerate(lines, 1)
    ]
    assert sorted(rows_of(files.first_lines)) == [
        lines[0],
        lines[3],
        ("vacio.csv", 1, None),
    ]


def test_large_batch_file_round_trips_in_chunks(spark, scratch, tmp_path):
    line_numbers = [number for number in range(1, 40) if number not in (7, 20)]
    lines = [
        ("a/b=c%.csv", number, f"{BYTE_ORDER_MARK}{number}") for number in line_numbers
    ]
    folder = tmp_path / "landing"

    write_batch_files(
        create_literal_df(spark, LINES_SCHEMA, lines), str(folder), chunk_lines=10
    )

    assert len(list(folder.glob("*/*/part-*"))) == 5
    files = read_batch_files(spark, str(folder), scratch)
    assert [row[1:] for row in sorted(rows_of(files.lines))] == lines


@pytest.mark.parametrize(
    ("dialect", "text"),
    [
        (
            COMMA_DIALECT,
            '"nombre","dia","costo"\n"a,b",2026-01-02,-0.50\na;b,,\n"",,7.00\n"""",,\n',
        ),
        (
            SEMICOLON_DIALECT,
            '"nombre";"dia";"costo"\na,b;"2026-01-02";-0.50\n"a;b";;\n"";;7.00\n"""";;\n',
        ),
    ],
)
def test_export_writes_expected_bytes(spark, tmp_path, dialect, text):
    rows = [
        ("a,b", date(2026, 1, 2), Decimal("-0.5")),
        ("a;b", None, None),
        ("", None, Decimal(7)),
        ('"', None, None),
    ]
    single_partition_df = create_literal_df(spark, EXPORT_SCHEMA, rows).coalesce(1)
    export = export_csv(single_partition_df, str(tmp_path), dialect)
    assert [file.read_bytes() for file in list_part_files(export)] == [
        text.encode("utf-8-sig")
    ]


@pytest.mark.parametrize("dialect", [COMMA_DIALECT, SEMICOLON_DIALECT])
@pytest.mark.parametrize("breaks", [["a\rb", "\r"], ["a\nb", "a\r\n", '"\n"']])
def test_export_round_trips(spark, tmp_path, dialect, breaks):
    names = [
        *EDGE_CASE_NAMES,
        *breaks,
        "",
        None,
        "nombre",
        "\\N",
        '""',
        BYTE_ORDER_MARK,
    ]
    rows = [(name, date(2026, 1, 2), Decimal("1.50")) for name in names] + [
        (None, None, None)
    ]
    df = create_literal_df(spark, EXPORT_SCHEMA, rows).repartition(3)

    export = export_csv(df, str(tmp_path), dialect)

    assert to_multiset(export.rows().collect()) == to_multiset(rows)
    reopened = open_export(spark, str(tmp_path), df.schema, dialect)
    assert to_multiset(reopened.rows().collect()) == to_multiset(rows)
    records = export.records(keys=["nombre"]).collect()
    assert to_multiset(record[:1] for record in records) == to_multiset(
        row[:1] for row in rows
    )
    for name, line in records:
        assert next(csv.reader([line], delimiter=dialect.separator))[0] == (name or "")


def test_part_files_have_headers_and_preserve_sort_order(spark, tmp_path):
    with overridden(spark, MANY_PARTITIONS_CONF):
        export = export_csv(
            spark.range(500).orderBy("id", ascending=False), str(tmp_path)
        )
    contents = [
        file.read_text(encoding="utf-8").splitlines()
        for file in list_part_files(export)
    ]
    assert len(contents) > 1
    assert {lines[0] for lines in contents} == {f'{BYTE_ORDER_MARK}"id"'}
    assert [int(line) for lines in contents for line in lines[1:]] == list(
        range(499, -1, -1)
    )


def test_empty_export_contains_only_header(spark, tmp_path):
    export = export_csv(spark.range(0), str(tmp_path))
    assert [
        file.read_text(encoding="utf-8-sig") for file in list_part_files(export)
    ] == ['"id"\n']
    assert export.rows().isEmpty()


def test_previous_export_is_replaced_only_on_success(spark, tmp_path):
    folder = str(tmp_path)
    schema = spark.range(1).schema
    export_csv(spark.range(1), folder)
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(9).filter("assert_true(id < 8, 'broken') IS NULL"), folder
        )
    assert rows_of(open_export(spark, folder, schema).rows()) == [(0,)]
    export_csv(spark.range(5, 6), folder)
    assert rows_of(open_export(spark, folder, schema).rows()) == [(5,)]


def test_reexport_removes_stale_parts_and_keeps_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 2)
    (tmp_path / "ajeno.txt").touch()
    export_csv(spark.range(100), str(tmp_path))
    df = spark.range(5, numPartitions=1).selectExpr("concat(id, char(10), 'x') AS nota")

    export = export_csv(df, str(tmp_path))

    contents = [
        file.read_text(encoding="utf-8-sig")
        for file in sorted(tmp_path.rglob("part-*.csv"))
    ]
    records = [f'"{number}\nx"' for number in range(5)]
    assert contents == [
        "\n".join(['"nota"', *records[i : i + 2], ""]) for i in (0, 2, 4)
    ]
    assert sorted(row.linea for row in export.records().collect()) == records
    assert (tmp_path / "ajeno.txt").exists()


def test_export_from_another_application_is_superseded_not_deleted(
    spark, tmp_path, monkeypatch
):
    folder, df = str(tmp_path), spark.range(7, 8)
    previous_export = export_csv(spark.range(1), folder)
    monkeypatch.setattr(exports, "_own_editions", {})
    with pytest.raises(FileExistsError, match="earlier export"):
        export_csv(df, folder, personal=True)
    export_csv(df, folder)
    assert rows_of(open_export(spark, folder, df.schema).rows()) == [(7,)]
    assert rows_of(previous_export.rows()) == [(0,)]


def test_written_parts_are_not_visible_until_published(spark, store):
    parts = store.write({"a": spark.range(2), "b": spark.range(3)})
    assert TableStore(spark, store.root).read("a", "id bigint").isEmpty()

    store.publish(parts, "primera")

    reader = TableStore(spark, store.root)
    assert [reader.read(name, "id bigint").count() for name in "ab"] == [2, 3]
    assert reader.has_finished("primera")


def test_replace_preserves_other_tables_and_previous_snapshots(spark, store):
    store.append({"a": spark.range(2), "b": spark.range(1)})
    store.append({"a": spark.range(2, 3)})
    store.replace({"a": spark.range(7, 8)})
    assert rows_of(store.read("a", "id bigint")) == [(7,)]
    assert store.snapshot.rows("b") == 1
    assert store.snapshot_at(2).read(spark, "a", "id bigint").count() == 3


def test_writer_with_stale_snapshot_is_rejected(spark, store):
    stale_writer = TableStore(spark, store.root)
    store.append({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.append({"a": spark.range(5)})
    assert TableStore(spark, store.root).snapshot.rows("a") == 1


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "ajeno.txt").touch()
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, conf), overridden(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with Scratch(spark) as scratch:
            file_path = Path(
                urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
            )
            assert file_path.is_relative_to(tmp_path)
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "ajeno.txt"
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    apply_defaults(session)
    assert session.conf.get(key) == "false"


def test_retried_task_writes_and_counts_rows_exactly_once(spark, store):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2)
    added_df = store.add("a", df.mapInArrow(fail_at_end_of_first_attempt, df.schema))
    assert (
        store.snapshot.rows("a")
        == added_df.count()
        == added_df.distinct().count()
        == 50_000
    )
