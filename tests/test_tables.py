"""Tests for table storage and write operations."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quoteloom.schemas import DOUBLE, LONG, STRING, columns
from quoteloom.sources import edits, exports
from quoteloom.sources import table as table_module
from quoteloom.sources.landed import create_dataframe
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import Table
from tests.compare import assert_rows, physical_plan, collect_rows

SCHEMA = columns(company=STRING, day=LONG, mark=STRING)


def parse_rows(spark, text: str):
    """Parse row shorthand into a DataFrame.

    For example, ``a1 b2'`` is company a on day 1, and company b on day 2 with an updated value.
    """
    return create_dataframe(
        spark, [(token[0], int(token[1]), token[2:]) for token in text.split()], SCHEMA
    )


def format_table(table: Table) -> str:
    return " ".join(
        sorted(
            f"{company}{day}{mark}" for company, day, mark in collect_rows(table.read())
        )
    )


def get_file_mtimes(table: Table) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, F.col("day"))
    table.append(parse_rows(spark, "a1 a2 a3 b1 b2 x1"))
    return table


@pytest.mark.parametrize(
    ("day", "symbols", "left", "deleted"),
    [
        (1, "ab", "a2 a3 b2 x1", 2),
        (3, "ab", "a1 a2 b1 b2 x1", 1),
        (1, None, "a2 a3 b2", 3),
        (9, None, "a1 a2 a3 b1 b2 x1", 0),
    ],
)
def test_delete_days(spark, table, day, symbols, left, deleted):
    assert edits.delete_days(
        table, [day], symbols and Symbols.of(spark, symbols)
    ) == edits.ChangeCounts(deleted, 0)
    assert format_table(table) == left
    assert table.slices() == sorted({int(token[1]) for token in left.split()})


def test_replace_key_sets_deletes_cross_product_of_batch_keys(spark, table):
    assert edits.replace_key_sets(table, parse_rows(spark, "")) == edits.ChangeCounts(
        0, 0
    )
    assert edits.replace_key_sets(
        table, parse_rows(spark, "a1' b2'")
    ) == edits.ChangeCounts(4, 2)
    assert edits.replace_key_sets(
        table, parse_rows(spark, "a1' b2'")
    ) == edits.ChangeCounts(2, 2)
    assert format_table(table) == "a1' a3 b2' x1"


def test_upsert_matches_exact_keys(spark, table):
    edits.upsert(table, parse_rows(spark, "a1' b2' b3' c4'"), ["company", "day"])
    assert format_table(table) == "a1' a2 a3 b1 b2' b3' c4' x1"


def test_upsert_writes_only_affected_partitions_and_preserves_existing_files(
    spark, table
):
    original_mtimes = get_file_mtimes(table)
    snapshot_df = table.read()
    edits.upsert(table, parse_rows(spark, "a2'"), ["company", "day"])
    assert original_mtimes.items() <= get_file_mtimes(table).items()
    added_df = spark.read.parquet(
        *map(str, get_file_mtimes(table).keys() - original_mtimes.keys())
    )
    assert_rows(added_df.select(*SCHEMA.names), parse_rows(spark, "a2' b2"))
    assert_rows(snapshot_df, parse_rows(spark, "a1 a2 a3 b1 b2 x1"))


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    failing_expr = F.when(
        F.col("company") == "b", F.raise_error("executor lost")
    ).otherwise("'")
    with pytest.raises(PySparkException, match="executor lost"):
        table.rewrite(
            [1, 2], lambda existing_df: existing_df.withColumn("mark", failing_expr)
        )
    assert format_table(table) == "a1 a2 a3 b1 b2 x1"
    table.append(parse_rows(spark, "c1"))
    assert format_table(table) == "a1 a2 a3 b1 b2 c1 x1"


def test_concurrent_write_conflict_raises_without_data_loss(spark, table):
    def append_during_rewrite(existing_df):
        table.append(parse_rows(spark, "c1"))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite([1], append_during_rewrite)
    assert format_table(table) == "a1 a2 a3 b1 b2 c1 x1"


def test_append_is_idempotent_per_batch_id(spark, table):
    assert [
        table.append(parse_rows(spark, "c1"), batch_id) for batch_id in (4, 4, 5)
    ] == [1, 0, 1]
    with pytest.raises(RuntimeError, match="checkpoint does not belong"):
        table.append(parse_rows(spark, "c1"), batch_id=0)


def test_partition_filter_prunes_files_and_row_groups(spark, table):
    table.append(create_dataframe(spark, [("a", -500, ""), ("a", 500, "")], SCHEMA))
    assert_rows(table.read([-500]), [("a", -500, "")])
    assert len(table.read([-500]).inputFiles()) == 1
    assert "PushedFilters: [In(_part" in physical_plan(table.read([1, 2]))


def test_small_files_are_compacted_after_appends_move_to_another_partition(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_SLICE", 1)
    for text, obsolete_count in (("a7", 0), ("b7", 0), ("a8", 2)):
        table.append(parse_rows(spark, text))
        table.merge_small_files()
        assert (
            sum("/data/" in path for path in table.obsolete_paths()) == obsolete_count
        )
    assert len(table.read([7]).inputFiles()) == 1
    assert format_table(table) == "a1 a2 a3 a7 a8 b1 b2 b7 x1"


def test_table_is_readable_without_obsolete_paths(spark, table, tmp_path):
    reader = Table(spark, table.path, SCHEMA, F.col("day"))
    assert format_table(reader) == "a1 a2 a3 b1 b2 x1"
    for text in ("a1' b4", "c5"):
        table.replace_all(parse_rows(spark, text))
    assert format_table(reader) == "c5"

    obsolete_names = [Path(path).name for path in table.obsolete_paths()]
    shutil.copytree(
        table.path,
        tmp_path / "retained",
        ignore=shutil.ignore_patterns(*obsolete_names),
    )
    assert (
        len(obsolete_names) == 4
        and format_table(Table(spark, str(tmp_path / "retained"), SCHEMA, F.col("day")))
        == "c5"
    )


def test_document_round_trip_preserves_nulls_and_numeric_precision(spark, tmp_path):
    schema = columns(name=STRING, count=LONG, score=DOUBLE)
    output_dir = tmp_path / "documents"
    rows = [
        (' Zoë "𝒵"\n', 2**63 - 1, 0.1 + 0.2),
        ("", None, 5e-324),
        (None, None, None),
    ]
    assert (
        exports.append_documents(create_dataframe(spark, [], schema), str(output_dir))
        == 0
    )
    assert not output_dir.exists()
    for batch in (rows[:1], rows[1:]):
        assert exports.append_documents(
            create_dataframe(spark, batch, schema), str(output_dir)
        ) == len(batch)
    assert sorted(
        collect_rows(exports.read_documents(spark, str(output_dir), schema)), key=str
    ) == sorted(rows, key=str)
