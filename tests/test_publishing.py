"""Tests for publishing stored tables as document collections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.jobs.publishing import DocumentCollections
from quoteloom.plans.inputs import Inputs
from tests.samples import make_bar_rows, midnight_epoch, make_price_rows, write_tables


def make_raw_price_row(
    row_id: int | None, company: str | None, close: float | None
) -> tuple:
    return row_id, company, midnight_epoch(20), close, 1.0, 1.0, 1.0, 1.0


def test_raw_prices_are_scanned_once_per_derived_collection(spark, tmp_path):
    data = Inputs(
        spark,
        write_tables(
            tmp_path,
            raw_daily_prices=make_price_rows({"A": [1.0, 2.0, 3.0], "B": [4.0, 5.0]}),
        ),
    )
    raw_df = data["raw_daily_prices"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_dfs = (
        raw_df.mapInArrow(count_rows, raw_df.schema),
        data["stored_sentiments"],
        data["stored_bars"],
    )
    written_counts = DocumentCollections(*source_dfs, str(tmp_path / "out")).publish()
    assert written_counts == {
        "raw_prices": 5,
        "processed_prices": 5,
        "sentiments": 0,
        "bars": 0,
    }
    assert rows_read.value == 10


@pytest.mark.parametrize(
    ("raw", "processed"),
    [
        pytest.param([], 0, id="no prices"),
        pytest.param(
            [make_raw_price_row(0, "A", 2.0), make_raw_price_row(1, "A", None)],
            0,
            id="the only complete candle is superseded",
        ),
        pytest.param(
            [make_raw_price_row(0, "A", 2.0), make_raw_price_row(1, "B", None)],
            1,
            id="the newest candle is incomplete",
        ),
        pytest.param(
            [make_raw_price_row(0, None, 2.0)] * 2,
            1,
            id="a repeated row without a symbol",
        ),
        pytest.param([make_raw_price_row(None, "A", 2.0)], 0, id="a row without an id"),
    ],
)
def test_creates_directories_only_for_non_empty_collections(
    spark, tmp_path, raw, processed
):
    data = Inputs(
        spark,
        write_tables(
            tmp_path, raw_daily_prices=raw, stored_bars=make_bar_rows(("A", 0, None, 1))
        ),
    )
    source_dfs = (
        data["raw_daily_prices"],
        data["stored_sentiments"],
        data["stored_bars"],
    )
    collections = DocumentCollections(*source_dfs, str(tmp_path / "out"))
    written_counts = collections.publish()
    assert written_counts == {
        "raw_prices": len(raw),
        "processed_prices": processed,
        "sentiments": 0,
        "bars": 1,
    }
    non_empty_collections = {name for name, count in written_counts.items() if count}
    assert {path.name for path in (tmp_path / "out").iterdir()} == non_empty_collections
    assert (
        set(
            collections.field_profile().agg(F.collect_set("collection_name")).first()[0]
        )
        == non_empty_collections
    )
