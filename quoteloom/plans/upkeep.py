"""Table maintenance plans: purges, revisions, compaction and export. Each runs on a scratch copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.functions.times import DAY, epoch_day, to_iso_date
from quoteloom.jobs import maintenance, prices, revisions
from quoteloom.jobs.publishing import DocumentCollections
from quoteloom.operators.prices import latest_candles, daily_changes
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs
from quoteloom.plans.loads import DEFAULT_DAY
from quoteloom.runtime import scratch_path
from quoteloom.schemas import DAY_KEY, MEASURES
from quoteloom.sources import exports
from quoteloom.sources.landed import empty_dataframe
from quoteloom.sources.table import Table


def _new_rows_filter(table: Table) -> Column:
    last_id = table.last_id()
    return F.lit(True) if last_id is None else F.col("row_id") > last_id


def raw_day_purge(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Delete one day for all symbols and return the resulting raw price table."""
    warehouse = Inputs(spark, data_dir).warehouse(raw_prices="raw_daily_prices")
    prices.purge_day(warehouse, day)
    return warehouse.raw_prices.read()


RAW_DAY_PURGE_SQL = (
    f"SELECT * FROM raw_daily_prices WHERE day_timestamp <> epoch(DATE '{DEFAULT_DAY}')"
)


def delete_day_symbols(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Delete one day for tracked symbols only and return the resulting raw price table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw_prices="raw_daily_prices")
    prices.purge_day(warehouse, day, inputs.symbols)
    return warehouse.raw_prices.read()


DELETE_DAY_SYMBOLS_SQL = f"{RAW_DAY_PURGE_SQL} OR NOT {sql.TRACKED_FILTER}"


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append revisions without replacing existing rows and return the resulting raw price table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw_prices="raw_daily_prices")
    revisions.append(warehouse, inputs["price_revisions"])
    return warehouse.raw_prices.read().drop("row_id")


APPEND_SINK_SQL = """
SELECT * EXCLUDE (row_id) FROM (SELECT * FROM raw_daily_prices UNION ALL SELECT DISTINCT * FROM price_revisions)
"""


def replace_by_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price table after replacing all rows whose symbol and day each appear in the revisions."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw_prices="raw_daily_prices")
    origin = F.when(_new_rows_filter(warehouse.raw_prices), "batch").otherwise("stored")
    revisions.replace_by_key_sets(warehouse, inputs["price_revisions"])
    return warehouse.raw_prices.read().select(
        *DAY_KEY, *MEASURES, origin.alias("origin")
    )


REPLACE_BY_KEY_SETS_SQL = """
SELECT * EXCLUDE (row_id), 'stored' AS origin FROM raw_daily_prices
WHERE company NOT IN (SELECT company FROM price_revisions)
   OR day_timestamp NOT IN (SELECT day_timestamp FROM price_revisions)
UNION ALL SELECT * EXCLUDE (revision_id), 'batch' FROM (SELECT DISTINCT * FROM price_revisions)
"""


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions on the (symbol, day) key and return the raw price table with each row's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw_prices="raw_daily_prices")
    table = warehouse.raw_prices
    is_new = _new_rows_filter(table)
    before_df = table.read(table.slices_touched_by(inputs["price_revisions"]))
    revisions.upsert(warehouse, inputs["price_revisions"])
    existing_keys_df = before_df.select(
        *DAY_KEY, F.lit("updated").alias("outcome")
    ).distinct()
    upserted_df = (
        table.read()
        .where(is_new)
        .join(existing_keys_df, DAY_KEY, "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        table.read()
        .where(~is_new)
        .withColumn("outcome", F.lit("kept"))
        .unionByName(upserted_df)
        .drop("row_id")
    )


_WINNERS = f"winners AS ({sql.latest('price_revisions', 'company, day_timestamp', 'revision_id')})"

PRICE_UPSERT_SQL = f"""
WITH {_WINNERS}
SELECT * EXCLUDE (row_id), 'kept' AS outcome FROM raw_daily_prices ANTI JOIN winners USING (company, day_timestamp)
UNION ALL
SELECT * EXCLUDE (revision_id), 'updated' FROM winners SEMI JOIN raw_daily_prices USING (company, day_timestamp)
UNION ALL
SELECT * EXCLUDE (revision_id), 'inserted' FROM winners ANTI JOIN raw_daily_prices USING (company, day_timestamp)
"""


def price_changes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions incrementally to the daily changes table and return only the changed rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    maintenance.import_history(
        warehouse.daily_prices,
        daily_changes(latest_candles(inputs["raw_daily_prices"])),
    )
    return revisions.apply_incremental_revisions(warehouse, inputs["price_revisions"])


PRICE_CHANGES_INCREMENTAL_SQL = f"""
WITH {sql.CLOSE_CTES}, {_WINNERS},
revised AS (
    SELECT * FROM current_candles ANTI JOIN winners USING (company, day_timestamp) UNION ALL SELECT * FROM winners
),
earlier AS ({sql.select_daily_changes("current_candles")}),
later AS ({sql.select_daily_changes("revised")})
SELECT company, day_timestamp,
       CASE WHEN e.c IS NULL THEN 'insert' WHEN n.c IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       {sql.format_each_measure("n.{x}")}, {sql.format_each_measure("n.{x}_diff")}
FROM earlier e FULL JOIN later n USING (company, day_timestamp)
WHERE {sql.format_each_measure("e.{x} IS DISTINCT FROM n.{x} OR e.{x}_diff IS DISTINCT FROM n.{x}_diff", " OR ")}
"""


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each candle, so experiments can use pre-revision values."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    revisions.rebuild_price_versions(
        warehouse, inputs["price_revisions"], inputs["raw_daily_prices"]
    )
    return warehouse.price_versions.read()


PRICE_VERSION_HISTORY_SQL = """
WITH lined_up AS (
    SELECT 'stored' AS origin, * RENAME (row_id AS source_id) FROM raw_daily_prices
    UNION ALL SELECT DISTINCT 'revision', * FROM price_revisions
),
versions AS (
    SELECT * FROM lined_up
    QUALIFY [c, o, l, h, v] IS DISTINCT FROM
            lag([c, o, l, h, v]) OVER (PARTITION BY company, day_timestamp ORDER BY origin DESC, source_id)
)
SELECT company, day_timestamp, (row_number() OVER w)::INT AS version_number, origin, source_id, c, o, l, h, v,
       lead(source_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY company, day_timestamp ORDER BY origin DESC, source_id)
"""


def bars_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stored bars to one per symbol and second, and verify that total volume is preserved."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    maintenance.compact_bars(warehouse, inputs["stored_bars"])
    return warehouse.compact_bars.read()


BARS_COMPACTION_SQL = """
SELECT company, seconds_timestamp, last(price ORDER BY row_id) FILTER (price IS NOT NULL) AS price,
       sum(volume) AS volume, count(*) AS fragments
FROM stored_bars GROUP BY ALL
"""


def bad_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored bars into clean and suspect tables and return the suspect bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    maintenance.validate_bars(warehouse, inputs["stored_bars"])
    return warehouse.suspect_bars.read().drop("volume", "push_count")


BAD_PRICE_BARS_SQL = f"""
WITH {sql.BARS_CTE}
SELECT row_id, company, seconds_timestamp, price, list_median(around) AS local_median, 'spike' AS reason
FROM (SELECT *, list(price) OVER (PARTITION BY company, utc_day ORDER BY seconds_timestamp, row_id
                                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS around
      FROM bars)
WHERE len(around) >= 4 AND price / list_median(around) NOT BETWEEN 0.9e0 AND 1.1e0
UNION ALL
SELECT row_id, company, seconds_timestamp, price, NULL, 'no_price' FROM stored_bars WHERE coalesce(price, 0) <= 0
"""


def sentiment_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentiment rows created by reruns, flagging timestamps with conflicting values."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    maintenance.deduplicate_sentiments(warehouse, inputs["stored_sentiments"])
    return warehouse.clean_sentiments.read()


SENTIMENT_STORE_DEDUP_SQL = f"""
SELECT company, seconds_timestamp, row_id, {sql.BLEND_COLUMNS}, count(*) OVER w AS copies,
       count(DISTINCT [{sql.BLEND_COLUMNS}]) OVER w > 1 AS conflicting
FROM stored_sentiments WINDOW w AS (PARTITION BY company, seconds_timestamp) QUALIFY row_id = max(row_id) OVER w
"""


def document_export_roundtrip(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Export the sentiment table as JSON documents and read them back.

    Simulates an incremental job by writing three batches: the rows before ``day``, an empty batch, and the
    remaining rows.
    """
    documents_df = Inputs(spark, data_dir)["stored_sentiments"].withColumn(
        "utc_date", to_iso_date("seconds_timestamp")
    )
    is_before_cutoff = F.col("seconds_timestamp") < epoch_day(day) * DAY
    export_dir = scratch_path(spark, "documents")
    batches = (
        documents_df.where(is_before_cutoff),
        documents_df.limit(0),
        documents_df.where(~is_before_cutoff),
    )
    if not sum(exports.append_documents(batch_df, export_dir) for batch_df in batches):
        return empty_dataframe(spark, schemas.SENTIMENT_DOCUMENTS)
    return exports.read_documents(spark, export_dir, schemas.SENTIMENT_DOCUMENTS)


DOCUMENT_EXPORT_ROUNDTRIP_SQL = f"""
SELECT row_id, company, seconds_timestamp, {sql.date_of("seconds_timestamp")}::VARCHAR AS utc_date, {sql.BLEND_COLUMNS}
FROM stored_sentiments
"""


def collector_collections_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the tables as four JSON document collections, then read them back and profile their fields.

    Collections are written under ``target``, which defaults to a scratch directory.
    """
    inputs = Inputs(spark, data_dir)
    source_dfs = (
        inputs["raw_daily_prices"],
        inputs["stored_sentiments"],
        inputs["stored_bars"],
    )
    collections = DocumentCollections(
        *source_dfs, target or scratch_path(spark, "collections")
    )
    collections.publish()
    return collections.field_profile()


_FIELD_VALUES = """
    SELECT '{x}' AS collection_name, *, number IS NOT NULL AS is_filled
    FROM (SELECT company, COLUMNS(lambda name: name NOT IN ('company', 'row_id', 'price_date'))::DOUBLE FROM {x})
    UNPIVOT INCLUDE NULLS (number FOR field_name IN (COLUMNS(* EXCLUDE company)))"""

COLLECTOR_COLLECTIONS_EXPORT_SQL = f"""
WITH {sql.CLOSE_CTES},
raw_prices AS (SELECT * RENAME (day_timestamp AS timestamp) FROM raw_daily_prices),
processed_prices AS (SELECT * RENAME (day_timestamp AS timestamp) FROM ({sql.select_daily_changes("current_candles")})),
sentiments AS (
    SELECT * RENAME (positive_mention AS positiveMention, negative_mention AS negativeMention,
                     positive_score AS positiveScore, negative_score AS negativeScore)
    FROM stored_sentiments
),
bars AS (FROM stored_bars),
fields AS (
    {sql.format_each(("raw_prices", "processed_prices", "sentiments", "bars"), _FIELD_VALUES, " UNION ALL ")}
    UNION ALL SELECT 'processed_prices', company, 'date', NULL, price_date IS NOT NULL FROM processed_prices
)
SELECT collection_name, company, field_name, count(*) AS documents, count(*) FILTER (is_filled) AS filled,
       min(number) AS least_value, max(number) AS greatest_value
FROM fields GROUP BY ALL
"""
