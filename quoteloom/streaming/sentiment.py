"""Streaming jobs that blend sentiment responses and optionally join them with live trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom import schemas
from quoteloom.functions.numbers import floor_to, zero_if_null
from quoteloom.functions.times import HOUR, to_epoch_day, sentiment_ds
from quoteloom.operators import sentiment
from quoteloom.operators.latest import latest_per_key, deduplicate_by_id
from quoteloom.runtime import Action, run_concurrently, materialize
from quoteloom.schemas import DATE, DOUBLE, LONG, REQUEST_KEY, STRING, columns
from quoteloom.sources import edits
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import hour_partition
from quoteloom.streaming.intake import MessageIngestor
from quoteloom.streaming.job import StreamJob

_LATEST_RESPONSE_SCHEMA = columns(company=STRING, ds=DATE, response_id=LONG)
_HOURLY_TRADES_SCHEMA = columns(
    company=STRING, hour_start=LONG, trades=LONG, volume=DOUBLE
)
_HOURLY_MENTIONS_SCHEMA = columns(
    company=STRING,
    ds=DATE,
    response_id=LONG,
    hours=ArrayType(columns(hour_start=LONG, mention=LONG, net_mention=LONG)),
)


class ResponseIngestor:
    """Validates responses for tracked symbols and quarantines the rejected ones."""

    def __init__(self, job: StreamJob, symbols: Symbols):
        self._symbols = symbols
        self.rejected = job.add_table(
            "rejected_responses", schemas.REJECTED_RESPONSES, F.unix_date("ds")
        )

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, Action]:
        """Return the responses with their validation results, and a deferred write that quarantines rejected ones."""
        validated = materialize(
            sentiment.validate_for_blending(
                self._symbols.keep(deduplicate_by_id(batch, "response_id"))
            )
        )
        rejected = validated.where(~sentiment.is_accepted())
        return validated, lambda: edits.upsert(
            self.rejected, rejected, ["response_id"], batch_id
        )


class SentimentUpsert(StreamJob):
    """Upserts blended sentiment from each request's latest valid response, regardless of arrival order.

    A newer valid response replaces all rows from the previous one. A rejected response leaves them unchanged.
    """

    feeds = (schemas.RESPONSES,)

    def __init__(self, spark: SparkSession, path: str, symbols: Symbols):
        super().__init__(spark, path)
        self.responses = ResponseIngestor(self, symbols)
        self._in_force = self.add_table(
            "responses_in_force", _LATEST_RESPONSE_SCHEMA, F.unix_date("ds")
        )
        self.sentiments = self.add_table(
            "sentiments", schemas.LIVE_SENTIMENTS, to_epoch_day("seconds_timestamp")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated, write_rejected = self.responses.take(batch, batch_id)
        latest = materialize(
            self._winners(
                validated.where(sentiment.is_accepted()).select(
                    *_LATEST_RESPONSE_SCHEMA.names
                )
            )
        )
        updates = sentiment.blend_platforms(
            validated.join(latest, "response_id", "left_semi")
        )
        run_concurrently(
            self.spark,
            lambda: self._replace(latest.select(*REQUEST_KEY), updates, batch_id),
            lambda: edits.upsert(self._in_force, latest, REQUEST_KEY, batch_id),
            write_rejected,
        )

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Return the latest incoming response per request, unless a newer one is already stored.

        On retry, the stored response is selected again and yields the same rows, so the tables may be
        written in any order.
        """
        existing = self._in_force.read(self._in_force.slices_touched_by(incoming))
        latest = latest_per_key(incoming, REQUEST_KEY, "response_id")
        joined = latest.join(
            existing.withColumnRenamed("response_id", "in_force"), REQUEST_KEY, "left"
        )
        return joined.where(
            F.col("in_force").isNull() | (F.col("response_id") >= F.col("in_force"))
        )

    def _replace(
        self, request_keys: DataFrame, updates: DataFrame, batch_id: int
    ) -> None:
        def apply_updates(existing: DataFrame) -> DataFrame:
            with_ds = existing.withColumn("ds", sentiment_ds("seconds_timestamp"))
            return with_ds.join(request_keys, REQUEST_KEY, "left_anti").unionByName(
                updates
            )

        edits.rewrite_affected_partitions(
            self.sentiments,
            request_keys,
            apply_updates,
            batch_id,
            slice_by=F.unix_date("ds") - 1,
        )

    def result(self) -> DataFrame:
        return self.sentiments.read()


class HourlyActivity(StreamJob):
    """Maintains hourly trade and mention totals per symbol, updated as data arrives on either feed.

    As in the batch job, a request's latest response takes precedence even if it is rejected, in which case
    the request yields no rows.
    """

    feeds = (schemas.MESSAGES, schemas.RESPONSES)

    def __init__(self, spark: SparkSession, path: str, symbols: Symbols):
        super().__init__(spark, path)
        self.messages = MessageIngestor(self, symbols)
        self.responses = ResponseIngestor(self, symbols)
        self.traded = self.add_totals(
            "traded_hours",
            _HOURLY_TRADES_SCHEMA,
            self._sum_trades,
            hour_partition("hour_start"),
        )
        self.mentioned = self.add_totals(
            "mentioned_hours",
            _HOURLY_MENTIONS_SCHEMA,
            self._newest_answers,
            F.unix_date("ds"),
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union both feeds into one query so that the job has a single checkpoint."""
        messages, responses = streams
        return messages.unionByName(responses, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.where(F.col("msg_seq").isNotNull()).select(
            *schemas.MESSAGES.names
        )
        responses = batch.where(F.col("response_id").isNotNull()).select(
            *schemas.RESPONSES.names
        )
        run_concurrently(
            self.spark,
            lambda: self._add_trades(messages, batch_id),
            lambda: self._add_mentions(responses, batch_id),
        )

    def _add_trades(self, messages: DataFrame, batch_id: int) -> None:
        trades, pending_writes = self.messages.take(messages, batch_id)
        partials = trades.select(
            "company", _hour_start(), F.lit(1).alias("trades"), "volume"
        )
        run_concurrently(
            self.spark, lambda: self.traded.add(partials, batch_id), *pending_writes
        )

    def _add_mentions(self, responses: DataFrame, batch_id: int) -> None:
        """Store each response's hourly mentions in one row, so that a newer response replaces them all at once."""
        validated, write_rejected = self.responses.take(responses, batch_id)
        hourly_mentions = (
            sentiment.blend_platforms(validated)
            .groupBy("response_id", _hour_start())
            .agg(
                F.sum(zero_if_null("mention")).alias("mention"),
                F.sum(
                    zero_if_null("positive_mention") - zero_if_null("negative_mention")
                ).alias("net_mention"),
            )
            .groupBy("response_id")
            .agg(
                F.collect_list(F.struct("hour_start", "mention", "net_mention")).alias(
                    "hours"
                )
            )
        )
        updates = validated.select(*_LATEST_RESPONSE_SCHEMA.names).join(
            hourly_mentions, "response_id", "left"
        )
        run_concurrently(
            self.spark, lambda: self.mentioned.add(updates, batch_id), write_rejected
        )

    @staticmethod
    def _sum_trades(partials: DataFrame) -> DataFrame:
        return partials.groupBy("company", "hour_start").agg(
            *(F.sum(name).alias(name) for name in ("trades", "volume"))
        )

    @staticmethod
    def _newest_answers(responses: DataFrame) -> DataFrame:
        return latest_per_key(responses, REQUEST_KEY, "response_id")

    def result(self) -> DataFrame:
        """Return activity for hours with trades. Sentiment for other hours is retained and appears once they have one."""
        mentions = self.mentioned.read().select("company", F.inline("hours"))
        return self.traded.read().join(mentions, ["company", "hour_start"], "left")


def _hour_start() -> Column:
    return floor_to("seconds_timestamp", HOUR).alias("hour_start")
