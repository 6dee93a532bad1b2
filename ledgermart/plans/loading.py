"""Load raw text deliveries into the typed detail layer.

Deliveries are applied in order, each atomically. Validation does not depend on the target table,
so a backlog is validated in one pass and written once. Keeping the latest valid delivery per key
produces the same table as applying the deliveries sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import chain, starmap
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, map_from_arrays

from ledgermart.operators.conform import cast_to_schema, validate_deliveries
from ledgermart.operators.ordering import first_per_key
from ledgermart.operators.records import filter_by_feeds
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import join_on
from ledgermart.session import run_concurrently
from ledgermart.sources.audit_log import Step, logged
from ledgermart.sources.feeds import Feed
from ledgermart.sources.scratch import materialize, scratch_scope
from ledgermart.sources.tables import QUARANTINE
from ledgermart.sources.warehouse import Warehouse, collect_distinct_values

PROCESS = "raw_to_ds"

# Column identifying a raw row's delivery. Its values (dates or file names) define the load order.
DELIVERY = "delivery"


@dataclass(frozen=True)
class Deliveries:
    """A feed's pending raw rows, each tagged with its `DELIVERY`.

    `announced` maps known deliveries, which may contain no rows, to their rejection error, or to
    None if they were not rejected.
    """

    feed: Feed
    rows: DataFrame
    announced: dict[Any, str | None] = field(default_factory=dict)

    @classmethod
    def dated(cls, feed: Feed, raw_df: DataFrame) -> Deliveries:
        """Treat each `delivered_on` date as one delivery."""
        return cls(feed, raw_df.withColumnRenamed("delivered_on", DELIVERY))

    @classmethod
    def landed(
        cls, warehouse: Warehouse, feed: Feed, files_df: DataFrame | None = None
    ) -> Deliveries:
        """Read the feed's raw table as one delivery, or one per file if `delivery_per_file` is set.

        Pass the landing step's result as `files_df` to include rejected and empty files.
        """
        delivery_col = col("file_name") if feed.delivery_per_file else lit("inbox")
        raw_df = warehouse.read(feed.landed).select(
            delivery_col.alias(DELIVERY), *feed.columns
        )
        if files_df is None or not feed.delivery_per_file:
            return cls(feed, raw_df)
        return cls(
            feed,
            raw_df,
            dict(
                filter_by_feeds(files_df, [feed]).select("file_name", "error").collect()
            ),
        )


@dataclass(frozen=True)
class DeliveryOutcome:
    """Load result of one delivery. `table_rows`, if requested, is the row count right after it."""

    table_name: str
    delivery: Any
    status: str
    rows_affected: int | None
    table_rows: int | None
    error: str | None


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Validation results: an audit log step per delivery, in load order, and all typed rows."""

    steps: dict[Any, Step]
    typed: DataFrame

    @property
    def accepted(self) -> list:
        """The deliveries that passed validation, in load order."""
        return [
            delivery_id for delivery_id, step in self.steps.items() if not step.error
        ]

    def rows_of(self, deliveries: Sequence) -> DataFrame:
        """Return the typed rows of the given deliveries."""
        return self.typed.where(col(DELIVERY).isin(deliveries))


@contextmanager
def judged_backlog(
    warehouse: Warehouse, deliveries: Deliveries
) -> Iterator[ValidatedDeliveries]:
    """Cast, validate and log each delivery. The typed rows are only usable inside the context."""
    feed = deliveries.feed
    known_deliveries = deliveries.announced
    delivery_ids = sorted(
        {*collect_distinct_values(deliveries.rows, DELIVERY), *known_deliveries}
    )
    steps = {
        delivery_id: Step(f"load_ds_{feed.name}", {"delivery": delivery_id})
        for delivery_id in delivery_ids
    }
    with logged(warehouse, PROCESS, steps.values()), scratch_scope(warehouse.spark):
        typed_df = cast_to_schema(deliveries.rows, feed).select(
            DELIVERY, "bad_field", *feed.columns
        )
        # Only one of several full extracts is loaded, so recasting it is cheaper than materializing.
        if feed.key or len(delivery_ids) == 1:
            typed_df = materialize(typed_df)
        results = {
            delivery_id: (0, error) for delivery_id, error in known_deliveries.items()
        }
        results |= {
            row[0]: row[1:]
            for row in validate_deliveries(typed_df, feed, DELIVERY).collect()
        }
        for delivery_id, (row_count, error) in results.items():
            steps[delivery_id].rows = None if error else row_count
            steps[delivery_id].error = error
        yield ValidatedDeliveries(steps, typed_df)


def load_feed(
    warehouse: Warehouse, deliveries: Deliveries, *, count_table_rows: bool = False
) -> list[DeliveryOutcome]:
    """Apply a feed's deliveries to its detail table.

    A failed delivery is skipped and reported in the outcomes, without blocking later deliveries.
    Setting `count_table_rows` requires an extra scan of the table's keys.
    """
    feed = deliveries.feed
    with judged_backlog(warehouse, deliveries) as backlog:
        row_counts = (
            _count_rows_after_deliveries(warehouse.read(feed.detail), feed, backlog)
            if count_table_rows
            else {}
        )
        if backlog.accepted and feed.key:
            warehouse.upsert(feed.detail, get_latest_records(warehouse, feed, backlog))
        elif backlog.accepted:
            warehouse.replace(feed.detail, backlog.rows_of(backlog.accepted[-1:]))
    return [
        DeliveryOutcome(
            feed.name,
            delivery_id,
            step.status,
            step.rows,
            row_counts.get(delivery_id),
            step.error,
        )
        for delivery_id, step in backlog.steps.items()
    ]


def get_latest_records(
    warehouse: Warehouse, feed: Feed, backlog: ValidatedDeliveries
) -> DataFrame:
    """Return the record from the latest valid delivery for each key of a keyed feed.

    If the table tracks `delivered_on`, records older than the stored row are dropped, whether a
    batch load or a stream wrote that row. Inbox files are treated as delivered today.
    """
    records_df = backlog.rows_of(backlog.accepted)
    if feed.prefer or len(backlog.accepted) > 1:
        order_by = [desc(DELIVERY), *(feed.prefer() if feed.prefer else [])]
        records_df = materialize(first_per_key(records_df, feed.key, order_by))
    if "delivered_on" not in feed.detail.hidden:
        return records_df
    is_dated = isinstance(backlog.accepted[0], date)
    records_df = records_df.withColumn(
        "delivered_on", col(DELIVERY) if is_dated else lit(date.today())
    )
    existing_df = warehouse.read(feed.detail.full).select(
        *feed.key, col("delivered_on").alias("held")
    )
    return join_on(
        records_df, existing_df, feed.key, "anti", col("held") > col("delivered_on")
    )


def load_detail(
    warehouse: Warehouse,
    pending_deliveries: Sequence[Deliveries],
    *,
    count_table_rows: bool = False,
) -> list[DeliveryOutcome]:
    """Load the deliveries of one or more feeds, running the feeds concurrently."""

    def load_deliveries(deliveries: Deliveries) -> list[DeliveryOutcome]:
        return load_feed(warehouse, deliveries, count_table_rows=count_table_rows)

    return list(
        chain.from_iterable(
            run_concurrently(warehouse.spark, load_deliveries, pending_deliveries)
        )
    )


def quarantine_invalid_rows(
    warehouse: Warehouse, raw_deliveries: Sequence[tuple[Feed, DataFrame]]
) -> None:
    """Overwrite the quarantine table with all rows of the dated deliveries that would fail a load.

    Each row keeps its raw values and lists all of its validation errors.
    """

    def get_invalid_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
        raw_values = array(*[col("raw_row")[name] for name in feed.columns])
        return (
            cast_to_schema(raw_df, feed)
            .where(col("bad_field").isNotNull())
            .select(
                lit(feed.delivered.name).alias("table_name"),
                "delivered_on",
                map_from_arrays(lit(feed.columns), raw_values).alias("raw_row"),
                "offences",
            )
        )

    step = Step("quarantine_bad_rows")
    with logged(warehouse, PROCESS, [step]):
        warehouse.replace(
            QUARANTINE, union_all(starmap(get_invalid_rows, raw_deliveries))
        )
        step.rows = warehouse.read(QUARANTINE).count()


def _count_rows_after_deliveries(
    existing_df: DataFrame, feed: Feed, backlog: ValidatedDeliveries
) -> dict[Any, int]:
    """Compute the row count the table will have after each delivery."""
    row_sources_df = existing_df.select(lit(None).alias(DELIVERY))
    if feed.key:
        new_rows_df = backlog.rows_of(backlog.accepted).join(
            existing_df, list(feed.key), "anti"
        )
        inserts_df = new_rows_df.groupBy(*feed.key).agg(F.min(DELIVERY).alias(DELIVERY))
        row_sources_df = inserts_df.select(DELIVERY).union(row_sources_df)
    counts_by_source = dict(row_sources_df.groupBy(DELIVERY).count().collect())

    row_counts = {}
    row_count = counts_by_source.get(None, 0)
    for delivery_id, step in backlog.steps.items():
        if not step.error:
            row_count = (
                row_count + counts_by_source.get(delivery_id, 0)
                if feed.key
                else step.rows
            )
        row_counts[delivery_id] = row_count
    return row_counts
