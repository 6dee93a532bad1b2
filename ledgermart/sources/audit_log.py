"""Audit logging of step run times and outcomes.

The log table is append-only. A step writes one row when it starts and another with the same
`log_id` when it ends, so a killed step remains `STARTED`. Timestamps are in UTC.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgermart.functions.dates import timestamp_ntz_literal
from ledgermart.operators.ordering import first_per_key
from ledgermart.sources.tables import AUDIT_LOG
from ledgermart.sources.warehouse import Warehouse

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# A step's name and JSON-serialized details.
StepKey = tuple[str, str | None]


@dataclass
class Step:
    """A logged unit of work. The job sets `rows`, or `error` if it rejects the work."""

    name: str
    details: dict = field(default_factory=dict)
    rows: int | None = None
    error: str | None = None

    @property
    def details_json(self) -> str | None:
        """The details serialized as JSON for the log, or None if empty."""
        return (
            json.dumps(self.details, ensure_ascii=False, default=str)
            if self.details
            else None
        )

    @property
    def task(self) -> StepKey:
        """The key that identifies this step across runs."""
        return self.name, self.details_json

    @property
    def status(self) -> str:
        """The final status of the step."""
        return FAILED if self.error else SUCCESS


@contextmanager
def logged(warehouse: Warehouse, process: str, steps: Iterable[Step]) -> Iterator[None]:
    """Log the start of all `steps` on entry and each step's recorded outcome on exit.

    If the block raises, every step is logged as failed and the exception is re-raised.
    Logging runs on the driver, so it still works if all executors are lost.
    """
    steps_by_id = {_new_id(): step for step in steps}
    start_time = _utc_now()

    def write_entries(end_time: datetime | None) -> None:
        entries = [
            {
                "log_id": log_id,
                "process_name": process,
                "step_name": step.name,
                "status": step.status if end_time else STARTED,
                "rows_affected": step.rows,
                "error_affected": step.error,
                "details": step.details_json,
                "start_time": start_time,
                "end_time": end_time,
            }
            for log_id, step in steps_by_id.items()
        ]
        warehouse.append_records(AUDIT_LOG, entries)

    write_entries(end_time=None)
    try:
        yield
    except BaseException as error:
        for step in steps_by_id.values():
            step.rows, step.error = None, step.error or _format_error(error)
        raise
    finally:
        write_entries(end_time=_utc_now())


class LoggedRun:
    """DataFrame-based variant of `logged` that scales to millions of steps.

    `steps` has the columns `step_name` and `details`. Before exiting, the block must set
    `outcomes` to the same rows with `rows_affected` and `error_affected` added.
    """

    def __init__(self, warehouse: Warehouse, process: str, steps: DataFrame) -> None:
        log_id = xxhash64(lit(_new_id()), "step_name", "details")
        self._warehouse = warehouse
        self._steps = steps
        self._stamps = {
            "log_id": shiftrightunsigned(log_id, 1),
            "process_name": lit(process),
            "start_time": timestamp_ntz_literal(_utc_now()),
        }
        self.outcomes = self._all_with_error(None)

    def __enter__(self) -> LoggedRun:
        self._append(lit(STARTED), end_time=lit(None))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.outcomes = self._all_with_error(_format_error(error))
        status = when(col("error_affected").isNull(), SUCCESS).otherwise(FAILED)
        self._append(status, end_time=timestamp_ntz_literal(_utc_now()))

    def _all_with_error(self, error: str | None) -> DataFrame:
        outcome_columns = {"rows_affected": lit(None), "error_affected": lit(error)}
        return self._steps.withColumns(outcome_columns)

    def _append(self, status: Column, end_time: Column) -> None:
        entries_df = self.outcomes.withColumns(
            self._stamps | {"status": status, "end_time": end_time}
        )
        self._warehouse.append(AUDIT_LOG, entries_df)


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest audit log entry for each `log_id`."""
    return first_per_key(
        warehouse.read(AUDIT_LOG), ["log_id"], [desc_nulls_last("end_time")]
    )


def find_steps_to_rerun(
    warehouse: Warehouse,
    process: str,
    dependencies: Sequence[tuple[Step, Sequence[Step]]],
) -> set[StepKey]:
    """Return the keys of steps to rerun, given (step, upstream steps) pairs in dependency order.

    A step is stale if its latest run did not succeed, or an upstream step is stale or ran after it.
    """
    details = {
        step.details_json
        for target, upstream_steps in dependencies
        for step in (target, *upstream_steps)
    }
    entries_df = warehouse.read(AUDIT_LOG).where(
        (col("process_name") == process) & col("details").isin(details)
    )
    newest_first = [desc("start_time"), desc_nulls_last("end_time")]
    latest_df = first_per_key(entries_df, ["step_name", "details"], newest_first)
    succeeded_at = {
        (entry.step_name, entry.details): entry.start_time
        for entry in latest_df.where(col("status") == SUCCESS).collect()
    }

    stale_keys = set()
    for step, upstream_steps in dependencies:
        last_run_time = succeeded_at.get(step.task)
        if last_run_time is None or any(
            upstream.task in stale_keys
            or succeeded_at.get(upstream.task, last_run_time) > last_run_time
            for upstream in upstream_steps
        ):
            stale_keys.add(step.task)
    return stale_keys


def _new_id() -> int:
    return secrets.randbits(63)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
