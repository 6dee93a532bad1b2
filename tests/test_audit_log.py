import json

import pytest

from ledgermart.sources.audit_log import Step, logged, read_log
from tests.builders import day, collect_sorted

OUTCOME_COLUMNS = ("step_name", "status", "rows_affected", "error_affected")


def test_step_status_is_started_until_completion(warehouse):
    step = Step("count", {"on_date": day(1), "office": "Тверь"})
    with logged(warehouse, "nightly", [step]):
        (started,) = read_log(warehouse).collect()
        step.rows = 7
    (finished,) = read_log(warehouse).collect()

    assert (started.status, started.end_time) == ("STARTED", None)
    assert (finished.log_id, finished.status, finished.rows_affected) == (
        started.log_id,
        "SUCCESS",
        7,
    )
    assert started.start_time == finished.start_time < finished.end_time
    assert (
        "Тверь" in finished.details
        and json.loads(finished.details)["on_date"] == "2018-01-01"
    )


def test_error_is_logged_and_reraised(warehouse):
    with pytest.raises(OSError, match="disk full"), logged(
        warehouse, "nightly", [Step("write")]
    ):
        raise OSError("disk full")
    (entry,) = collect_sorted(read_log(warehouse), *OUTCOME_COLUMNS)
    assert entry == ("write", "FAILED", None, "OSError: disk full")


def test_logs_separate_entry_per_step_and_run(warehouse):
    for _ in range(2):
        successful_step = Step("a")
        failed_step = Step("b")
        with logged(warehouse, "nightly", [successful_step, failed_step]):
            successful_step.rows, failed_step.error = 1, "refused"
    expected = [("a", "SUCCESS", 1, None)] * 2 + [("b", "FAILED", None, "refused")] * 2
    assert collect_sorted(read_log(warehouse), *OUTCOME_COLUMNS) == expected
