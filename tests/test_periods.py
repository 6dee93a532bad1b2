from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart import Period
from tests.builders import day, make_df


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(day(2), day(1))


@pytest.mark.parametrize(
    ("report_date", "start", "end"),
    [
        (date(2018, 2, 1), date(2018, 1, 1), date(2018, 1, 31)),
        (date(2018, 1, 1), date(2017, 12, 1), date(2017, 12, 31)),
        (date(2018, 3, 31), date(2018, 2, 28), date(2018, 3, 30)),
        (date(2020, 3, 30), date(2020, 2, 29), date(2020, 3, 29)),
    ],
)
def test_reporting_period_covers_month_before_report_date(report_date, start, end):
    assert Period.reported_on(report_date) == Period(start, end)


@given(
    start_day=st.integers(-400, 400),
    length=st.integers(0, 200),
    chunk_days=st.integers(1, 40),
)
def test_period_splits_cover_each_day_exactly_once(start_day, length, chunk_days):
    period = Period(day(start_day), day(start_day + length))
    for subperiods in (period.months(), period.pieces(chunk_days)):
        assert [
            d for subperiod in subperiods for d in subperiod.days()
        ] == period.days()
    assert all(month.start.month == month.end.month for month in period.months())
    assert all(
        len(subperiod.days()) <= chunk_days for subperiod in period.pieces(chunk_days)
    )


def test_covering_spans_all_dates(spark):
    dates_df = make_df(spark, "d date", [(day(9),), (day(-2),), (day(4),)])
    assert Period.covering(dates_df, "d") == Period(day(-2), day(9))
    assert len(Period.covering(dates_df.limit(0), "d").days()) == 1
