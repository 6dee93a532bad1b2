"""Trial balance rollups, month-to-month reconciliation and validation of imported reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    grouping_id,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from ledgermart.functions.accounts import side_sign, balance_change
from ledgermart.functions.money import (
    TOTAL_TYPE,
    format_amount,
    zero_if_null,
    sum_or_zero,
)
from ledgermart.functions.text import empty_to_null
from ledgermart.operators.balances import compute_balances_at_dates
from ledgermart.operators.ordering import first_per_key
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import skewed_join
from ledgermart.operators.trial_balance import get_period_accounts
from ledgermart.operators.validity import join_span
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import (
    REPORT,
    REPORT_AMOUNTS,
    REPORT_LINE_KEY,
    REPORT_MEASURES,
    REPORT_PERIOD,
)

_VALUE_COLUMNS = ["chapter", *REPORT_AMOUNTS]

# Rollup level names, indexed by the number of rolled-up columns.
_ROLLUP_LEVELS = ["ledger", "group", "chapter", "all"]


def rollup_report(report: DataFrame) -> DataFrame:
    """Roll up one period's trial balance with subtotals by account group and chapter, per side."""
    hierarchy = ["characteristic", "chapter", "ledger_group", "ledger_account"]
    total_columns = [f"{measure}_total" for measure in REPORT_MEASURES]
    return (
        report.withColumn("ledger_group", substring("ledger_account", 1, 3))
        .groupingSets(
            [hierarchy[: depth + 1] for depth in range(len(hierarchy))], *hierarchy
        )
        .agg(
            lit(_ROLLUP_LEVELS)[bit_count(grouping_id())].alias("total_level"),
            count("*").alias("report_rows"),
            *[F.sum(name).cast(TOTAL_TYPE).alias(name) for name in total_columns],
        )
        .select("total_level", *hierarchy, "report_rows", *total_columns)
    )


def bridge_months(ledger: Ledger, period: Period) -> DataFrame:
    """Reconcile each report line's closing total with its opening total for the next month.

    Account versions are selected per month, so balances can enter or leave a line between
    reports: `closed_with + opened + moved_in - moved_out - closed = opens_with`. Only lines
    affected by such `accounts` are returned. The period must span at least two months.
    """
    months = period.months()
    if len(months) < 2:
        raise ValueError("a bridge needs at least two months")

    def get_account_lines(
        periods: list[Period], boundary: Column, name: str
    ) -> DataFrame:
        line = struct("ledger_account", col("char_type").alias("characteristic"))
        accounts = get_period_accounts(ledger.accounts, periods)
        return accounts.select(
            "account_rk", boundary.alias("on_date"), line.alias(name)
        )

    closing_lines = get_account_lines(months[:-1], col("to_date"), "earlier")
    opening_lines = get_account_lines(months[1:], date_sub("from_date", 1), "later")
    balance_spans = compute_balances_at_dates(
        ledger, period, [month.end for month in months]
    )
    carried_balances = join_span(
        closing_lines.join(opening_lines, ["account_rk", "on_date"], "full"),
        balance_spans,
    )

    is_closing_line, is_opening_line = (
        col("line").eqNullSafe(col(name)) for name in ("earlier", "later")
    )
    component_conditions = {
        "closed_with": is_closing_line,
        "opened": col("earlier").isNull(),
        "moved_in": ~is_closing_line & col("earlier").isNotNull(),
        "moved_out": ~is_opening_line & col("later").isNotNull(),
        "closed": col("later").isNull(),
        "opens_with": is_opening_line,
    }
    component_totals = [
        sum_or_zero(when(condition, col("balance_out_rub")))
        .cast(TOTAL_TYPE)
        .alias(name)
        for name, condition in component_conditions.items()
    ]
    account_lines = array_distinct(array("earlier", "later"))
    return (
        carried_balances.withColumn("line", explode(account_lines))
        .where(col("line").isNotNull())
        .select("*", "line.*", date_add("on_date", 1).alias("month_start"))
        .groupBy("month_start", "ledger_account", "characteristic")
        .agg(
            count_if(is_closing_line != is_opening_line).alias("accounts"),
            *component_totals,
        )
        .where(col("accounts") > 0)
    )


def check_reports(
    records: DataFrame, tolerance: Decimal = Decimal("0.000001")
) -> DataFrame:
    """Validate imported report records and return the checks that fail by more than `tolerance`.

    * `split`: rouble and foreign-currency parts add up to the total.
    * `roll_forward`: the opening balance adjusted for turnover equals the closing balance.
    * `continuity`: the opening balance equals the closing balance of the file's previous period.
    """
    records = records.withColumns({name: zero_if_null(name) for name in REPORT_AMOUNTS})
    line_key = ["file_name", "ledger_account", "characteristic"]
    carried_balances = records.groupBy(
        *line_key, date_add("to_date", 1).alias("from_date")
    ).agg(F.max("balance_out_total").alias("carried"))

    split_differences = [
        col(f"{m}_rub") + col(f"{m}_val") - col(f"{m}_total") for m in REPORT_MEASURES
    ]
    net_change = balance_change(
        col("turn_deb_total") - col("turn_cre_total"), side_sign("characteristic")
    )
    differences = {
        "split": greatest(*map(F.abs, split_differences)),
        "roll_forward": col("balance_out_total") - col("balance_in_total") - net_change,
        "continuity": col("balance_in_total") - col("carried"),
    }
    record_key = ["file_name", "from_date", "ledger_account", "characteristic"]
    return (
        skewed_join(
            records, materialize(carried_balances), [*line_key, "from_date"], "left"
        )
        .withColumns(
            {
                name: difference.cast(TOTAL_TYPE)
                for name, difference in differences.items()
            }
        )
        .unpivot(record_key, list(differences), "check_name", "difference")
        .where(F.abs("difference") > lit(tolerance))
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports, returning lines with an `action` of "added", "removed" or "changed".

    Each line includes its new values, which are null for removed lines.
    """
    old, new = (
        df.select(*REPORT_LINE_KEY, struct(*_VALUE_COLUMNS).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    action = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        old.join(new, REPORT_LINE_KEY, "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(*REPORT_LINE_KEY, action.alias("action"), "new.*")
    )


def report_differences(
    report: DataFrame, imported: DataFrame, tolerance: Decimal = Decimal("0.000001")
) -> DataFrame:
    """Compare `imported` records, tagged with file name and line number, against the report.

    `finding` is "changed" for each mismatched cell (amounts must differ by more than `tolerance`),
    "added" for a record whose line is absent from the report or duplicates an earlier one in the
    file, and "missing" for a line absent from a file covering its period. Empty strings count as null.
    """

    def normalize_lines(df: DataFrame, side: str, *source_columns: str) -> DataFrame:
        normalized_strings = {
            c: empty_to_null(col(c))
            for c, dtype in REPORT.types.items()
            if dtype == "string"
        }
        struct_fields = {
            "period": REPORT_PERIOD,
            "line": REPORT_LINE_KEY,
            side: _VALUE_COLUMNS,
        }
        structs = [
            struct(*columns).alias(name) for name, columns in struct_fields.items()
        ]
        return df.withColumns(normalized_strings).select(*source_columns, *structs)

    def build_cell_diff(name: str) -> Column:
        expected = col("mart")[name]
        actual = col("copy")[name]
        is_amount = name in REPORT_AMOUNTS
        return struct(
            lit(name).alias("column_name"),
            (format_amount(expected) if is_amount else expected).alias("mart_value"),
            (format_amount(actual) if is_amount else actual).alias("copy_value"),
            (actual - expected if is_amount else lit(None))
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )

    source_columns = ["file_name", "line_no"]
    line_key = ["file_name", "line"]
    records = normalize_lines(imported, "copy", *source_columns)
    mart = normalize_lines(report, "mart")

    # Compare cells right after the join so only mismatches are passed downstream. The report may
    # contain duplicate lines, and each of those rows is compared.
    mart_with_ids = mart.select(
        "line", "mart", monotonically_increasing_id().alias("mart_row")
    )
    cell_diffs = [
        when(~col("mart")[c].eqNullSafe(col("copy")[c]), build_cell_diff(c))
        for c in _VALUE_COLUMNS
    ]
    compared = skewed_join(records, mart_with_ids, ["line"]).select(
        *source_columns,
        "line",
        "mart_row",
        array_compact(array(*cell_diffs)).alias("cells"),
    )
    matches = materialize(
        first_per_key(compared, [*line_key, "mart_row"], [col("line_no")])
    )

    file_periods = records.select("file_name", "period").distinct()
    expected_lines = skewed_join(
        file_periods, mart.select("period", "line"), ["period"]
    )
    is_mismatch = isnull("difference") | (F.abs("difference") > lit(tolerance))
    findings = {
        "changed": matches.select(*source_columns, "line", inline("cells")).where(
            is_mismatch
        ),
        "added": records.join(matches, source_columns, "anti").select(
            *source_columns, "line"
        ),
        "missing": expected_lines.join(matches, line_key, "anti").select(*line_key),
    }
    all_findings = union_all(
        df.withColumn("finding", lit(name)) for name, df in findings.items()
    )
    detail_columns = "column_name", "mart_value", "copy_value", "difference"
    return all_findings.select(*source_columns, "line.*", "finding", *detail_columns)
