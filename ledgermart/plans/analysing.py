"""Run the library's reports and checks by name against warehouse data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermart.analytics import (
    anomalies,
    audit,
    balances,
    behaviour,
    controls,
    dimensions,
    flows,
    graph,
    repeats,
    reports,
    sketches,
    statements,
)
from ledgermart.periods import Period
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.warehouse import Warehouse

# Analyses that need balances roll them forward from the snapshot of the day before the period.
_PERIOD_ANALYSES = (
    balances.average_daily_balances,
    balances.balance_ageing,
    balances.currency_position,
    balances.currency_revaluation,
    balances.dormant_accounts,
    balances.negative_spells,
    balances.reconcile_balances,
    dimensions.chart_mapping,
    dimensions.rate_calendar,
    reports.bridge_months,
    statements.account_statements,
    statements.turnover_sheet,
)
_LEDGER_ANALYSES = (
    anomalies.leading_digits,
    anomalies.score_postings,
    behaviour.predict_sides,
    controls.double_entry_check,
    controls.off_rate_postings,
    controls.postings_outside_validity,
    controls.rate_fallback_exposure,
    dimensions.validity_conflicts,
    flows.correspondence_matrix,
    flows.counterparty_netting,
    flows.monetary_unit_sample,
    flows.top_accounts,
    flows.turnover_spikes,
    sketches.active_accounts,
    sketches.amount_quantiles,
    statements.enriched_legs,
)
_POSTING_ANALYSES = (
    behaviour.segment_accounts,
    graph.account_clusters,
    graph.circular_flows,
    graph.flow_rank,
    repeats.duplicate_postings,
    repeats.match_reversals,
    sketches.busiest_accounts,
)
_AUDIT_LOG_ANALYSES = (
    audit.concurrent_runs,
    audit.days_to_rerun,
    audit.failure_recovery,
    audit.step_summary,
)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        *_PERIOD_ANALYSES,
        *_LEDGER_ANALYSES,
        *_POSTING_ANALYSES,
        *_AUDIT_LOG_ANALYSES,
    )
}


def needs_period(name: str) -> bool:
    """Return whether the named analysis requires a period instead of running on all stored rows."""
    return ANALYSES[name] in _PERIOD_ANALYSES


def run_analysis(
    warehouse: Warehouse, name: str, period: Period | None = None
) -> DataFrame:
    """Run the named analysis with its default settings."""
    analysis = ANALYSES[name]
    if needs_period(name) != (period is not None):
        raise ValueError(
            f"{name} takes no period" if period else f"{name} needs a period"
        )
    if analysis in _AUDIT_LOG_ANALYSES:
        return analysis(read_log(warehouse))
    ledger = Ledger.from_warehouse(warehouse)
    if analysis in _POSTING_ANALYSES:
        return analysis(ledger.postings)
    return analysis(ledger, period) if period else analysis(ledger)
