"""Flag low-quality documents with a cascade of rules, ordered to minimize cost.

Each rule runs only on documents that passed all earlier rules. The order is chosen by profiling
each rule's run time and rejection count on a sample. It affects the cost of the job and which rule
a rejection is attributed to, but never whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from ledgermart.llm.arrays import to_struct_array
from ledgermart.llm.corpus import with_struct_fields
from ledgermart.llm.measures import Measures
from ledgermart.llm.sampling import bounded_sample
from ledgermart.llm.tasks import apply_text_udf
from ledgermart.llm.texts import Texts


@dataclass(frozen=True)
class Rule:
    """A named quality rule. `rejects` returns a mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost and its rejection rate on the sample rows that reach it."""

    rule: Rule
    seconds_per_document: float
    rejected_share: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Thresholds adapted from Rae et al. (2021), omitting the English-specific rules.
DEFAULT_RULES = (
    Rule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    Rule("repeated_lines", lambda m: m.ratio("n_dup_lines", "n_lines") > 0.3),
    Rule("many_symbols", lambda m: m.ratio("n_symbols", "n_words") > 0.1),
    Rule("short_words", lambda m: m.ratio("word_chars", "n_words") < 3),
    Rule("long_words", lambda m: m.ratio("word_chars", "n_words") > 10),
    Rule("few_letters", lambda m: m.ratio("n_letters", "word_chars") < 0.6),
    Rule("shouting", lambda m: m.ratio("n_capitals", "n_letters") > 0.5),
    Rule("bullet_list", lambda m: m.ratio("n_bullet_lines", "n_lines") > 0.9),
    Rule("dominant_word", lambda m: m.ratio("n_top_word", "n_words") > 0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add a `kept` flag, the `rejected_by` rule name, and the measures listed in `report`.

    Each row is evaluated in full and independently, regardless of its id and other columns. Null
    text is treated as empty, so all its measures are 0. Rules are not reordered for empty input.
    """
    steps = plan_cascade(documents, rules, report, sample_size)
    return run_cascade(documents, [step.rule for step in steps], report)


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_size: int
) -> list[CascadeStep]:
    """Profile the rules on up to `sample_size` documents and order them by rejections per second.

    Measures in `report` are computed for all documents anyway, so they are excluded from rule cost.
    """

    def profile_batch(texts: Texts) -> pa.Array:
        report_measures = _compute_report_measures(texts, report)
        masks, seconds = zip(*(_profile_rule(rule, report_measures) for rule in rules))
        rows = np.column_stack(masks).tolist()
        return to_struct_array(
            verdicts=pa.array(rows), seconds=pa.array([seconds] * len(rows))
        )

    sample = bounded_sample(documents.select("doc_id", "text"), sample_size, "doc_id")
    profile = apply_text_udf(
        profile_batch, "verdicts array<boolean>, seconds array<double>", "text"
    )
    timings = [F.sum(col("trial.seconds")[index]) for index in range(len(rules))]
    outcomes = (
        sample.select(profile.alias("trial"))
        .groupBy("trial.verdicts")
        .agg(F.count("*"), array(*timings))
        .collect()
    )
    counts = Counter({tuple(flags): count for flags, count, _ in outcomes})
    seconds = sum((np.array(elapsed) for *_, elapsed in outcomes), np.zeros(len(rules)))
    return list(order_rules(rules, seconds / max(counts.total(), 1), counts))


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter
) -> Iterator[CascadeStep]:
    """Order rules greedily by the number of remaining documents they reject per unit cost.

    `outcomes` maps tuples of per-rule rejection flags to document counts. Only remaining documents
    are counted, so a rule gets no credit for those an earlier rule has already rejected.
    """
    pending = list(range(len(rules)))
    while pending:
        rejections = {
            i: sum(n for flags, n in outcomes.items() if flags[i]) for i in pending
        }
        best = max(
            pending, key=lambda i: (rejections[i] / max(costs[i], 1e-12), -costs[i])
        )
        yield CascadeStep(
            rules[best], float(costs[best]), rejections[best] / max(outcomes.total(), 1)
        )
        pending.remove(best)
        outcomes = Counter(
            {flags: n for flags, n in outcomes.items() if not flags[best]}
        )


def run_cascade(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as `apply_rules`."""

    def evaluate_batch(texts: Texts) -> pa.Array:
        measures = _compute_report_measures(texts, report)
        report_columns = {name: measures[name] for name in report}
        remaining = np.arange(len(texts))
        reasons = np.full(len(texts), None)
        for rule in rules:
            if len(remaining) and (is_rejected := rule.rejects(measures)).any():
                reasons[remaining[is_rejected]] = rule.name
                remaining, measures = remaining[~is_rejected], measures.where(
                    ~is_rejected
                )
        reasons = pa.array(reasons, pa.string())
        return to_struct_array(
            **report_columns, kept=reasons.is_null(), rejected_by=reasons
        )

    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        documents, apply_text_udf(evaluate_batch, ", ".join(fields), "text")
    )


def _compute_report_measures(texts: Texts, report: Sequence[str]) -> Measures:
    measures = Measures(texts)
    measures.compute(report)
    return measures


def _profile_rule(rule: Rule, report_measures: Measures) -> tuple[np.ndarray, float]:
    """Return the rejection mask and seconds per text, after warming lookup tables on one text."""
    rule.rejects(report_measures.where(np.arange(len(report_measures)) == 0))
    measures = report_measures.where(np.ones(len(report_measures), bool))
    start_time = time.thread_time()
    is_rejected = rule.rejects(measures)
    return is_rejected, (time.thread_time() - start_time) / len(measures)
