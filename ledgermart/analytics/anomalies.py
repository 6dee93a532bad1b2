"""Anomaly detection on postings and amount distributions, for auditors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    lit,
    log,
    log10,
    log1p,
    log2,
    ltrim,
    pmod,
    posexplode,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    substring,
    try_divide,
    weekday,
)

from ledgermart.functions.accounts import ledger_account
from ledgermart.functions.money import convert_amount, log_magnitude, zero_if_null
from ledgermart.operators.ordering import before, add_running_totals
from ledgermart.operators.skew import SkewedKeys, join_on, skewed_join
from ledgermart.operators.turnover import LEG_PREFIXES, join_account_attributes
from ledgermart.operators.validity import (
    build_account_spans,
    build_daily_rates,
    join_rate,
    within_span,
)
from ledgermart.sources.feeds import ARRIVED_POSTINGS
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize, materialize_with_aggregates

# Prior strength: an account's own history gets half the weight at this many other postings.
_PRIOR_POSTINGS = 5

# Variance floor for the log amount, needed for accounts that always post the same amount.
_MIN_VARIANCE = 0.05

# Broadcast threshold for timing statistics, whose size is bounded by the chart of accounts.
_MAX_BROADCAST_TIMING_ROWS = 2_000_000

# Postings are ranked within score bands. The score is a sum of logarithms, so there are few bands.
_BANDS_PER_POINT = 1024

_ACCOUNT_PAIR_KEY = [f"{leg}account_rk" for leg in LEG_PREFIXES]
_TIMING_KEY = ["ledgers", "weekday", "delay_class"]


def score_postings(ledger: Ledger) -> DataFrame:
    """Return each posting with four surprisal values, their sum as `score`, and its score `rank`.

    Each surprisal is a leave-one-out negative log likelihood, estimated from the other postings:

    * `amount_surprise`: the magnitude of a leg's rouble amount given its account, for the more
      anomalous leg. Accounts with few postings are smoothed towards their ledger account pair.
    * `sign_surprise`: the amount signs (positive, negative or zero) given the credit account.
    * `partner_surprise`: the credit account given the debit account.
    * `timing_surprise`: the weekday and arrival delay given the ledger account pair.
    """
    period = ledger.posting_days()
    accounts = ledger.accounts.withColumn("ledger", ledger_account())
    spans = materialize(
        build_account_spans(accounts, ["currency_rk", "ledger"], period)
    )
    rates = build_daily_rates(ledger.rates, period)
    enriched = _with_ledger_pair_totals(
        materialize(_with_account_stats(ledger.postings, spans, rates))
    )
    surprisals = {
        "amount_surprise": greatest(*map(_amount_surprisal, LEG_PREFIXES)),
        "sign_surprise": _rarity_score("signing_n", among="credit_n"),
        "partner_surprise": _rarity_score("partner_n", among="debet_n"),
        "timing_surprise": _rarity_score("timing_n", among="route_n"),
    }
    scored = enriched.dropna(subset=["oper_date", *_ACCOUNT_PAIR_KEY]).withColumns(
        surprisals
    )
    ledger_cols, currency_cols, amount_cols = (
        [leg + name for leg in LEG_PREFIXES]
        for name in ("ledger", "currency_rk", "amount_rub")
    )
    base_cols = [*ARRIVED_POSTINGS.columns, *ledger_cols]
    score = sum(map(col, surprisals)).alias("score")
    ranked = _with_rank(scored.select(*base_cols, *currency_cols, *surprisals, score))
    for leg in LEG_PREFIXES:
        ranked = _with_rouble_amount(ranked, rates, leg)
    return ranked.select(*base_cols, *amount_cols, *surprisals, "score", "rank")


def leading_digits(ledger: Ledger) -> DataFrame:
    """Count non-zero debit amounts by debit ledger account and leading digit.

    `expected_share` is the share under Benford's law, and `z_score` is the distance from it in
    standard deviations. Digits with a zero count are included.
    """
    debits = ledger.postings.where(col("debet_amount") != 0)
    period = ledger.posting_days()
    significant_digits = ltrim(col("debet_amount").cast("string"), lit("-0."))
    digit_counts = [count_if(col("digit") == digit) for digit in range(1, 10)]
    ledger_counts = (
        join_account_attributes(
            debits, ledger.accounts, period, ["account_number"], ["debet_"]
        )
        .withColumn("digit", substring(significant_digits, 1, 1).cast("int"))
        .groupBy(ledger_account("debet_account_number").alias("ledger_account"))
        .agg(count("*").alias("total"), array(*digit_counts).alias("counts"))
    )
    digit = (col("index") + 1).cast("bigint")
    total = col("total")
    share = col("postings") / total
    expected = log10(1 + 1 / digit)
    z_score = (share - expected) / sqrt(expected * (1 - expected) / total)
    return ledger_counts.select(
        "*", posexplode("counts").alias("index", "postings")
    ).select(
        "ledger_account",
        digit.alias("digit"),
        "postings",
        share.alias("share"),
        F.round(expected, 6).alias("expected_share"),
        F.round(z_score, 3).alias("z_score"),
    )


def _with_account_stats(
    postings: DataFrame, spans: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each leg's log amount and the aggregates by account, account pair and sign pattern.

    The account lookup and the aggregates share one shuffle per leg. Skewed accounts are salted by
    counterparty and skewed pairs by input partition, so their aggregates are computed separately.
    """
    sign_pattern = 3 * signum(zero_if_null("debet_amount")) + signum(
        zero_if_null("credit_amount")
    )
    skewed_pairs = SkewedKeys.find(postings, _ACCOUNT_PAIR_KEY)
    df = postings
    for leg in LEG_PREFIXES:
        account_key = [f"{leg}account_rk"]
        lookup = spans.withColumnsRenamed(
            {name: leg + name for name in ("account_rk", "currency_rk", "ledger")}
        )
        salt_cols, skewed_rows = [], None
        if skewed_accounts := SkewedKeys.find(postings, account_key):
            skewed_rows = _with_leg_features(
                skewed_accounts.only(postings),
                broadcast(skewed_accounts.only(lookup)),
                [],
                rates,
                leg,
            )
            skewed_rows = skewed_rows.withColumn("signs", sign_pattern)
            salt_cols = ["_salt"]
            df = _with_salt(df, skewed_accounts, skewed_pairs)
            lookup = skewed_accounts.for_every_salt(lookup)
        df = _with_totals(
            _with_leg_features(df, lookup, salt_cols, rates, leg),
            account_key,
            _moment_aggregates(leg),
            skewed_rows,
        )
        if leg == "debet_":
            skewed_pair_rows = skewed_pairs.only(postings) if skewed_pairs else None
            df = _with_totals(
                df, _ACCOUNT_PAIR_KEY, {"partner_n": count("*")}, skewed_pair_rows
            )
        else:
            df = df.withColumn("signs", sign_pattern)
            df = _with_totals(
                df, [*account_key, "signs"], {"signing_n": count("*")}, skewed_rows
            )
        df = df.drop("_salt", "signs")
    return df


def _with_salt(
    df: DataFrame, skewed_accounts: SkewedKeys, skewed_pairs: SkewedKeys | None
) -> DataFrame:
    marked = skewed_pairs.mark(df) if skewed_pairs else df.withColumn("_parts", lit(1))
    df = marked.withColumn("_salt", spark_partition_id() % col("_parts")).drop("_parts")
    salt = pmod(F.hash(*_ACCOUNT_PAIR_KEY, "_salt"), "_parts")
    return skewed_accounts.mark(df).withColumn("_salt", salt).drop("_parts")


def _with_leg_features(
    df: DataFrame, spans: DataFrame, salt_cols: list[str], rates: DataFrame, leg: str
) -> DataFrame:
    """Add the leg's ledger account, currency and the log magnitude of its rouble amount."""
    df = join_on(
        df, spans, [f"{leg}account_rk", *salt_cols], "left", within_span("oper_date")
    )
    log_amount = log_magnitude(zero_if_null(f"{leg}amount_rub"))
    enriched = _with_rouble_amount(df, rates, leg).withColumn(f"{leg}size", log_amount)
    return enriched.drop("valid_from", "valid_to", f"{leg}amount_rub")


def _with_rouble_amount(df: DataFrame, rates: DataFrame, leg: str) -> DataFrame:
    amount = convert_amount(col(f"{leg}amount"), col(f"{leg}rate")).alias(
        f"{leg}amount_rub"
    )
    return join_rate(df, rates, "oper_date", leg).select(*df.columns, amount)


def _moment_aggregates(leg: str) -> dict[str, Column]:
    log_amount = col(f"{leg}size")
    return {
        f"{leg}n": count("*"),
        f"{leg}sum": F.sum(log_amount),
        f"{leg}squares": F.sum(log_amount * log_amount),
    }


def _with_totals(
    df: DataFrame,
    key: list[str],
    aggregates: dict[str, Column],
    skewed_rows: DataFrame | None,
) -> DataFrame:
    """Add `aggregates` per `key`. `skewed_rows` must contain all rows of the few salted keys."""
    window = Window.partitionBy(key[0], *{"_salt"}.intersection(df.columns), *key[1:])
    df = df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})
    if skewed_rows is None:
        return df
    unsalted_totals = struct(
        *[agg.alias(name) for name, agg in aggregates.items()]
    ).alias("whole")
    df = df.join(
        broadcast(materialize(skewed_rows.groupBy(key).agg(unsalted_totals))),
        key,
        "left",
    )
    return df.withColumns(
        {name: coalesce(f"whole.{name}", name) for name in aggregates}
    ).drop("whole")


def _with_ledger_pair_totals(postings: DataFrame) -> DataFrame:
    """Add aggregates per ledger account pair. A null arrival time is treated as zero delay."""
    ledger_pair = array(*[f"{leg}ledger" for leg in LEG_PREFIXES])
    delay = zero_if_null(datediff(col("received_at").cast("date"), "oper_date"))
    postings = postings.select(
        "*",
        array_join(ledger_pair, " to ", null_replacement="unknown").alias("ledgers"),
        weekday("oper_date").alias("weekday"),
        (signum(delay) * ceil(log2(F.abs(delay) + 1))).cast("int").alias("delay_class"),
    )
    aggregates = {
        leg + name: _moment_aggregates(leg)[leg + name]
        for leg in LEG_PREFIXES
        for name in ("sum", "squares")
    }
    aggregates["n"] = count("*")
    timing_stats, (row_count,) = materialize_with_aggregates(
        postings.groupBy(_TIMING_KEY).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        ),
        count("*"),
    )
    pair_totals = [
        F.sum(name).over(Window.partitionBy("ledgers")).alias(f"route_{name}")
        for name in aggregates
    ]
    timing_stats = materialize(
        timing_stats.select(*_TIMING_KEY, col("n").alias("timing_n"), *pair_totals)
    )
    if row_count <= _MAX_BROADCAST_TIMING_ROWS:
        return postings.join(broadcast(timing_stats), _TIMING_KEY)
    return materialize(skewed_join(postings, timing_stats, _TIMING_KEY))


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add the global `rank`: the row number within a score band plus the rows in higher bands."""
    banded = scored.withColumn("band", floor(col("score") * _BANDS_PER_POINT))
    offset = zero_if_null(
        F.sum("count").over(before(Window.orderBy(desc("band"))))
    ).alias("higher")
    band_offsets = materialize(banded.groupBy("band").count().select("band", offset))
    order = [desc("score"), *ARRIVED_POSTINGS.columns]
    numbered = add_running_totals(banded, ["band"], order, place=lit(1))
    ranked = numbered.join(broadcast(band_offsets), "band", "left")
    return ranked.withColumn("rank", col("higher") + col("place"))


def _amount_surprisal(leg: str) -> Column:
    """Score the log amount under Student's t (4 degrees of freedom), as amounts are heavy-tailed."""
    log_amount = col(f"{leg}size")

    def smoothed_moment(name: str, row_value: Column) -> Column:
        pair_moment = try_divide(
            col(f"route_{leg}{name}") - row_value, col("route_n") - 1
        )
        prior = _PRIOR_POSTINGS * coalesce(pair_moment, row_value)
        return (col(leg + name) - row_value + prior) / (
            col(f"{leg}n") - 1 + _PRIOR_POSTINGS
        )

    mean = smoothed_moment("sum", log_amount)
    variance = greatest(
        smoothed_moment("squares", log_amount * log_amount) - mean * mean,
        lit(_MIN_VARIANCE),
    )
    return 2.5 * log1p((log_amount - mean) ** 2 / variance / 4)


def _rarity_score(count_col: str, among: str) -> Column:
    """Return the leave-one-out negative log frequency, smoothed with a pseudocount of 0.5."""
    return log((col(among) - 0.5) / (col(count_col) - 0.5))
