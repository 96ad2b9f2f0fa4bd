"""Per-day revenue, payment and profile metrics.

Every metric is a grouped aggregate over the batch rows, keyed by ``by``
(``("ds",)`` by default; ``()`` treats the input as one batch). Spark
combines partial aggregates in each task before the shuffle, so a day
holding a large share of the rows costs no more than any other.

Conventions, shared by every figure:

* an amount is missing when NULL or NaN; sums and means skip it;
* sums lose no amount, and are exact for amounts of up to twelve decimals below 10^18;
* R1/R2 round like Python's ``round`` (see :mod:`ledgerflow.functions.rounding`);
* rates divide first, in double arithmetic, then multiply by 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    above,
    exact_amount,
    exact_mean,
    is_missing,
    other_amount,
    present_amount,
    round_exact,
    taxed_amount,
    total,
    total_amount,
)
from ledgerflow import constants as C
from ledgerflow.constants import ACCEPTED_STATUSES
from ledgerflow.operators.enrich import is_accepted
from ledgerflow.schemas import TRANSACTION_FIELDS

BY_DAY = ("ds",)


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def percent(part: Column, whole: Column, digits: int) -> Column:
    """R(part / whole × 100), 0.0 when ``whole`` is 0 or NULL."""
    return F.coalesce(round_exact(F.try_divide(part, whole) * F.lit(100.0), digits), F.lit(0.0))


def _revenue(amount_sum: Column) -> Column:
    """R2 of a sum of amounts; 0.0 when there was nothing to sum."""
    return round_exact(F.coalesce(amount_sum, F.lit(0.0)), 2)


def _success() -> Column:
    return F.coalesce(F.col("statut") == F.lit(C.SUCCESS), F.lit(False))


def batch_counts(rows: DataFrame, threshold: float = C.HIGH_VALUE_ABOVE, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Rows and high-value rows (amount strictly above ``threshold``) per day."""
    return rows.groupBy(*by).agg(
        _count().alias("rows"),
        _count(above("montant", threshold)).alias("high_value_rows"),
    )


def total_revenue(rows: DataFrame, by: Sequence[str] = BY_DAY) -> DataFrame:
    """R2 of the exact sum of present amounts, every status included; 0.0 if none."""
    return rows.groupBy(*by).agg(_revenue(total_amount("montant")).alias("total_revenue"))


def average_amount(rows: DataFrame, by: Sequence[str] = BY_DAY) -> DataFrame:
    """R2 of the exact mean of present amounts; NULL when there are none."""
    return rows.groupBy(*by).agg(
        round_exact(
            exact_mean(
                F.sum(exact_amount("montant")), F.sum(other_amount("montant")), F.count(present_amount("montant"))
            ),
            2,
        ).alias("avg_montant")
    )


def success_rate(rows: DataFrame, digits: int = 1, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Share of rows whose status is exactly SUCCESS, in percent, ``digits`` decimals."""
    return rows.groupBy(*by).agg(percent(_count(_success()), _count(), digits).alias("success_rate_pct"))


def anomaly_rate(rows: DataFrame, threshold: float = C.ANOMALY_ABOVE, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Count of amounts strictly above ``threshold`` and their R2 share of all rows."""
    anomalies = _count(above("montant", threshold))
    return rows.groupBy(*by).agg(
        anomalies.alias("anomaly_count"),
        percent(anomalies, _count(), 2).alias("anomaly_rate_pct"),
    )


def method_grain(rows: DataFrame, by: Sequence[str] = BY_DAY, method: str = "methode_paiement") -> DataFrame:
    """Additive measures per (day, method): the one scan behind the summaries.

    Rolling these up per day gives the day's totals; ranking them gives the
    top method. Partial aggregation keeps the shuffle to one small row per
    (task, day, method).
    """
    return rows.groupBy(*by, method).agg(
        _count().alias("_rows"),
        F.count(present_amount("montant")).alias("_amounts"),
        F.sum(exact_amount("montant")).alias("_amount_sum"),
        F.sum(other_amount("montant")).alias("_other_sum"),
        _count(_success()).alias("_successes"),
        F.min("event_timestamp").alias("_first_time"),
    )


def _top_of(method: str) -> Column:
    """Most frequent non-NULL method: most rows, then earliest first time, then text."""
    m = F.col(method)
    rank = F.when(
        m.isNotNull(),
        F.struct(
            (-F.col("_rows")).alias("n"),
            F.col("_first_time").isNull().alias("no_time"),
            F.col("_first_time").alias("t"),
            m.alias("m"),
        ),
    )
    return F.min_by(F.struct(m.alias("method"), F.col("_rows").alias("rows")), rank)


def top_payment_method(rows: DataFrame, by: Sequence[str] = BY_DAY, method: str = "methode_paiement") -> DataFrame:
    """Most used non-NULL payment method per day and its row count.

    Methods are compared as exact text. Ties go to the method seen first
    (smallest event time text; none sorts last), then to the smallest text.
    A day with only NULL methods gives NULL and 0.
    """
    top = method_grain(rows, by, method).groupBy(*by).agg(_top_of(method).alias("_top"))
    return top.select(
        *by,
        F.col("_top.method").alias("top_payment_method"),
        F.coalesce(F.col("_top.rows"), F.lit(0)).cast("long").alias("method_rows"),
    )


def load_summary(rows: DataFrame, by: Sequence[str] = BY_DAY, method: str = "methode_paiement") -> DataFrame:
    """Revenue, average amount, success rate (R1), top method and count per day.

    One scan of the rows: measures per (day, method), rolled up per day.
    """
    return summary_of_grain(method_grain(rows, by, method), by, method)


def merge_grain(grain: DataFrame, by: Sequence[str] = (), method: str = "methode_paiement") -> DataFrame:
    """Measures of :func:`method_grain`, added up to fewer groups."""
    sums = ("_rows", "_amounts", "_amount_sum", "_other_sum", "_successes")
    return grain.groupBy(*by, method).agg(*(F.sum(c).alias(c) for c in sums), F.min("_first_time").alias("_first_time"))


def summary_of_grain(grain: DataFrame, by: Sequence[str] = BY_DAY, method: str = "methode_paiement") -> DataFrame:
    """The load summary from the measures of :func:`method_grain`."""
    rolled = grain.groupBy(*by).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_amounts").alias("_amounts"),
        F.sum("_amount_sum").alias("_amount_sum"),
        F.sum("_other_sum").alias("_other_sum"),
        F.sum("_successes").alias("_successes"),
        _top_of(method).alias("_top"),
    )
    return rolled.select(
        *by,
        _revenue(total(F.col("_amount_sum"), F.col("_other_sum"))).alias("total_revenue"),
        round_exact(exact_mean(F.col("_amount_sum"), F.col("_other_sum"), F.col("_amounts")), 2).alias("avg_montant"),
        percent(F.col("_successes"), F.col("_rows"), 1).alias("success_rate_pct"),
        F.col("_top.method").alias("top_payment_method"),
        F.col("_rows").cast("long").alias("total_transactions"),
    )


def overall_summary(rows: DataFrame, method: str = "methode_paiement") -> DataFrame:
    """The load summary over the whole table at once, as one row."""
    return load_summary(rows, by=(), method=method)


def quality_report(
    rows: DataFrame,
    days: DataFrame | None = None,
    anomaly_threshold: float = C.ANOMALY_ABOVE,
    by: Sequence[str] = BY_DAY,
) -> DataFrame:
    """Per-day quality profile.

    ``total_rows``, ``null_pct`` (missing amounts, R2 %), ``anomaly_count``
    (amounts above ``anomaly_threshold``), ``anomaly_rate_pct`` (R2),
    ``success_rate_pct`` (R2) and ``avg_montant`` (R2 mean, NULL if none).
    With ``days``, every listed day gets a row; a day without rows has zero
    counts and rates and a NULL mean.
    """
    measures = rows.groupBy(*by).agg(
        _count().alias("total_rows"),
        _count(is_missing("montant")).alias("_missing"),
        _count(above("montant", anomaly_threshold)).alias("anomaly_count"),
        _count(_success()).alias("_successes"),
        F.sum(exact_amount("montant")).alias("_amount_sum"),
        F.sum(other_amount("montant")).alias("_other_sum"),
        F.count(present_amount("montant")).alias("_amounts"),
    )
    if days is not None:
        measures = days.join(measures, on=list(by), how="left")
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    return measures.select(
        *by,
        total.alias("total_rows"),
        percent(F.col("_missing"), total, 2).alias("null_pct"),
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
        percent(F.col("anomaly_count"), total, 2).alias("anomaly_rate_pct"),
        percent(F.col("_successes"), total, 2).alias("success_rate_pct"),
        round_exact(exact_mean(F.col("_amount_sum"), F.col("_other_sum"), F.col("_amounts")), 2).alias("avg_montant"),
    )


def distinct_invalid_values(
    rows: DataFrame,
    col: str = "statut",
    allowed: Sequence[str] = ACCEPTED_STATUSES,
    by: Sequence[str] = BY_DAY,
) -> DataFrame:
    """Each day's distinct values outside ``allowed`` (NULL its own value) with row counts."""
    return (
        rows.where(~is_accepted(col, allowed))
        .groupBy(*by, col)
        .agg(_count().alias("rows"))
    )


def breakdown(rows: DataFrame, col: str, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Rows and R2 revenue per day and exact value of ``col`` (NULL its own group)."""
    return rows.groupBy(*by, col).agg(
        _count().alias("rows"),
        _revenue(total_amount("montant")).alias("revenue"),
    )


def daily_tax_totals(rows: DataFrame, factor: float = C.TAX_FACTOR, by: Sequence[str] = BY_DAY) -> DataFrame:
    """R2 revenue before tax and R2 revenue after tax (summing per-row taxed cents)."""
    taxed = taxed_amount(present_amount("montant"), factor)
    return rows.groupBy(*by).agg(
        _revenue(total_amount("montant")).alias("revenue_ht"),
        _revenue(total_amount(taxed)).alias("revenue_ttc"),
    )


def per_user_totals(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """Per customer: transactions, R2 revenue, successful payments, first and last day."""
    return (
        rows.where(F.col(user).isNotNull())
        .groupBy(user)
        .agg(
            _count().alias("transactions"),
            _revenue(total_amount("montant")).alias("revenue"),
            _count(_success()).alias("success_rows"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )


def column_null_profile(rows: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Missing values per day and column (NaN counts as missing for the amount).

    One aggregate computes every column's count; ``stack`` then turns the
    counts into one row per (day, column).
    """
    def missing(name: str) -> Column:
        return is_missing(name) if name == "montant" else F.col(name).isNull()

    counts = rows.groupBy(*by).agg(
        _count().alias("_rows"),
        *[_count(missing(name)).alias(f"_m_{name}") for name in columns],
    )
    pairs = ", ".join(f"'{name}', `_m_{name}`" for name in columns)
    long = counts.select(*by, "_rows", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, missing)"))
    return long.select(
        *by,
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        percent(F.col("missing"), F.col("_rows"), 2).alias("missing_pct"),
    )


def daily_distinct_users(rows: DataFrame, user: str = "user_id", by: Sequence[str] = BY_DAY) -> DataFrame:
    """Rows and exact number of different non-NULL customers per day.

    Customers are made distinct per (day, customer) first, so a large day spreads over tasks.
    """
    per_user = rows.groupBy(*by, user).agg(_count().alias("_rows"))
    return per_user.groupBy(*by).agg(F.sum("_rows").alias("rows"), F.count(user).alias("distinct_users"))


def approx_daily_distinct_users(rows: DataFrame, lg_config_k: int = 16, user: str = "user_id", by: Sequence[str] = BY_DAY) -> DataFrame:
    """Exact row count and an HLL sketch estimate of distinct customers per day.

    Each task builds a compact HyperLogLog sketch per day (``hll_sketch_agg``,
    2^``lg_config_k`` buckets: about 0.4% standard error at 16, exact for
    small days) and sketches merge across tasks, so the cost does not grow
    with a day's size. The sketches could equally be stored and merged
    later (``hll_union_agg``) for weekly or monthly counts.
    """
    return rows.groupBy(*by).agg(
        _count().alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).cast("double").alias("approx_users"),
    )


def amount_quantiles_daily(
    rows: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    by: Sequence[str] = BY_DAY,
) -> DataFrame:
    """Exact count of present amounts and approximate quantiles per day.

    Every day with rows gets a row; its quantiles are NULL when none of its
    amounts is present.
    ``percentile_approx`` keeps a mergeable summary per day whose rank error
    is at most n / ``accuracy``; each result is an amount of that day.
    """
    amount = present_amount("montant")
    q = rows.groupBy(*by).agg(
        F.count(amount).alias("n"),
        F.percentile_approx(amount, list(quantiles), accuracy).alias("_q"),
    )
    names = ["p" + f"{x * 100:g}".replace(".", "_") for x in quantiles]
    return q.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def failure_rate_by_method(rows: DataFrame, method: str = "methode_paiement", by: Sequence[str] = BY_DAY) -> DataFrame:
    """Per day and payment method (exact text, NULL its own group): rows, failed rows, R2 failure %.

    A failed row has status exactly 'FAILED'; invalid statuses count as rows
    but not as failures. Rising rates point at a failing payment provider.
    """
    failed = _count(F.coalesce(F.col("statut") == F.lit(C.FAILED), F.lit(False)))
    return rows.groupBy(*by, method).agg(
        _count().alias("rows"),
        failed.alias("failed_rows"),
        percent(failed, _count(), 2).alias("failure_rate_pct"),
    )


def hourly_volume(rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per UTC hour of ``time_col``: rows, R2 revenue of present amounts and successful rows.

    Uses a one-hour tumbling ``window``, which works on batch input and, with
    a watermark, on streaming input alike. Rows with a NULL time are left out.
    """
    hour = F.window(F.col(time_col), "1 hour")
    return (
        rows.where(F.col(time_col).isNotNull())
        .groupBy(hour.alias("_hour"))
        .agg(
            _count().alias("rows"),
            _revenue(total_amount("montant")).alias("revenue"),
            _count(_success()).alias("success_rows"),
        )
        .select(
            F.col("_hour.start").alias("hour_start"),
            F.col("_hour.end").alias("hour_end"),
            "rows",
            "revenue",
            "success_rows",
        )
    )
