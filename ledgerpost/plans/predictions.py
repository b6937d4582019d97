"""Models that predict email send failures and invoice payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import (
    classify_address,
    extract_domain,
    normal_address,
)
from ledgerpost.functions.times import days_until
from ledgerpost.operators.balances import is_open, open_invoices
from ledgerpost.operators.changes import get_latest_changes
from ledgerpost.operators.classifier import (
    log_odds,
    probability,
    evaluate_predictions,
    smoothed_rate,
    train,
)
from ledgerpost.operators.joins import skew_join
from ledgerpost.operators.replies import MESSAGE_KEY, sortable_reply_struct
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table, read_tables
from ledgerpost.workspace import stage

# Priors for a domain or account with no history: the first-attempt failure rate, and the
# fraction of invoices past their payment term that are still open.
_PRIOR_FAILURE_RATE = 0.15
_PRIOR_ARREARS_RATE = 0.1

_PAYMENT_TERM_DAYS = 45


def send_failure_risk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict first-attempt failure risk for each message in the run date's month, training on earlier months.

    Features use only the message's address and the outcomes of earlier runs for the same account,
    address and domain. To avoid leakage, the scored month's outcomes are excluded from features and training.
    """
    cutoff = settings.run_date.replace(day=1)
    first_replies = (
        read_table(spark, source, "send_replies")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(sortable_reply_struct()).alias("first"))
    )
    email = F.col("email")
    messages = stage(
        first_replies.select(
            *MESSAGE_KEY,
            normal_address(email).alias("address"),
            extract_domain(email).alias("domain"),
            F.col("first.error").isNotNull().alias("failed"),
        )
    ).rows

    before_cutoff = F.col("run_date") < cutoff
    indicators = {
        "messages": before_cutoff.cast("long"),
        "failures": (before_cutoff & F.col("failed")).cast("long"),
    }
    enriched = _with_prior_run_totals(
        messages.withColumns(indicators), ["cu_id", "email"], "holder"
    )
    for key in ("domain", "address"):
        daily_counts = messages.groupBy(key, "run_date").agg(
            *(F.sum(col).alias(name) for name, col in indicators.items())
        )
        enriched = skew_join(
            enriched,
            stage(_with_prior_run_totals(daily_counts, [key], key)),
            [key, "run_date"],
        )
    domain_rate = smoothed_rate(
        F.col("domain_failures"), F.col("domain_messages"), _PRIOR_FAILURE_RATE, 5
    )
    address_rate = smoothed_rate(
        F.col("address_failures"), F.col("address_messages"), domain_rate, 2
    )
    holder_rate = smoothed_rate(
        F.col("holder_failures"), F.col("holder_messages"), domain_rate, 0.5
    )
    features = {
        "domain_odds": log_odds(domain_rate),
        "address_odds": log_odds(address_rate),
        "holder_share": holder_rate,
        "holder_share_squared": holder_rate * holder_rate,
        "unusable_address": (~classify_address(email).isin("valid", "multiple")).cast(
            "double"
        ),
    }
    examples = enriched.withColumns(features).select(*MESSAGE_KEY, "failed", *features)
    scored = _train_and_score(
        examples, list(features), ~before_cutoff, "failed", "risk", settings
    )
    return scored.select(*MESSAGE_KEY, "failed", "risk")


def _with_prior_run_totals(
    daily_counts: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Replace ``messages`` and ``failures`` with their totals over earlier run dates. Expects one row per key and date."""
    prior_runs_window = (
        Window.partitionBy(*keys)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        f"{prefix}_{name}": F.sum(name).over(prior_runs_window)
        for name in ("messages", "failures")
    }
    return daily_counts.withColumns(sums).drop("messages", "failures")


def payment_likelihood(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict the probability that an open invoice is paid within the period covered by the change feed.

    Features include the invoice's age, partial payment and account arrears as of the run date.
    Invoices whose ID is divisible by ``hold_out_every`` form the holdout set: they are excluded
    from training and are the only ones scored.
    """
    accounts, invoices, changes = read_tables(
        spark, source, "accounts", "inv_head", "inv_changes"
    )
    age = days_until(F.col("inv_date"), settings.run_date)
    past_term = age > _PAYMENT_TERM_DAYS
    account_stats = stage(
        invoices.groupBy("inv_cu_id")
        .agg(
            F.count_if(past_term).alias("past_term"),
            F.count_if(past_term & is_open()).alias("in_arrears"),
        )
        .join(_get_reachability_by_id(accounts), "inv_cu_id", "left")
    )
    payments = get_latest_changes(changes).select(
        "inv_id", F.expr("inv_paid >= inv_total").alias("paid")
    )
    enriched = skew_join(open_invoices(invoices), account_stats, "inv_cu_id").join(
        payments, "inv_id", "left"
    )

    log_age = F.log1p(F.greatest(age, F.lit(0)) / _PAYMENT_TERM_DAYS)
    arrears_rate = smoothed_rate(
        F.col("in_arrears"), F.col("past_term"), _PRIOR_ARREARS_RATE, 5
    )
    features = {
        "log_age": log_age,
        "log_age_squared": log_age * log_age,
        "undated": age.isNull().cast("double"),
        "part_paid": (F.col("inv_paid") > 0).cast("double"),
        "log_total": F.log1p(F.abs("inv_total")),
        "arrears": arrears_rate,
        "arrears_odds": log_odds(arrears_rate),
        "has_valid_address": F.coalesce("reachable", F.lit(False)).cast("double"),
    }
    examples = (
        enriched.withColumns(features)
        .select("inv_id", "paid", *features)
        .fillna({"paid": False})
    )
    is_holdout = F.col("inv_id") % hold_out_every == 0
    scored = _train_and_score(
        examples, list(features), is_holdout, "paid", "probability", settings
    )
    return scored.select("inv_id", "paid", "probability")


def _get_reachability_by_id(accounts: DataFrame) -> DataFrame:
    is_valid = classify_address(F.col("email")) == "valid"
    return accounts.groupBy(F.col("cu_id").alias("inv_cu_id")).agg(
        F.bool_or(is_valid).alias("reachable")
    )


def _train_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    is_holdout: Column,
    label_col: str,
    score_col: str,
    settings: Settings,
) -> DataFrame:
    """Train on the non-holdout rows, save the model, score the holdout set and write an evaluation report."""
    outputs = Outputs.of(examples.sparkSession, settings)
    examples = stage(examples).rows
    training = examples.where(~is_holdout)
    model, folder = None, None
    if not training.isEmpty():
        model = train(training, feature_cols, label_col)
        folder = outputs.new_model_folder(label_col)
        model.save(folder)
    scored = examples.where(is_holdout).withColumn(score_col, probability(model))
    report = evaluate_predictions(scored, label_col, score_col).withColumn(
        "model", F.lit(folder).cast("string")
    )
    outputs.report(f"{label_col}_model_quality").replace(report)
    return scored
