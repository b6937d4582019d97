"""Jobs with no SQL equivalent are validated against brute force, error bounds or holdout accuracy."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerpost.definitions import load_sql_definition, expand_sql_references
from ledgerpost.plans.deliveries import (
    distinct_recipients,
    estimate_distinct_recipients,
)
from ledgerpost.plans.predictions import payment_likelihood, send_failure_risk
from ledgerpost.sources import read_table
from tests.support import (
    account,
    area_under_roc,
    find_connected_sets,
    invoice,
    make_reply,
    run_sql,
    values,
)

MAY = date(2025, 5, 1)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_tuples(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, expand_sql_references(sql)).to_pylist()
    ]


def payers_by_brute_force(data_dir):
    balances = dict(
        query_tuples(data_dir, "SELECT cu_id, open_amount FROM {{open_totals}}")
    )
    edges = []
    for cu_id, email in query_tuples(
        data_dir, "SELECT cu_id, coalesce(email, '') FROM accounts"
    ):
        addresses = [
            part.strip(" ").lower()
            for part in email.replace(";", ",").split(",")
            if "@" in part
        ]
        edges.append([("id", cu_id), *(("address", address) for address in addresses)])
    for component in find_connected_sets(edges):
        ids = [value for node_type, value in component if node_type == "id"]
        total = sum(balances.get(cu_id, 0) for cu_id in ids)
        yield from (
            (cu_id, min(ids), len(ids), balances.get(cu_id, 0), total) for cu_id in ids
        )


def test_distinct_recipient_estimates_are_within_tolerance(
    spark, folder, settings, outputs
):
    deliveries = query_tuples(
        folder,
        """SELECT date_trunc('month', logged_at)::DATE, lower(trim(email, ' ')) AS address
        FROM (SELECT logged_at, email FROM {{log_records}} WHERE kind = 'sent'
              UNION SELECT replied_at, email FROM send_replies WHERE error IS NULL)
        WHERE address NOT IN ('', 'trial@acme.example')""",
    )

    def approx_recipient_count(start, end):
        return pytest.approx(
            len({address for month, address in deliveries if start <= month <= end}),
            rel=0.05,
            abs=2,
        )

    months = sorted({month for month, _ in deliveries})
    estimates = values(
        distinct_recipients(spark, folder, settings),
        "month",
        "recipients",
        "recipients_to_date",
    )
    assert estimates == [
        (
            month,
            approx_recipient_count(month, month),
            approx_recipient_count(date.min, month),
        )
        for month in months
    ]
    assert estimate_distinct_recipients(
        outputs, date(2024, 3, 1), MAY
    ) == approx_recipient_count(date(2024, 3, 1), MAY)


def test_failure_risk_auc_meets_historical_failure_rate_baseline(
    spark, large_tables, settings, outputs
):
    failure_history = defaultdict(list)
    for row in run_sql(large_tables, load_sql_definition("message_states")).to_pylist():
        if row["run_date"] < MAY:
            failure_history[row["cu_id"], row["email"]].append(
                row["first_error"] is not None
            )
    failure_rates = {
        holder: sum(failed) / len(failed) for holder, failed in failure_history.items()
    }
    overall_rate = sum(map(sum, failure_history.values())) / sum(
        map(len, failure_history.values())
    )

    rows = send_failure_risk(spark, large_tables, settings).collect()

    model_auc = area_under_roc([(row.failed, row.risk) for row in rows])
    assert (
        model_auc
        >= area_under_roc(
            [
                (row.failed, failure_rates.get((row.cu_id, row.email), overall_rate))
                for row in rows
            ]
        )
        - 0.03
    )
    report = outputs.report("failed_model_quality").read().first()
    assert report.area_under_roc == pytest.approx(model_auc, rel=1e-12)
    assert "holder_share" in PipelineModel.load(report.model).stages[0].getInputCols()


def test_payment_likelihood_auc_meets_invoice_age_baseline(spark, large_tables):
    invoice_dates = dict(
        query_tuples(
            large_tables,
            "SELECT inv_id, inv_date FROM {{open_invoices}} WHERE inv_id % 5 = 0",
        )
    )

    rows = payment_likelihood(spark, large_tables).collect()

    assert sorted(row.inv_id for row in rows) == sorted(invoice_dates)
    baseline_auc = area_under_roc(
        [(row.paid, invoice_dates[row.inv_id] or datetime.min) for row in rows]
    )
    assert (
        area_under_roc([(row.paid, row.probability) for row in rows])
        >= baseline_auc - 0.01
    )
    assert abs(sum(row.probability - row.paid for row in rows)) <= 0.08 * len(rows)


def test_failure_risk_has_no_label_leakage(spark, awkward_tables):
    flipped_error = F.expr(
        f"CASE WHEN run_date < DATE '{MAY}' THEN error WHEN error IS NULL THEN 'fault' END"
    )
    replies_df = read_table(spark, awkward_tables, "send_replies").withColumn(
        "error", flipped_error
    )
    columns = ("run_date", "cu_id", "email", "failed", "risk")
    original, perturbed = (
        values(send_failure_risk(spark, source), *columns)
        for source in (awkward_tables, {"send_replies": replies_df})
    )

    labels_sql = (
        "SELECT run_date, cu_id, email, first_error IS NOT NULL FROM {{message_states}}"
    )
    assert [row[:4] for row in original] == sorted(
        row for row in query_tuples(awkward_tables, labels_sql) if row[0] >= MAY
    )
    assert perturbed == [
        (*row[:3], not row[3], pytest.approx(row[4])) for row in original
    ]


def test_payment_likelihood_has_no_label_leakage(spark, awkward_tables):
    changes_df = read_table(spark, awkward_tables, "inv_changes")
    sources = (
        awkward_tables,
        {"*": awkward_tables, "inv_changes": changes_df.where("inv_id % 5 != 0")},
    )
    original, perturbed = (
        values(payment_likelihood(spark, source), "inv_id", "paid", "probability")
        for source in sources
    )

    labels_sql = """SELECT inv_id, coalesce(last_change_id IS NOT NULL AND later.inv_paid >= later.inv_total, false)
        FROM {{open_invoices}} LEFT JOIN {{changed_invoices}} AS later USING (inv_id) WHERE inv_id % 5 = 0"""
    assert [row[:2] for row in original] == sorted(
        query_tuples(awkward_tables, labels_sql)
    )
    assert perturbed == [
        (inv_id, False, pytest.approx(probability))
        for inv_id, _, probability in original
    ]


def test_models_predict_even_odds_without_training_data(spark, tables):
    data_dir = tables.add(
        inv_head=[invoice("7", inv_id=5)], send_replies=[make_reply(1, "7")]
    )
    assert values(payment_likelihood(spark, data_dir), "probability") == [0.5]
    assert values(send_failure_risk(spark, data_dir), "risk") == [0.5]


def test_model_trains_on_single_class(spark, tables):
    data_dir = tables.add(
        inv_head=[invoice("7", inv_id=4), invoice("7", inv_id=5, inv_total=Decimal(99))]
    )
    (probability,) = values(payment_likelihood(spark, data_dir), "probability")
    assert 0 <= probability < 0.5
