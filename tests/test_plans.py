"""Tests for the query plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerpost.jobs import JOBS
from ledgerpost.operators.joins import lookup_join
from ledgerpost.session import configured
from ledgerpost.sources import Catalog, read_table
from tests.support import make_log_line, get_physical_plan, values

# Disable auto-broadcast, treat partitions of a few KB as skewed, and split them only if no extra shuffle is needed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def test_repeat_sends_uses_one_shuffle_and_one_sort(spark, sample_tables):
    plan = get_executed_plan(JOBS["repeat_sends"](spark, sample_tables))
    assert (
        plan.count("Exchange") == 1
        and plan.count("Sort [") == 1
        and "Aggregate" not in plan
    )


@pytest.mark.parametrize("copies", [1, 1000])
def test_repeat_sends_excludes_hot_keys_from_window(spark, tables, copies):
    # Synthetic log lines: account 1 is the hot key.
    hot_key_lines = [
        make_log_line(line_no, "Email sent to a for cu_id 1")
        for line_no in range(2000 // copies)
    ]
    normal_lines = [
        make_log_line(line_no, "Email sent to a for cu_id 2")
        for line_no in (2000, 2001)
    ]
    with configured(spark, {"spark.ledgerpost.groupRows": "1000"}):
        repeats_df = JOBS["repeat_sends"](
            spark, tables.add(mail_log=hot_key_lines * copies + normal_lines)
        )
    assert re.search(
        "Window.*LeftAnti.*HashAggregate.*LeftSemi",
        get_physical_plan(repeats_df),
        re.DOTALL,
    )
    assert values(repeats_df, "account", "sends") == [
        ("1", len(hot_key_lines)),
        ("2", 2),
    ]


def test_first_accounts_avoids_global_sort(spark, sample_tables):
    plan = get_physical_plan(JOBS["first_accounts_by_number"](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "accounts_with_statement",
        "statement_match_any_case",
        "unclaimed_statements",
        "group_mail_coverage",
    ],
)
def test_file_lookups_prune_content_column(spark, sample_tables, name):
    assert "content" not in get_physical_plan(JOBS[name](spark, sample_tables))


@pytest.mark.parametrize("name", ["proofreading_sample", "orphan_invoices"])
def test_invoices_are_scanned_once(cramped, sample_tables, name):
    plan = get_executed_plan(JOBS[name](cramped, sample_tables))
    assert len(re.findall(r"FileScan parquet \[inv_", plan)) == 1


def test_file_join_broadcasts_rows_only_below_size_threshold(spark, cramped, office):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_plan = get_physical_plan(JOBS["attachment_previews"](spark, office))
    shuffle_plan = get_physical_plan(JOBS["attachment_previews"](cramped, office))
    assert (
        "BuildLeft" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
        and "Python" not in broadcast_plan
    )
    assert "Broadcast" not in shuffle_plan


def test_file_join_avoids_sort_and_does_not_shuffle_bucketed_files(spark, office):
    read_table(spark, office, "statement_files").write.bucketBy(8, "path").saveAsTable(
        "bucketed_files"
    )
    bucketed_source = {
        "*": office,
        "statement_files": Catalog({"statement_files": "bucketed_files"}),
    }
    with configured(
        spark,
        {"spark.ledgerpost.broadcastBytes": "500", "spark.sql.shuffle.partitions": "8"},
    ):
        plans = [
            get_physical_plan(JOBS["attachment_previews"](spark, source))
            for source in (office, bucketed_source)
        ]
    assert all("ShuffledHashJoin" in plan and "Sort" not in plan for plan in plans)
    assert [plan.count("Exchange") for plan in plans] == [2, 1]


@pytest.mark.parametrize("name", ["stale_statements"])
def test_invoice_join_uses_broadcast_or_falls_back_to_salting(
    spark, cramped, awkward_tables, name
):
    broadcast_plan, salted_plan = (
        get_physical_plan(JOBS[name](session, awkward_tables))
        for session in (spark, cramped)
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan and "SortMergeJoin" not in broadcast_plan
    )
    assert "Broadcast" not in salted_plan and re.search(
        r"hashpartitioning.*_salt", salted_plan
    )


def test_lookup_join_allows_skew_optimization_with_aggregated_lookup_table(spark):
    skewed_df = spark.range(0, 9000, numPartitions=4).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )
