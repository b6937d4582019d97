"""Detect malformed, misspelled and undeliverable email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import (
    classify_address,
    extract_domain,
    normal_address,
)
from ledgerpost.operators.joins import skew_join
from ledgerpost.operators.replies import get_suppressed_addresses
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table
from ledgerpost.workspace import stage


def address_validation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each account's address, normalize the valid ones and report the rest for correction."""
    email = F.col("email")
    is_valid = F.col("verdict") == "valid"
    classified = (
        read_table(spark, source, "accounts")
        .select("cu_id", "email")
        .distinct()
        .withColumn("verdict", classify_address(email))
        .withColumn("clean_email", F.when(is_valid, normal_address(email)))
    )
    Outputs.of(spark, settings).report("addresses_to_correct").replace(
        classified.where(~is_valid)
    )
    return classified


def address_domain_typos(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    common: int = 10,
    ratio: int = 5
) -> DataFrame:
    """Suggest corrections for addresses whose domain is at edit distance 1 from a much more common domain.

    Only the top ``common`` domains by account count are suggested, and only if they have at
    least ``ratio`` times as many accounts as the suspected typo.
    """
    accounts = read_table(spark, source, "accounts").where(
        F.col("email").rlike(r"\A[^@]*+@[^@]*+\z")
    )
    addresses = accounts.select(
        "cu_id", "email", extract_domain(F.col("email")).alias("domain")
    )
    domain_counts = stage(
        addresses.groupBy("domain").agg(
            F.count_distinct("cu_id").alias("domain_accounts")
        )
    ).rows
    top_domains = dict(
        domain_counts.orderBy(F.desc("domain_accounts"), "domain").take(common)
    )

    domain = F.col("domain")
    account_count = F.col("domain_accounts")
    suggestions = [
        F.when(
            (account_count * ratio <= top_count)
            & (F.levenshtein(domain, F.lit(top_domain), 1) == 1),
            F.struct(
                F.lit(top_domain).alias("suggested_domain"),
                F.lit(top_count).cast("long").alias("suggested_accounts"),
            ),
        )
        for top_domain, top_count in top_domains.items()
    ]
    no_suggestion = F.lit(None).cast(
        "struct<suggested_domain: string, suggested_accounts: bigint>"
    )
    typos = domain_counts.where(~domain.isin(list(top_domains))).withColumn(
        "offer", F.coalesce(*suggestions, no_suggestion)
    )
    corrections = stage(
        typos.where(F.col("offer").isNotNull()).select(
            "domain", "domain_accounts", "offer.*"
        )
    )
    return (
        skew_join(addresses, corrections, "domain")
        .drop("domain")
        .distinct()
        .withColumn("domain", extract_domain(F.col("email")))
        .select(
            "cu_id",
            "email",
            "domain",
            "suggested_domain",
            "domain_accounts",
            "suggested_accounts",
        )
    )


def address_suppression_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, *, runs: int = 2
) -> DataFrame:
    """Return addresses with permanent failures in at least ``runs`` runs since their last accepted email."""
    return get_suppressed_addresses(read_table(spark, source, "send_replies"), runs)
