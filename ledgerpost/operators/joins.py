"""Join strategies for skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.session import (
    get_broadcast_threshold,
    get_fan_out_row_limit,
    get_group_row_limit,
    get_salt_count,
)
from ledgerpost.workspace import StagedTable, stage

# Expected number of sampled rows for a key at the hot-key threshold.
_EXPECTED_SAMPLE_HITS = 100

# Spark's bitmap size, and the keys per bitmap that give a false positive rate of about 1 in 16.
_PAGE_BYTES = 4096
_KEYS_PER_PAGE = 2048


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a table with few rows per key, leaving skew to adaptive query execution (AQE).

    AQE splits a hot key across tasks only if the operators before and after the join do not rely on
    its partitioning, as a ``groupBy`` on the same key would. A null-safe join never shares its partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key is in ``lookup_df``. Both sides may be skewed."""
    existing_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, existing_keys, [key], "left").fillna({flag_col: False})


def skew_join(
    df: DataFrame,
    lookup_table: StagedTable,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``lookup_join``, for a very large and arbitrarily skewed ``df``, such as the invoices.

    If its measured size is small, ``lookup_table`` is broadcast to avoid shuffling ``df``. Otherwise an
    extra scan of ``df`` finds its hot keys, which are salted regardless of the session configuration.
    The salt is a hash of the ``spread_by`` columns (all by default), which should uniquely identify a row.
    """
    keys = [on] if isinstance(on, str) else on
    if not lookup_table.is_small:
        hot_keys = find_hot_keys(df, keys, get_group_row_limit(df.sparkSession))
        if hot_keys.count:
            salted, replicated = _salt_hot_keys(
                df, lookup_table.rows, keys, hot_keys, spread_by
            )
            return lookup_join(
                salted,
                replicated.hint(lookup_table.shuffled_join),
                [*keys, "_salt"],
                how,
            ).drop("_salt")
    return lookup_join(df, lookup_table.join_side(), keys, how)


def fan_out_join(wide_df: DataFrame, narrow_table: StagedTable, key: str) -> DataFrame:
    """Join wide rows, one per key, to the distinct narrow rows that reference them.

    A small ``narrow_table`` is broadcast to avoid shuffling ``wide_df``. A large one needs a single shuffle:
    most unmatched wide rows are filtered out first, and ``wide_df`` skips it if bucketed by the join key.
    Keys with too many narrow rows for one task are salted; AQE would miss this skew because
    only the join output is large.
    """
    limit = get_fan_out_row_limit(wide_df.sparkSession)
    if narrow_table.count > limit:
        hot_keys = find_hot_keys(narrow_table.rows, [key], limit)
        if hot_keys.count:
            salted, replicated = _salt_hot_keys(
                narrow_table.rows,
                prefilter_by_bitmap(wide_df, narrow_table, key),
                [key],
                hot_keys,
            )
            return (
                salted.hint(narrow_table.shuffled_join)
                .join(replicated, [key, "_salt"])
                .drop("_salt")
            )
    return narrow_table.join_side().join(
        (
            wide_df
            if narrow_table.is_small
            else prefilter_by_bitmap(wide_df, narrow_table, key)
        ),
        key,
    )


def prefilter_by_bitmap(df: DataFrame, key_table: StagedTable, key: str) -> DataFrame:
    """Keep the rows whose key is in ``key_table``, plus some false positives, without shuffling ``df``.

    Each key in ``key_table`` sets one bit in a broadcast bitmap, whose size is capped at the broadcast threshold.
    """
    num_pages = min(
        ceil(key_table.count / _KEYS_PER_PAGE),
        get_broadcast_threshold(df.sparkSession) // _PAGE_BYTES,
    )
    if not num_pages:
        return df
    page = F.pmod(F.xxhash64(key), num_pages)
    bit = F.pmod(F.hash(key), 8 * _PAGE_BYTES)
    bitmap = key_table.rows.groupBy(page.alias("_page")).agg(
        F.bitmap_construct_agg(bit).alias("_bits")
    )
    byte = F.conv(
        F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return df.join(
        F.broadcast(bitmap),
        (page == F.col("_page")) & (F.getbit(byte, bit % 8) == 1),
        "left_semi",
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> StagedTable:
    """Return the keys that may have more than ``limit`` rows, each with its number of salt buckets as ``_shares``.

    Counts are estimated from a small random sample. Sampling error affects only partitioning, never the result.
    """
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / limit)
    num_salts = F.ceil(F.count("*") / (fraction * limit / 2)).alias("_shares")
    return stage(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts)
        .where("_shares > 1")
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: StagedTable,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching ``lookup_df`` rows for every salt value."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys.join_side(), keys, "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    num_salts = F.least(
        F.coalesce("_shares", F.lit(1)), F.lit(get_salt_count(skewed_df.sparkSession))
    )
    row_salt = F.pmod(F.xxhash64(*(spread_by or skewed_df.columns)), num_salts)
    return add_salt(skewed_df, row_salt), add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
