"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.6 times its size contributes one full copy of every document, plus a sample for
the remaining 0.6. Sampling is stratified by document length with a fixed sample size per stratum, which keeps
the sampled word count close to the target. Within a stratum, inclusion probability is proportional to document
size. Documents are ranked by their random odds divided by their inclusion odds, and the smallest ranks are selected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost.llm.hashing import uniform_hash
from ledgerpost.operators.joins import skew_join, lookup_join
from ledgerpost.operators.windows import build_global_group, overall, running
from ledgerpost.workspace import StagedTable, stage

# Maps (source, index) to a weight. The index is zero-based, with sources sorted by code point and null last.
Weights = Callable[[Column, Column], Column]

_STRATUM_KEYS = ["source", "size_class"]
_CLASSES_PER_DOUBLING = 2
_ADDED_COLUMNS = ("source_size", "target", "copies")


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` to the sorted sources in round-robin order."""
    return lambda _source, index: F.lit(list(weights))[index % len(weights)]


def weights_by_name(weights: Mapping[str, float]) -> Weights:
    """Look up weights by source name. Unlisted sources get no weight."""
    return lambda source, _index: F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(weights.values()))
    )[source]


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of ``volume`` times the corpus size across sources by ``weights``.

    Each source is capped at ``most_copies`` times its own size. Weights are rounded to nine decimal
    places and must be below 100 million. Null and negative weights are treated as 0.
    """

    weights: Weights
    volume: float = 1.0
    most_copies: int = 2
    seed: int = 0


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``docs(doc_id, source, text)``.

    The text is read once and never shuffled. The result depends only on the input rows and the config.
    Handles any number of sources and arbitrary skew between them.

    Null or empty text has size 0 and gets only its source's guaranteed copies; long text is never truncated.
    A null source is treated as a separate source. Random draws are derived from id and size, so rows with
    the same source, id (including null) and size tie and are selected together. Other columns are ignored,
    and empty input returns no rows.
    """
    sized_df = stage(_with_size_class(docs)).rows
    return _with_copies(
        sized_df, _build_sampling_plan(sized_df, config), config.seed
    ).select("doc_id", "source", "size", *_ADDED_COLUMNS)


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each full row by its copy count from ``allocate_copies``."""
    plan = _build_sampling_plan(stage(_with_size_class(docs)).rows, config)
    allocated_df = _with_copies(
        _with_size_class(docs, F.struct("*").alias("row")), plan, config.seed
    )
    return allocated_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each row of ``sources(source, source_size)``.

    Uses water-filling: any budget above a source's cap is redistributed to the others by weight until all
    targets fit. Sources reach their caps in order of words per unit of weight. Excluding a capped source
    raises the words required per unit of weight, while excluding any other lowers it, so the maximum
    of these levels is the final one.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    by_name = build_global_group(
        sources.withColumn("is_last", F.isnull("source")), ["is_last", "source"]
    )
    numbered_df = by_name.with_columns(
        place=running(F.sum, F.lit(1)), all_sizes=overall(F.sum, size)
    ).rows
    # Decimal sums are order-independent, which keeps reruns deterministic.
    decimal_weight = F.greatest(
        config.weights(F.col("source"), F.col("place") - 1), F.lit(0)
    ).cast("decimal(17,9)")
    weighted_df = stage(
        numbered_df.select(
            "source",
            "source_size",
            "place",
            "all_sizes",
            decimal_weight.alias("weight"),
        )
    ).rows

    by_supply = build_global_group(
        weighted_df.where(weight > 0).withColumn("supply", size / weight),
        ["supply", "place"],
    )
    cumulative_df = by_supply.with_columns(
        sizes_so_far=running(F.sum, size),
        weights_so_far=running(F.sum, weight),
        all_weights=overall(F.sum, weight),
    ).rows
    remaining_budget = float(config.volume) * F.col(
        "all_sizes"
    ) - config.most_copies * (F.col("sizes_so_far") - size)
    weights_after = F.col("all_weights").cast("double") - F.col("weights_so_far").cast(
        "double"
    )
    level = (
        cumulative_df.agg(F.max(remaining_budget / (weights_after + weight))).first()[0]
        or 0.0
    )
    return weighted_df.select(
        "source",
        "source_size",
        F.least(level * weight, config.most_copies * size).alias("target"),
    )


def _with_size_class(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    size_class = F.coalesce(F.floor(_CLASSES_PER_DOUBLING * F.log2("size")), F.lit(-1))
    sized_df = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        word_count("text").alias("size"),
        *extra_cols
    )
    return sized_df.withColumn("size_class", size_class.cast("int"))


def _build_sampling_plan(sized_df: DataFrame, config: MixConfig) -> StagedTable:
    """Compute each stratum's source totals, guaranteed copies (``certain``) and rank threshold (``last_rank``)."""
    aggregates = (
        F.count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    stats = stage(sized_df.groupBy(*_STRATUM_KEYS).agg(*aggregates))
    targets_df = allocate_source_targets(
        stats.rows.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    joined_df = lookup_join(
        stats.rows, stats.narrowed(targets_df).join_side(), ["source"]
    )

    schema = StructType(
        [*joined_df.schema, *StructType.fromDDL("certain int, quota long")]
    ).toNullable()
    probability_per_word = F.try_divide("quota", "words").alias("chance_per_word")
    quotas_df = joined_df.groupBy("source").applyInArrow(_with_quotas, schema)
    strata = stage(quotas_df.select("*", probability_per_word))
    sampled_strata = strata.narrowed(strata.rows.where("quota > 0"))
    ranked_df = skew_join(sized_df, sampled_strata, _STRATUM_KEYS).withColumn(
        "rank", _pareto_rank(config.seed)
    )
    return stage(
        lookup_join(
            strata.rows,
            _compute_rank_thresholds(ranked_df, strata).join_side(),
            _STRATUM_KEYS,
            "left",
        )
    )


def _with_quotas(strata: pa.Table) -> pa.Table:
    """Add the guaranteed copies (``certain``) and sample size (``quota``) to one source's small table of strata.

    Strata are processed in descending document length, and each compensates for earlier rounding error.
    """
    strata = strata.sort_by([("size_class", "descending")])
    remaining_words = strata["source_size"][0].as_py()
    target = round(strata["target"][0].as_py())
    full_copies, words_to_sample = (
        divmod(target, remaining_words) if remaining_words else (0, 0)
    )
    quotas = []
    for num_docs, num_words, sum_squares in zip(
        *(strata[name].to_pylist() for name in ("docs", "words", "squares"))
    ):
        quota = 0
        if num_words and words_to_sample > 0:
            fraction = min(1, words_to_sample / remaining_words)
            # A small sample is fully size-biased; the bias vanishes when every document is selected.
            mean_sampled_size = min(
                sum_squares / num_words, num_words / num_docs / fraction
            )
            quota = (
                round(fraction * num_words / mean_sampled_size)
                if fraction < 1
                else num_docs
            )
            words_to_sample -= min(quota * mean_sampled_size, num_words)
        remaining_words -= num_words
        quotas.append(quota)
    strata = strata.append_column(
        "certain", pa.array([int(full_copies)] * len(quotas), pa.int32())
    )
    return strata.append_column("quota", pa.array(quotas, pa.int64()))


def _pareto_rank(seed: int) -> Column:
    """Return random odds over inclusion odds, mapped monotonically to [0, 1]. Documents with probability 1 rank first."""
    draw = uniform_hash(seed, "doc_id", "size")
    probability = F.least(F.col("size") * F.col("chance_per_word"), F.lit(1 - 1e-9))
    base_rate = F.least(F.col("quota") / F.col("docs"), F.lit(0.5))
    odds_ratio = draw / (1 - draw) / (probability / (1 - probability))
    return odds_ratio / (odds_ratio + (1 - base_rate) / base_rate)


def _compute_rank_thresholds(ranked_df: DataFrame, strata: StagedTable) -> StagedTable:
    """Return the ``quota``-th smallest rank in each stratum.

    For a stratum of n documents, ranks are counted in sqrt(n) buckets and only the bucket that reaches
    the quota is sorted. This scales even when one source holds most of the rows.
    """
    bucketed_df = ranked_df.select(
        *_STRATUM_KEYS,
        "quota",
        "rank",
        F.floor(F.col("rank") * F.sqrt("docs")).alias("slice")
    )
    cutoffs_df = _find_quota_cutoffs(bucketed_df, "slice").selectExpr(
        *_STRATUM_KEYS, "slice", "quota - before AS quota"
    )
    boundary_df = lookup_join(
        bucketed_df.drop("quota"),
        strata.narrowed(cutoffs_df).join_side(),
        [*_STRATUM_KEYS, "slice"],
    )
    return strata.narrowed(
        _find_quota_cutoffs(boundary_df, "rank").selectExpr(
            *_STRATUM_KEYS, "rank AS last_rank"
        )
    )


def _find_quota_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each stratum reaches ``quota`` rows, and the row count ``before`` it."""
    counts_df = df.groupBy(*_STRATUM_KEYS, "quota", order_col).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(order_col)
    ) - F.col("count")
    return counts_df.withColumn("before", preceding_count).where(
        "before < quota AND quota <= before + count"
    )


def _with_copies(sized_df: DataFrame, plan: StagedTable, seed: int) -> DataFrame:
    is_sampled = F.when(
        F.col("quota") > 0, _pareto_rank(seed) <= F.col("last_rank")
    ).otherwise(False)
    joined_df = skew_join(sized_df, plan, _STRATUM_KEYS, spread_by=["doc_id", "size"])
    return joined_df.withColumn("copies", F.col("certain") + is_sampled.cast("int"))
