"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

PartEnum guarantees that any two similar documents share a bucket. Buckets can be huge, so their pairs are
never enumerated. Identical shingle sets are deduplicated, and each is first compared with two likely matches,
which links most near duplicates. Buckets with a single component are then pruned, as are documents that share
too few shingles with other components. Each further pass compares a growing number of pivots with the rest of
their bucket and removes them, until no buckets remain. The result is the connected components of all edges.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.llm.batches import limit_arrow_batch_size
from ledgerpost.llm.hashing import uniform_hash
from ledgerpost.llm.part_enum import PartEnum, find_candidates
from ledgerpost.llm.set_tiles import meets_jaccard_threshold, links_to_pivots
from ledgerpost.llm.shingles import shingle_sets
from ledgerpost.operators.components import connected_components, relabel
from ledgerpost.operators.joins import skew_join, fan_out_join, lookup_join
from ledgerpost.session import get_broadcast_threshold, configured
from ledgerpost.workspace import (
    StagedTable,
    create_scratch_folder,
    scratch_scope,
    stage,
)

# Factor by which the number of pivots per bucket grows on each pass.
_PIVOT_GROWTH = 64

# Dozens of tables are broadcast in sequence, and each stays in memory until it is garbage collected.
_MAX_BROADCAST_BYTES = 16 * 2**20


def similarity_components(
    docs: DataFrame, shingle_size: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their ``shingle_size``-word shingle sets is
    at least ``scheme.percent`` percent (inclusive). A component's id is its smallest document id.
    Shingles are compared by 64-bit hash, and texts are never truncated.

    Text that is null or has no words has no shingles and is never linked. A row with a null id is
    never linked and has a null component. Rows with duplicate ids are all returned, and are treated as
    one document that is linked whenever any of its texts is. Other columns are ignored, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    limit_arrow_batch_size(spark)
    result_folder = create_scratch_folder(spark)
    with scratch_scope(), configured(spark, _get_join_conf(spark)):
        sizes, candidates, buckets = find_candidates(texts, shingle_size, scheme)
        doc_shingles = stage(
            shingle_sets(fan_out_join(texts, candidates, "doc"), shingle_size).where(
                "array_size(features) > 0"
            )
        ).rows
        labels = _label_components(buckets, candidates, doc_shingles, scheme.percent)

        representatives = labels.narrowed(
            labels.rows.groupBy("component").agg(F.min("doc").alias("leader"))
        )
        doc_to_representative = labels.narrowed(
            skew_join(labels.rows, representatives, "component").select("doc", "leader")
        )
        result = lookup_join(sizes, doc_to_representative.join_side(), ["doc"], "left")
        columns = (
            "doc AS doc_id",
            "size AS n_shingles",
            "coalesce(leader, doc) AS component_id",
        )
        return stage(result.selectExpr(*columns), into=result_folder).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``similarity_components``, preserving all columns.

    If several rows share that id, the one with the smallest hash is kept. All rows with a null id are kept.
    """
    components = similarity_components(docs, shingle_size, scheme)
    near_duplicate_ids = stage(
        components.where("doc_id != component_id").select("doc_id")
    )
    representatives = lookup_join(
        docs, near_duplicate_ids.join_side(), ["doc_id"], "left_anti"
    )
    duplicate_ids = stage(
        components.where("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if not duplicate_ids.count:
        return representatives
    unique_rows, duplicate_rows = (
        lookup_join(representatives, duplicate_ids.join_side(), ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        duplicate_rows.select("doc_id", F.struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _get_join_conf(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.ledgerpost.broadcastBytes": str(
            min(get_broadcast_threshold(spark), _MAX_BROADCAST_BYTES)
        ),
        # Every step writes a staged table, after which its shuffle files are no longer needed.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }


def _label_components(
    all_buckets: DataFrame,
    candidates: StagedTable,
    all_doc_shingles: DataFrame,
    threshold_percent: int,
) -> StagedTable:
    """Assign a ``component`` to every candidate ``doc``."""
    representatives = stage(
        all_doc_shingles.groupBy("digest").agg(F.min("doc").alias("doc"))
    )
    duplicate_edges = skew_join(
        all_doc_shingles.selectExpr("digest", "doc AS node"), representatives, "digest"
    ).select("node", "doc")
    buckets = stage(
        all_buckets.join(representatives.join_side(), "doc", "left_semi")
        .select("bucket", "doc")
        .distinct()
    ).rows
    doc_shingles = all_doc_shingles.select("doc", "features")

    labels = candidates.narrowed(candidates.rows.withColumn("component", F.col("doc")))
    to_compare = stage(
        lookup_join(_assign_initial_pivots(buckets), labels.join_side(), ["doc"])
    )
    for iteration in count(1):
        edges = links_to_pivots(to_compare, doc_shingles, threshold_percent)
        labels = _merge_components(
            labels, edges.union(duplicate_edges) if iteration == 1 else edges
        )
        members = _filter_multi_component_buckets(
            lookup_join(buckets, labels.join_side(), ["doc"])
        )
        if (
            not members.count
            or not (
                linkable := _find_linkable_docs(
                    members, doc_shingles, threshold_percent
                )
            ).count
        ):
            return labels
        to_compare = _with_pivots(
            lookup_join(members.rows, linkable.join_side(), ["doc"]),
            threshold_percent,
            iteration,
        )
        if not to_compare.count:
            return labels
        buckets = to_compare.rows.where("NOT is_pivot").select("bucket", "doc")


def _assign_initial_pivots(buckets: DataFrame) -> DataFrame:
    """Group each ``doc`` with the lowest-id members of its smallest and largest buckets, which become pivots."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc").alias("first")
    )
    pivot_candidates = skew_join(
        buckets, stage(bucket_stats.where("members > 1")), "bucket"
    ).where("doc != first")
    sort_key = F.struct("members", "first")
    assignments = pivot_candidates.groupBy("doc").agg(
        F.explode(F.array(F.min(sort_key)["first"], F.max(sort_key)["first"])).alias(
            "bucket"
        )
    )
    members = assignments.select(
        "bucket", F.explode(F.array("doc", "bucket")).alias("doc")
    ).distinct()
    return members.withColumn("is_pivot", F.col("doc") == F.col("bucket"))


def _merge_components(labels: StagedTable, edges: DataFrame) -> StagedTable:
    label_mapping = labels.narrowed(connected_components(edges))
    return stage(relabel(labels.rows, label_mapping, "component"))


def _filter_multi_component_buckets(members: DataFrame) -> StagedTable:
    """Return the members of buckets that contain more than one component."""
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    mixed_buckets = stage(bucket_flags.where("is_mixed").select("bucket"))
    return (
        stage(skew_join(members, mixed_buckets, "bucket"))
        if mixed_buckets.count
        else mixed_buckets
    )


def _find_linkable_docs(
    members: StagedTable, doc_shingles: DataFrame, threshold_percent: int
) -> StagedTable:
    """Count each ``doc``'s shingles ``shared`` with other components, keeping docs that could meet the threshold."""
    docs = stage(members.rows.select("doc", "size", "component").distinct())
    doc_features = doc_shingles.join(docs.join_side(), "doc").select(
        *docs.rows.columns, F.explode("features").alias("feature")
    )
    feature_flags = doc_features.groupBy("feature").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    shared_features = skew_join(
        doc_features,
        stage(feature_flags.where("is_shared").select("feature")),
        "feature",
    )
    shared_counts = shared_features.groupBy("doc", "size").agg(
        F.count("*").alias("shared")
    )
    return stage(
        shared_counts.where(
            100 * F.col("shared") >= threshold_percent * F.col("size")
        ).drop("size")
    )


def _with_pivots(
    members: DataFrame, threshold_percent: int, iteration: int
) -> StagedTable:
    """Return the members that could still be linked within their bucket, with an ``is_pivot`` flag.

    The pivots are the bucket's ``typical`` member (the one with the fewest unshared shingles) and a sample
    of the members outside its largest component. A bucket is resolved once all members outside that
    component are removed. Buckets with the same typical member mostly overlap, so they are merged.
    """
    typical_sort_key = F.struct(F.col("size") - F.col("shared"), "doc")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.min(typical_sort_key).alias("typical"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
        F.min("typical")["doc"].alias("typical"),
    )
    mixed_bucket_members = skew_join(
        members, stage(bucket_stats.where("outsiders > 0")), "bucket"
    )
    candidates = mixed_bucket_members.where(
        meets_jaccard_threshold(
            F.col("shared"), F.col("size") + F.col("least_size"), threshold_percent
        )
    )
    is_sampled = uniform_hash(iteration, "doc") * F.col("outsiders") < float(
        _PIVOT_GROWTH**iteration
    )
    is_pivot = (F.col("doc") == F.col("typical")) | (
        is_sampled & (F.col("component") != F.col("largest"))
    )
    merged_buckets = candidates.groupBy(
        F.col("typical").alias("bucket"), "doc", "size", "component"
    )
    return stage(merged_buckets.agg(F.bool_or(is_pivot).alias("is_pivot")))
