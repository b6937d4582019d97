"""Candidate generation with PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two similar sets of comparable size differ in only a few features. For each size band, the feature space
is partitioned into groups, and each group into parts. A set's signatures are its projections onto every
subset of a group's parts that omits a fixed number of them. The differences cannot change every signature,
so similar sets share at least one and land in the same bucket.

Standard PartEnum would also match all sets that are empty on some subset or contain the same boilerplate.
To avoid this, a set emits only non-empty signatures, most selective first, and stops a margin beyond
the number that can differ in a similar set. All sets use the same ordering, so two similar sets share more
signatures than that margin. A set with fewer matches, such as chance collisions, is not similar to any other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerpost.llm.batches import releasing_memory, run_starts
from ledgerpost.llm.hashing import GOLDEN_GAMMA, mix64, uniform_hash
from ledgerpost.llm.shared import PortableBroadcast
from ledgerpost.llm.shingles import shingle_sets, iter_shingle_sets
from ledgerpost.session import get_shuffle_partitions
from ledgerpost.workspace import StagedTable, stage

# Sample size for ranking features by frequency, and how many to rank. The ranking does not affect the final matches.
_DRAWN_DOCS = 5_000
_RANKED_FEATURES = 250_000

# Signatures buffered per task on either side of the shuffle, and the per-row overhead measured in signatures.
_SIGNATURES_IN_MEMORY = 1_000_000
_SIGNATURES_PER_ROW = 16

# A signature with this many rare features is treated as maximally selective.
_RARE_FEATURE_THRESHOLD = 3
_EMPTY = np.iinfo(np.uint16).max - _RARE_FEATURE_THRESHOLD

# The margin grows by one signature per this many differences allowed between sets of equal size.
_DIFFERENCES_PER_MARGIN = 5

# Schemas before and after the shuffle. Rows with a non-null size only record a document's size and pass through.
_PACKED_SCHEMA = pa.schema(
    {"shard": pa.int32(), "entries": pa.binary(), "doc": pa.int64(), "size": pa.int64()}
)
_BUCKET_SCHEMA = pa.schema(
    dict.fromkeys(["doc", "size", "bucket", "signatures"], pa.int64())
)


@dataclass(frozen=True)
class CommonFeatures:
    """Sorted features that occur in multiple sampled documents, with their document frequencies (``sightings``)."""

    features: np.ndarray
    sightings: np.ndarray

    def sightings_of(self, features: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.zeros(len(features), np.uint16)
        indices = self.features[:-1].searchsorted(features)
        return self.sightings[indices] * (self.features[indices] == features)


class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` / 100.

    Each group has ``parts`` parts, of which a signature omits ``left_out``. The first band covers sizes
    up to ``first_band``, and each subsequent upper bound is ``band_ratio`` times larger. Below about
    65 percent there are still no false negatives, but dissimilar sets are no longer filtered out.
    """

    def __init__(
        self,
        percent: int = 75,
        parts: int = 3,
        left_out: int = 1,
        first_band: int = 128,
        band_ratio: int = 2,
    ) -> None:
        if not (
            0 < percent <= 100
            and 0 <= left_out < parts
            and first_band > 0
            and band_ratio > 1
        ):
            raise ValueError(
                "PartEnum needs a percentage above 0, a part that is not left out, and growing bands"
            )
        self.percent = percent
        self.parts = parts
        self.left_out = left_out
        self.first_band = first_band
        self.band_ratio = band_ratio
        self._subsets = np.array(list(combinations(range(parts), parts - left_out)))

    def signatures(self, features: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty set. The low bit flags those built only from common features.

        A pair is matched in the band of its larger set, so a set also emits signatures for the bands of larger matches.
        """
        size, band_max = len(features), self.first_band
        max_match_size = size * 100 // self.percent
        band_signatures = []
        while True:
            if band_max >= size:
                max_diffs = self._most_differences(size + min(band_max, max_match_size))
                band_signatures.append(
                    self._sign_in_band(features, frequencies, band_max, max_diffs)
                )
            if band_max >= max_match_size:
                return np.concatenate(band_signatures)
            band_max *= self.band_ratio

    def margin(self, size: int) -> int:
        """Return the number of extra signatures a set emits beyond those needed to guarantee one match."""
        return self._most_differences(2 * size) // _DIFFERENCES_PER_MARGIN

    def least_shared(self, size: str) -> Column:
        """Return the minimum signature overlap with any similar set: the smallest such set's ``margin`` plus one."""
        max_diffs_sql = f"2 * ({size} * {self.percent} DIV 100) * {100 - self.percent} DIV {100 + self.percent}"
        return F.expr(f"{max_diffs_sql} DIV {_DIFFERENCES_PER_MARGIN} + 1")

    def _most_differences(self, combined_size: int) -> int:
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def _sign_in_band(
        self,
        features: np.ndarray,
        frequencies: np.ndarray,
        band_max: int,
        max_diffs: int,
    ) -> np.ndarray:
        num_groups = self._most_differences(2 * band_max) + 1
        margin = self.margin(len(features))
        part_ids = ((features >> 32) * (num_groups * self.parts) >> 32).view(np.int64)

        def reduce_by_signature(
            ufunc: np.ufunc, values: np.ndarray, identity: int
        ) -> np.ndarray:
            """Reduce per-feature values to one value per signature, ordered by group."""
            by_part = np.full(self.parts * num_groups, identity, values.dtype)
            ufunc.at(by_part, part_ids, values)
            return ufunc.reduce(
                by_part.reshape(self.parts, num_groups)[self._subsets], 1, values.dtype
            ).T.ravel()

        min_frequency = reduce_by_signature(np.minimum, frequencies, _EMPTY)
        rare_counts = np.minimum(
            reduce_by_signature(np.add, (frequencies == 0).astype(np.int64), 0),
            _RARE_FEATURE_THRESHOLD,
        )
        order = (
            min_frequency + (_RARE_FEATURE_THRESHOLD - rare_counts).astype(np.uint16)
        ).argsort(kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        ranks = np.ascontiguousarray(ranks.reshape(num_groups, -1).T)

        # One difference changes some of a group's signatures; changing all of them takes ``left_out`` more.
        mismatch_cost = np.zeros(len(order), np.int64)
        mismatch_cost[ranks.max(axis=0)] = self.left_out
        mismatch_cost[ranks.min(axis=0)] += 1
        prefix_length = (
            mismatch_cost.cumsum().searchsorted(
                max_diffs + 1 + margin * max(self.left_out, 1)
            )
            + 1
        )
        num_nonempty = np.count_nonzero(min_frequency != _EMPTY)

        prefix = order[: min(prefix_length, num_nonempty)]
        hashes = mix64(
            reduce_by_signature(np.add, features, 0)[prefix]
            + (prefix + (band_max << 32)).view(np.uint64) * GOLDEN_GAMMA
        )
        hashes = hashes << 1 | (min_frequency[prefix] > 0)
        # Rarely, the features occupy too few parts to fill the prefix. All such sets share a fallback signature.
        return (
            hashes
            if prefix_length <= num_nonempty
            else np.append(hashes, np.full(margin + 1, 2 * band_max + 1, np.uint64))
        )


class Candidates(NamedTuple):
    """Every row's ``doc`` and ``size``, the documents that may have a match, and the ``bucket, doc`` assignments."""

    sizes: DataFrame
    suspects: StagedTable
    buckets: DataFrame


def find_candidates(
    texts: DataFrame, shingle_width: int, scheme: PartEnum
) -> Candidates:
    """Assign the documents in ``texts(doc, text)`` to buckets so that every similar pair shares at least one.

    Most signatures are unique to one document, so they are shuffled in packed form, 16 bytes each, to shards
    that sort them and drop singletons. Signatures of common features can be hot keys shared by a large fraction
    of the documents, so they are partitioned by document instead and kept without filtering.
    """
    spark = texts.sparkSession
    common_features, estimated_features = _sample_common_features(texts, shingle_width)
    num_shards = max(
        get_shuffle_partitions(spark), ceil(estimated_features / _SIGNATURES_IN_MEMORY)
    )
    common_features_bc = PortableBroadcast(spark, common_features)

    @releasing_memory
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes, doc_signatures, buffer_size = [], [], 0
        for docs, feature_sets in iter_shingle_sets(batches, shingle_width):
            for doc, features in zip(docs.to_pylist(), feature_sets):
                sizes.append((doc, len(features)))
                if doc is not None and len(features):
                    doc_signatures.append(
                        (
                            doc,
                            scheme.signatures(
                                features,
                                common_features_bc.value.sightings_of(features),
                            ),
                        )
                    )
            buffer_size += sum(map(len, feature_sets)) + _SIGNATURES_PER_ROW * len(
                feature_sets
            )
            if buffer_size >= _SIGNATURES_IN_MEMORY:
                yield from _pack_signatures(sizes, doc_signatures, num_shards)
                sizes, doc_signatures, buffer_size = [], [], 0
        yield from _pack_signatures(sizes, doc_signatures, num_shards)

    packed_df = texts.mapInArrow(
        generate_signatures, from_arrow_schema(_PACKED_SCHEMA)
    ).repartitionById(num_shards, "shard")
    staged_df = stage(
        packed_df.mapInArrow(_build_shard_buckets, from_arrow_schema(_BUCKET_SCHEMA))
    ).rows
    overlap_df = staged_df.groupBy("doc").agg(
        F.expr("min(nullif(size, 0)) AS size"), F.sum("signatures").alias("shared")
    )
    candidate_docs = stage(
        overlap_df.where(F.col("shared") >= scheme.least_shared("size")).select(
            "doc", "size"
        )
    )
    sizes_df = staged_df.where("bucket IS NULL")
    buckets_df = staged_df.where("bucket IS NOT NULL")
    return Candidates(
        sizes_df.select("doc", "size"),
        candidate_docs,
        buckets_df.select("bucket", "doc"),
    )


def _sample_common_features(
    texts: DataFrame, shingle_width: int
) -> tuple[CommonFeatures, float]:
    """Return the most frequent features in a document sample, and the estimated feature count of the whole corpus."""
    fraction = _DRAWN_DOCS / max(texts.count(), _DRAWN_DOCS)
    sample_df = shingle_sets(
        texts.where(uniform_hash("common features", "doc") < fraction), shingle_width
    )
    features = stage(sample_df.select(F.explode("features").alias("feature")))
    repeated_df = features.rows.groupBy("feature").count().where("count > 1")
    top_features = (
        repeated_df.orderBy(F.desc("count"), "feature")
        .limit(_RANKED_FEATURES)
        .toArrow()
    )
    values = top_features["feature"].to_numpy().view(np.uint64)
    frequencies = np.minimum(top_features["count"].to_numpy(), _EMPTY - 1)
    order = values.argsort()
    return (
        CommonFeatures(values[order], frequencies[order].astype(np.uint16)),
        features.count / fraction,
    )


def _pack_signatures(
    sizes: list[tuple], doc_signatures: list[tuple[int, np.ndarray]], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one size row per document, and one row per shard whose ``entries`` hold signatures followed by document ids."""
    if sizes:
        docs, counts = zip(*sizes)
        yield _batch(
            _PACKED_SCHEMA,
            shard=[(doc or 0) % num_shards for doc in docs],
            doc=docs,
            size=counts,
        )
    if doc_signatures:
        signatures = np.concatenate([hashes for _, hashes in doc_signatures])
        docs = np.repeat(
            [doc for doc, _ in doc_signatures],
            [len(hashes) for _, hashes in doc_signatures],
        ).view(np.uint64)
        shard_key = np.where(signatures & 1, docs * GOLDEN_GAMMA, signatures) >> 32
        shard = (shard_key * num_shards >> 32).astype(np.min_scalar_type(num_shards))
        order = shard.argsort(kind="stable")
        starts = run_starts(shard[order])
        entries = [
            signatures[indices].tobytes() + docs[indices].tobytes()
            for indices in np.split(order, starts[1:])
        ]
        yield _batch(_PACKED_SCHEMA, shard=shard[order[starts]], entries=entries)


@releasing_memory
def _build_shard_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard's buckets. Buckets contained entirely in the shard are deduplicated by a hash of their members."""
    entries = [np.zeros((2, 0), np.uint64)]
    for batch in batches:
        sizes = batch.filter(batch["size"].is_valid())
        yield _batch(_BUCKET_SCHEMA, doc=sizes["doc"], size=sizes["size"])
        entries += [
            np.frombuffer(row.as_buffer(), np.uint64).reshape(2, -1)
            for row in batch["entries"].drop_null()
        ]
    signatures, docs = np.concatenate(entries, axis=1).view(np.int64)
    is_common = (signatures & 1).astype(bool)
    yield _batch(
        _BUCKET_SCHEMA,
        doc=docs[is_common],
        bucket=signatures[is_common],
        signatures=np.ones(is_common.sum(), np.int64),
    )

    order = signatures.argsort()
    order = order[~is_common[order]]
    bucket_sizes = np.diff(run_starts(signatures[order]), append=len(order))
    docs = docs[order[np.repeat(bucket_sizes > 1, bucket_sizes)]]
    bucket_sizes = bucket_sizes[bucket_sizes > 1]
    bucket_ids = np.add.reduceat(
        mix64(docs.view(np.uint64)), np.cumsum(bucket_sizes) - bucket_sizes
    ).view(np.int64)
    unique_buckets = np.unique_all(bucket_ids)
    counts = np.zeros(len(bucket_ids), np.int64)
    counts[unique_buckets.indices] = unique_buckets.counts
    rows = _batch(
        _BUCKET_SCHEMA,
        doc=docs,
        bucket=np.repeat(bucket_ids, bucket_sizes),
        signatures=np.repeat(counts, bucket_sizes),
    )
    yield rows.filter(np.repeat(counts > 0, bucket_sizes))


def _batch(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
