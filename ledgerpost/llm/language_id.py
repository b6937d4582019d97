"""Language identification using an error-correcting output code over character n-grams.

Each codeword bit has a linear classifier over the text's n-gram frequencies. An n-gram's weight is a
learned combination of its per-language log-frequencies. All bits therefore share one table lookup per
n-gram, and can be fitted from few training examples.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from ledgerpost.llm.batches import limit_arrow_batch_size, create_local_df
from ledgerpost.llm.hashing import uniform_hash
from ledgerpost.llm.output_codes import OutputCode, fit_output_code
from ledgerpost.llm.shared import PortableBroadcast
from ledgerpost.llm.vectors import to_matrix
from ledgerpost.schemas import struct_of
from ledgerpost.workspace import scratch_scope, stage

UNDETERMINED = "und"

_PREDICTION_SCHEMA = struct_of(
    lang_pred=StringType(), score=DoubleType(), ambiguous=BooleanType()
)

_BUCKET_BITS = 18
_SHORTEST_NGRAM, _LONGEST_NGRAM = 2, 4
_WINDOW = 2**14

# Knuth's multiplier for hashing 32-bit numbers.
_MULTIPLIER = np.uint32(2654435761)

# Additive smoothing for n-gram frequencies, so that an unseen n-gram favours no language.
_SMOOTHING = 1e-6

# Shrinkage: a text with this many n-grams (about two words) gets half the weight of a long text.
_HALF_EVIDENCE = 40

# Limits the size of the broadcast profile table, which takes 1 MB per language.
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Centred log-frequencies of each hashed n-gram in each of the ``languages``, and the output code fitted on them."""

    languages: list[str]
    profiles: np.ndarray
    code: OutputCode


def train_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 2000
) -> LanguageModel | None:
    """Train on the full text of at most ``docs_per_language`` rows per ``lang``, sampled by text hash.

    Rows with a null ``lang`` or a ``text`` without letters are ignored, and the sample is deduplicated.
    Return None if no rows remain.
    """
    spark = labelled_docs.sparkSession
    with scratch_scope():
        sample = _sample_examples(labelled_docs, docs_per_language)
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return None
        examples = sample.select(
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"),
            "text",
        )
        profiles = spark.sparkContext.broadcast(
            _build_language_profiles(examples, len(languages))
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hasher = NGramHasher()
            for batch in batches:
                features, _ = hasher.features(batch["text"], profiles.value)
                yield pa.record_batch(
                    {"label": batch["label"], "features": list(features)}
                )

        training_data = examples.mapInArrow(
            extract_features, "label long, features array<double>"
        ).toArrow()
    labels = training_data["label"].to_numpy()
    features = to_matrix(training_data["features"], len(languages))
    order = np.lexsort([labels, *features.T])
    return LanguageModel(
        languages,
        profiles.value,
        fit_output_code(features[order], labels[order], len(languages)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_prob_margin: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, using only the ``text`` column.

    A text is ambiguous if the top two codeword probabilities differ by less than ``min_prob_margin``.
    Ties go to the first language in code point order.

    Text that is null, empty or has no letters is labelled ``und``, scored 0 and flagged as ambiguous, as is
    all text if ``model`` is None. Long texts are processed in full, in chunks. Duplicate rows are kept and
    get identical results. Existing output columns are overwritten, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model, min_prob_margin)
    return docs.withColumns(
        {name: prediction[name] for name in _PREDICTION_SCHEMA.names}
    )


def drop_ambiguous_docs(
    docs: DataFrame, model: LanguageModel | None, min_prob_margin: float = 0.5
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, leaving all columns unchanged."""
    return docs.where(
        ~_predict_language(docs.sparkSession, model, min_prob_margin)["ambiguous"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel | None, min_prob_margin: float
) -> Column:
    if model is None:
        return F.struct(*map(F.lit, (UNDETERMINED, 0.0, True))).cast(_PREDICTION_SCHEMA)
    limit_arrow_batch_size(spark)
    broadcast_model = PortableBroadcast(spark, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NGramHasher()
        local_model = broadcast_model.value
        for texts in batches:
            features, has_letters = hasher.features(texts, local_model.profiles)
            probs = (
                local_model.code.decode(local_model.code.margins(features))
                * has_letters[:, None]
            )
            second_prob, top_prob = np.sort(np.pad(probs, [(0, 0), (0, 1)]), axis=1)[
                :, -2:
            ].T
            language = np.where(
                has_letters,
                np.array(local_model.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            ambiguous = (top_prob - second_prob < min_prob_margin) | ~has_letters
            yield pa.StructArray.from_arrays(
                [pa.array(language, pa.string()), top_prob, ambiguous],
                _PREDICTION_SCHEMA.names,
            )

    return predict("text")


def _sample_examples(labelled_docs: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language. Only a small multiple of that is shuffled."""
    valid_docs = labelled_docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(_MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages")
    totals = F.broadcast(
        create_local_df(
            labelled_docs.sparkSession, "lang string, total long", *counts.columns
        )
    )
    random_value = uniform_hash("language examples", "text")
    candidates = (
        valid_docs.join(totals, "lang")
        .where(random_value * F.col("total") < 1.25 * limit + 16)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(random_value))
    return stage(
        candidates.withColumn("place", row_number).where(F.col("place") <= limit),
        rows_per_file=1000,
    ).rows


def _build_language_profiles(examples: DataFrame, n_languages: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NGramHasher()
        counts_by_label = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                for buckets in hasher.buckets(text.as_py()):
                    np.add.at(counts_by_label[label], buckets, 1)
        for label, counts in counts_by_label.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": np.full(len(buckets), label),
                    "bucket": buckets,
                    "seen": counts[buckets],
                }
            )

    ngram_counts = (
        examples.mapInArrow(count_ngrams, "label long, bucket long, seen long")
        .groupBy("label", "bucket")
        .sum("seen")
    )
    label, bucket, counts = (
        column.to_numpy() for column in ngram_counts.toArrow().columns
    )
    frequencies = np.full((2**_BUCKET_BITS, n_languages), _SMOOTHING, np.float32)
    frequencies[bucket, label] += (
        counts / np.bincount(label, counts, n_languages)[label]
    )
    profiles = np.log(frequencies)
    return profiles - profiles.mean(axis=1, keepdims=True)


class NGramHasher:
    """Hashes the character n-grams of lowercased text, collapsing each run of non-letters into one separator."""

    def __init__(self) -> None:
        self._letters = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters *= np.strings.isalpha(self._letters.view("U1"))

    def buckets(self, text: str | None) -> Iterator[np.ndarray]:
        """Yield the hash buckets of all n-grams in chunks, or nothing if the text has no letters."""
        code_points = self._letters.take(
            np.frombuffer(f" {text or ''}".lower().encode("utf-32-le"), np.uint32)
        )
        keep_mask = code_points > 0
        if not keep_mask.any():
            return
        keep_mask[1:] |= code_points[:-1] > 0
        keep_mask[0] = True
        code_points = (
            np.concatenate(
                [code_points[keep_mask], np.zeros(_LONGEST_NGRAM - 1, np.uint32)]
            )
            + 1
        )
        for start in range(0, len(code_points) - _LONGEST_NGRAM + 1, _WINDOW):
            window = code_points[start : start + _WINDOW + _LONGEST_NGRAM - 1]
            hashes = np.zeros(
                (_LONGEST_NGRAM + 1, len(window) - _LONGEST_NGRAM + 1), np.uint32
            )
            for n in range(_LONGEST_NGRAM):
                hashes[n + 1] = (
                    hashes[n] + window[n : n + hashes.shape[1]]
                ) * _MULTIPLIER
            yield hashes[_SHORTEST_NGRAM:].ravel() >> 32 - _BUCKET_BITS

    def features(
        self, texts: pa.Array, profiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean n-gram profile (shrunk towards zero for short texts) and whether it has any n-grams."""
        sums = np.zeros((len(texts), profiles.shape[1]))
        counts = np.zeros(len(texts))
        for row, text in enumerate(texts):
            for buckets in self.buckets(text.as_py()):
                sums[row] += np.ones(len(buckets), np.float32) @ profiles.take(
                    buckets, axis=0
                )
                counts[row] += len(buckets)
        return sums / (counts + _HALF_EVIDENCE)[:, None], counts > 0
