"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on words and word prefixes. Each labelled sentence containing
an identity term is paired with a copy that names another group, and the squared difference of their
logits is added to the loss. See Garg et al., "Counterfactual fairness in text classification through
robustness", AIES 2019. Weights are non-negative, so benign words cannot offset toxic ones.

During training, each feature is scaled by its naive Bayes log-count ratio, which helps when labels are
scarce. See Wang and Manning, "Baselines and bigrams", ACL 2012.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import deduplicate_by_key
from voxmart.llm.words import (
    mix64,
    counts_to_offsets,
    split_normalized_words,
    chunk_texts,
)
from voxmart.runtime.scratch import ScratchSpace

# Terms for demographic groups. Terms in the same tuple can be swapped to generate counterfactuals.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("she", "he"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly"),
)

# Word prefixes of these byte lengths approximate stems, so that unseen inflections are also scored.
_STEM_BYTES = range(3, 9)
_SHORT_TEXT_WORDS = 100
_L2_PENALTY = 0.002

# Pseudocounts, split in proportion to the class priors, that smooth the ratios of rare features.
_PRIOR_OCCURRENCES = 2


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with `height` rows and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, residuals: np.ndarray, n_cols: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * residuals[self.rows], n_cols)

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        """Return a new matrix with each column multiplied by its factor."""
        return SparseMatrix(
            self.rows, self.columns, self.values * factors[self.columns], self.height
        )

    def curvature(self, n_cols: int) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix."""
        abs_matrix = SparseMatrix(
            self.rows, self.columns, np.abs(self.values), self.height
        )
        return abs_matrix.transposed_times(abs_matrix.times(np.ones(n_cols)), n_cols)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the lowest score."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                _extract_features(chunk, self.features).times(self.weights)
                for chunk in chunk_texts(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(logits) + self.bias))

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_features: int = 2048,
    l1_penalty: float = 0.1,
    n_iter: int = 1000,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Null IDs and labels other than 0 or 1 are ignored. A document with several labels is toxic if any of
    them is 1, and identical texts are deduplicated. Null and empty texts become examples with no features,
    long texts are not truncated, and other columns are ignored. Feature selection breaks ties by hash.
    Rows are deduplicated by ID, keeping the text that sorts last, so a frequent ID cannot push the
    sample over its limit. With no training examples, every text scores 0.5.

    Args:
        fairness: The weight of the counterfactual penalty; 0 disables it.
        max_examples: The limit on labelled documents and, separately, on their sentence pairs. Both
            are sampled by hash, and only their selected features are collected to the driver.
        max_features: The maximum number of features. Those most associated with toxic examples are kept.
        l1_penalty: The L1 regularisation strength.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = deduplicate_by_key(labelled, "doc_id", "text")
    with ScratchSpace(documents.sparkSession) as scratch:
        sample = scratch.save(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic")),
            toxic="sum(toxic)",
        )
        toxic_prior = ((sample.measures["toxic"] or 0) + 0.5) / (sample.count + 1)
        features = _select_features(sample.rows, toxic_prior, max_features)
        examples = sample.rows.select(
            F.xxhash64("text").alias("order"),
            "toxic",
            _vectorize_text("text", features),
        )
        examples = examples.toArrow().sort_by("order")
        pairs = _generate_counterfactuals(sample.rows, identity_terms, max_examples)
        pairs = pairs.select(
            _vectorize_text("sentence", features), _vectorize_text("swapped", features)
        ).toArrow()

    n_features = len(features)
    counts = _to_sparse_matrix(examples["text"])
    targets = examples["toxic"].to_numpy()
    ratios = _log_ratios(counts, targets, toxic_prior, n_features)
    pair_diffs = _subtract_matrices(
        _to_sparse_matrix(pairs["sentence"]),
        _to_sparse_matrix(pairs["swapped"]),
        n_features,
    )
    init_params = np.append(
        np.zeros(n_features), np.log(toxic_prior / (1 - toxic_prior))
    )
    params = _fit_weights(
        counts.scaled(ratios),
        targets,
        pair_diffs.scaled(ratios),
        init_params,
        fairness,
        l1_penalty,
        n_iter,
    )
    weights = params[:-1] * ratios
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(params[-1]))


def _log_ratios(
    counts: SparseMatrix, targets: np.ndarray, toxic_prior: float, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's rate in toxic versus clean examples, clipped below at 0."""
    toxic_freq = counts.transposed_times(targets, n_features) / toxic_prior
    clean_freq = counts.transposed_times(1 - targets, n_features) / (1 - toxic_prior)
    return np.maximum(
        np.log((toxic_freq + _PRIOR_OCCURRENCES) / (clean_freq + _PRIOR_OCCURRENCES)), 0
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(
    texts: pa.Array, selected_features: np.ndarray | None
) -> SparseMatrix:
    """Return length-normalised counts of hashed words and stems.

    If `selected_features` is given, other features are dropped and columns are positions in that array.
    """
    words = split_normalized_words(texts)
    text_indices, lengths = words.texts, words.lengths
    rows = np.concatenate(
        [text_indices, *(text_indices[lengths >= size] for size in _STEM_BYTES)]
    )
    hashes = np.concatenate(
        [
            words.hashes(),
            *(mix64(words.beginnings(size)[lengths >= size]) for size in _STEM_BYTES),
        ]
    )
    columns = (hashes >> np.uint64(32)).astype(np.int64)
    if selected_features is not None:
        columns = (
            pc.index_in(columns, pa.array(selected_features, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        rows = rows[columns >= 0]
        columns = columns[columns >= 0]
    coords, counts = np.unique(rows << 32 | columns, return_counts=True)
    length_norm = np.sqrt(1 + words.counts / _SHORT_TEXT_WORDS)
    return SparseMatrix(
        coords >> 32, coords & 2**32 - 1, counts / length_norm[coords >> 32], len(texts)
    )


def _vectorize_text(
    text_col: str, selected_features: np.ndarray | None = None
) -> Column:
    @F.arrow_udf("array<struct<feature: bigint, value: float>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = []
        for chunk in chunk_texts(texts):
            matrix = _extract_features(chunk, selected_features)
            entries = pa.StructArray.from_arrays(
                [matrix.columns, matrix.values.astype(np.float32)], ["feature", "value"]
            )
            offsets = counts_to_offsets(
                np.bincount(matrix.rows, minlength=matrix.height)
            ).astype(np.int32)
            vectors.append(pa.ListArray.from_arrays(offsets, entries))
        return pa.concat_arrays(vectors)

    return vectorize(text_col).alias(text_col)


def _select_features(
    sample: DataFrame, toxic_prior: float, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most overrepresented in toxic examples, by z-score."""
    excess_toxic = F.sum("toxic") - F.count("*") * toxic_prior
    z_score = excess_toxic / F.sqrt(
        (F.count("*") + 2) * toxic_prior * (1 - toxic_prior)
    )
    top_features = (
        sample.select("toxic", F.inline(_vectorize_text("text")))
        .groupBy("feature")
        .agg(z_score.alias("association"))
        .filter("association > 0")
        .orderBy(F.desc("association"), "feature")
        .limit(max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _generate_counterfactuals(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]], max_pairs: int
) -> DataFrame:
    """Pair each sentence containing identity terms with a `swapped` copy in which they are all replaced.

    Sentences are deduplicated so that boilerplate cannot dominate the sample. Terms with no substitute
    are left unchanged.
    """
    groups = [list(dict.fromkeys(map(str.lower, group))) for group in identity_terms]
    substitutes = {
        term: [other for other in group if other != term]
        for group in groups
        if group[1:]
        for term in group
    }
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b"

    def swap_terms(sentence: str) -> str:
        seed = zlib.crc32(sentence.encode())
        return re.sub(
            term_pattern,
            lambda match: substitutes[match[0]][seed % len(substitutes[match[0]])],
            sentence,
        )

    @F.arrow_udf("string")
    def swap_identities(sentences: pa.Array) -> pa.Array:
        return pa.array(map(swap_terms, sentences.to_pylist()), pa.string())

    return (
        sample.select(F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("sentence"))
        .filter(F.col("sentence").rlike(term_pattern))
        .distinct()
        .orderBy(F.xxhash64("sentence"))
        .limit(max_pairs)
        .withColumn("swapped", swap_identities("sentence"))
    )


def _to_sparse_matrix(vectors: pa.ChunkedArray) -> SparseMatrix:
    vectors = vectors.combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return SparseMatrix(
        vectors.value_parent_indices().to_numpy(), columns, values, len(vectors)
    )


def _subtract_matrices(
    left: SparseMatrix, right: SparseMatrix, n_cols: int
) -> SparseMatrix:
    flat_indices, inverse = np.unique(
        np.concatenate(
            [matrix.rows * n_cols + matrix.columns for matrix in (left, right)]
        ),
        return_inverse=True,
    )
    values = np.bincount(
        inverse, np.concatenate([left.values, -right.values]), len(flat_indices)
    )
    return SparseMatrix(
        *np.divmod(flat_indices[values != 0], max(n_cols, 1)),
        values[values != 0],
        left.height,
    )


def _fit_weights(
    examples: SparseMatrix,
    targets: np.ndarray,
    pair_diffs: SparseMatrix,
    init_params: np.ndarray,
    fairness: float,
    l1_penalty: float,
    n_iter: int,
) -> np.ndarray:
    """Fit the weights by accelerated proximal gradient descent. The last parameter is the bias."""
    n_features = len(init_params) - 1
    curvature = (
        examples.curvature(n_features) / 4
        + fairness * pair_diffs.curvature(n_features)
        + _L2_PENALTY
    )
    bias_coupling = examples.transposed_times(np.ones(examples.height), n_features) / 4
    step_sizes = 1 / np.append(
        curvature + bias_coupling, bias_coupling.sum() + examples.height / 4 + 1
    )
    params = lookahead = init_params
    for step in range(n_iter):
        weights = lookahead[:-1]
        residuals = _sigmoid(examples.times(weights) + lookahead[-1]) - targets
        fairness_grad = pair_diffs.transposed_times(
            pair_diffs.times(weights), n_features
        )
        grad = (
            examples.transposed_times(residuals, n_features)
            + fairness * fairness_grad
            + _L2_PENALTY * weights
            + l1_penalty
        )
        next_params = lookahead - step_sizes * np.append(grad, residuals.sum())
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params
