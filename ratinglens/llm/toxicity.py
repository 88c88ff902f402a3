"""A toxicity classifier with counterfactual regularisation (Garg et al., AIES 2019).

Abusive texts often mention identity groups, so a naive classifier learns to flag the mention itself.
To counter this, every labelled sentence with an identity term is paired with the same sentence about
another group, and any difference between their scores is penalised.

The model is a logistic regression on a text's words, its word stems, and the stems shared by several
of its words. The weights are sparse and non-negative, so a long clean text does not accumulate a
toxic score, and padding cannot hide abuse.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import apply_text_udf, sanitize_text
from ratinglens.llm.identity_terms import IDENTITY_TERMS, WORD, IdentityTermSwapper
from ratinglens.session import limit_text_batches
from ratinglens.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# A term must be overrepresented in toxic texts at the 0.1% significance level of a G-test.
_MIN_TEST_STATISTIC = 10.83

# MinHash sketch size. Examples that share this many lowest word hashes are near-duplicates and count once.
_SKETCH_SIZE = 8

# Maximum terms or words that a task holds before it flushes its counts or clears its cache.
_MAX_IN_MEMORY = 120_000

# Number of examples per batch when computing the gradient.
_FIT_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids, and fits
    at most ``max_terms`` weights. Examples are collected to the driver only as term indices.
    ``fairness`` weights the squared difference in log-odds between a sentence and its counterfactual,
    and ``sparsity`` and ``shrinkage`` are the L1 and L2 penalties.
    """

    max_examples: int = 50_000
    max_terms: int = 4_096
    fairness: float = 1.0
    sparsity: float = 0.1
    shrinkage: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with a bias and a weight per term, both in log-odds.

    Whole-word terms end in a space. Stems that must occur in several words end in an asterisk.
    """

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit a model on ``doc_id, text`` and ``doc_id, toxic``, where 1 is toxic and 0 is clean.

        Other labels, and labels without a document, are ignored. A document that has both labels is
        toxic. With no training examples, every text scores well below the threshold.
        """
        limit_text_batches(docs.sparkSession)
        with scratch_scope():
            examples = materialize(_build_training_examples(docs, labels, config))
            terms = _select_predictive_terms(examples, config.max_terms)
            encoded = _numbered(examples, terms).toArrow().sort_by("draw")
        sentences = pc.list_flatten(encoded["sentences"])
        pair_diffs = _Matrix.of(pc.struct_field(sentences, "said")).minus(
            _Matrix.of(pc.struct_field(sentences, "swapped"))
        )
        record_batches = encoded.to_batches(_FIT_BATCH_SIZE)
        batches = [
            (_Matrix.of(batch["terms"]), batch["toxic"].to_numpy())
            for batch in record_batches
        ]
        *weights, bias = _fit_weights(batches, pair_diffs, len(terms), config)
        return cls(
            bias, {term: weight for term, weight in zip(terms, weights) if weight > 0}
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a whole text is toxic. Null or empty text gets the lowest score."""
        weights = np.array(list(self.weights.values()))
        bias = self.bias
        term_cache = _TermCache(list(self.weights))
        return apply_text_udf(
            lambda text: _sigmoid(
                bias + weights[term_cache.numbers(_extract_words(text))].sum()
            ),
            "double",
            text,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, keeping all columns."""
        return docs.filter(self.score() < threshold)


def _extract_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _extract_stems(word: str) -> set[str]:
    word_term = f"{word} "
    return {word_term, *[word_term[:length] for length in _STEM_LENGTHS]}


def _build_terms(stems_per_word: Iterable[Iterable[str]]) -> list[str]:
    counts = Counter(chain.from_iterable(stems_per_word))
    return [*counts, *[f"{stem}*" for stem, n_words in counts.items() if n_words > 1]]


class _TermCache(dict):
    """A cache that maps each word to its stems in the model's vocabulary."""

    def __init__(self, terms: Sequence[str]):
        self._numbers = {term: index for index, term in enumerate(terms)}
        self._known = {term.removesuffix("*") for term in terms}
        self._openings = {stem[: _STEM_LENGTHS[0]] for stem in self._known}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > _MAX_IN_MEMORY:
            self.clear()
        self[word] = (
            tuple(_extract_stems(word) & self._known)
            if f"{word} "[: _STEM_LENGTHS[0]] in self._openings
            else ()
        )
        return self[word]

    def numbers(self, words: Iterable[str]) -> list[int]:
        terms = _build_terms(filter(None, map(self.__getitem__, words)))
        return sorted(self._numbers[term] for term in terms if term in self._numbers)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return ``draw, toxic``, distinct ``words`` and counterfactual ``sentences`` pairs per deduplicated example."""
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    swapper = IdentityTermSwapper(config.identity_terms)

    def extract_features(text: str) -> tuple:
        words = _extract_words(text)
        pairs = () if swapper.others.keys().isdisjoint(words) else swapper.pairs(text)
        return " ".join(words), list(dict.fromkeys(pairs))

    features = apply_text_udf(
        extract_features,
        "struct<words: string, sentences: array<struct<said: string, swapped: string>>>",
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select(
        F.xxhash64("doc_id", "text").alias("draw"), "toxic", features.alias("example")
    )
    hashes = F.sort_array(
        F.transform(F.split("example.words", " "), lambda word: F.xxhash64(word))
    )
    sketch_groups = examples.groupBy("toxic", F.slice(hashes, 1, _SKETCH_SIZE))
    deduplicated = sketch_groups.agg(
        F.min("draw").alias("draw"), F.min_by("example", "draw").alias("example")
    )
    return deduplicated.select("draw", "toxic", "example.*")


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most significantly overrepresented in toxic examples, ranked by G-statistic."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts, toxic_counts = Counter(), Counter()

        def flush_counts() -> pa.RecordBatch:
            columns = [
                list(doc_counts),
                list(doc_counts.values()),
                [toxic_counts.get(term, 0) for term in doc_counts],
            ]
            doc_counts.clear()
            toxic_counts.clear()
            return pa.record_batch(
                columns,
                pa.schema(
                    {"term": pa.string(), "n": pa.int64(), "n_toxic": pa.int64()}
                ),
            )

        for batch in batches:
            for words, toxic in zip(batch["words"], batch["toxic"]):
                terms = _build_terms(map(_extract_stems, words.as_py().split()))
                doc_counts.update(terms)
                toxic_counts.update(terms if toxic.as_py() else ())
                if len(doc_counts) > _MAX_IN_MEMORY:
                    yield flush_counts()
        yield flush_counts()

    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    partial_counts = examples.select("words", "toxic").mapInArrow(
        count_terms, "term string, n bigint, n_toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    n, n_toxic = F.col("n"), F.col("n_toxic")
    g_statistic = 2 * (
        _log_likelihood_term(n_toxic, n * base_rate)
        + _log_likelihood_term(n - n_toxic, n * (1 - base_rate))
    )
    significant_terms = totals.filter(
        (n_toxic > n * base_rate) & (g_statistic >= _MIN_TEST_STATISTIC)
    )
    return [
        row.term
        for row in significant_terms.orderBy(g_statistic.desc(), "term").take(max_terms)
    ]


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _numbered(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Encode the examples as term indices. Each counterfactual pair keeps only the terms that differ."""
    term_cache = _TermCache(terms)
    indices_type = pa.list_(pa.int32())
    diffs_type = pa.list_(pa.struct({"said": indices_type, "swapped": indices_type}))

    def diff_pairs(sentences: list[dict]) -> list[tuple]:
        pairs = (
            [set(term_cache.numbers(_extract_words(text))) for text in pair.values()]
            for pair in sentences
        )
        return sorted(
            {
                (tuple(sorted(original - swapped)), tuple(sorted(swapped - original)))
                for original, swapped in pairs
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pa.array(
                [term_cache.numbers(words.as_py().split()) for words in batch["words"]],
                indices_type,
            )
            pair_diffs = pa.array(
                [diff_pairs(sentences.as_py()) for sentences in batch["sentences"]],
                diffs_type,
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "toxic": batch["toxic"],
                    "terms": indices,
                    "sentences": pair_diffs,
                }
            )

    sentences_type = "array<struct<said: array<int>, swapped: array<int>>>"
    return examples.mapInArrow(
        encode_batches,
        f"draw bigint, toxic int, terms array<int>, sentences {sentences_type}",
    )


class _Matrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, index_lists: pa.Array | pa.ChunkedArray) -> "_Matrix":
        rows = np.repeat(
            np.arange(len(index_lists), dtype=np.int32),
            pc.list_value_length(index_lists).to_numpy(),
        )
        return cls(
            rows,
            pc.list_flatten(index_lists).to_numpy(),
            np.ones(len(rows), np.int8),
            len(index_lists),
        )

    def minus(self, other: "_Matrix") -> "_Matrix":
        entries = zip(self[:3], (other.rows, other.columns, -other.values))
        return _Matrix(*map(np.concatenate, entries), self.n_rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_weights(
    batches: list[tuple[_Matrix, np.ndarray]],
    pair_diffs: _Matrix,
    n_terms: int,
    config: TrainingConfig,
) -> list[float]:
    """Minimise the regularised loss over batches of features and labels. Return the weights, then the bias.

    Uses Rprop (Riedmiller and Braun, 1993) until convergence: each weight moves against the sign of its
    gradient, with a step size that grows while the sign is unchanged and halves when it flips.
    """

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        fairness_gradient = (
            2
            * config.fairness
            * pair_diffs.column_sums(pair_diffs.times(weights), n_terms)
        )
        # One pseudo-observation with label 0.1 keeps the bias finite when a class is missing.
        total = np.append(
            fairness_gradient + config.sparsity + config.shrinkage * weights,
            _sigmoid(bias) - 0.1,
        )
        for features, labels in batches:
            errors = _sigmoid(features.times(weights) + bias) - labels
            total += np.append(features.column_sums(errors, n_terms), errors.sum())
        return total

    params = np.zeros(n_terms + 1)
    prev_gradient = np.zeros(n_terms + 1)
    step_sizes = np.full(n_terms + 1, 0.1)
    while True:
        gradient = compute_gradient(params[:-1], params[-1])
        gradient[:-1][(params[:-1] == 0) & (gradient[:-1] > 0)] = 0
        if np.abs(gradient * step_sizes).sum() < 1e-5:
            return params.tolist()
        sign_agreement = np.sign(gradient * prev_gradient)
        step_sizes = np.minimum(
            step_sizes * np.choose(sign_agreement.astype(int) + 1, [0.5, 1.0, 1.2]), 1.0
        )
        prev_gradient = np.where(sign_agreement < 0, 0, gradient)
        params -= np.sign(prev_gradient) * step_sizes
        params[:-1] = np.maximum(params[:-1], 0)
