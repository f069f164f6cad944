"""Toxicity scoring with positive-unlabelled (PU) learning.

No negative labels are required. The risk on clean texts is estimated as the risk on unlabelled
texts minus the contribution of the toxic texts among them. A flexible model could overfit and push
that estimate below zero, so it is constrained to be non-negative (Kiryo, Niu,
du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches
from tagloom.operators.ranking import sample_at_most
from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import Batches, map_batches

MAX_POSITIVES = 20_000
# Cap on a term's count per text, so that no single text can make it a cue (an indicator term).
EVIDENCE_PER_TEXT = 3
# About 100 MB of cues and weights.
MAX_CUES = 4_000_000

# A term is a word or a word prefix. Prefixes also cover inflections not seen in training.
_STEM_LENGTHS = (4, 5, 6, 7)
# Broadcast up to this many candidate terms so that tasks count only those. Above the limit, tasks
# count all terms; the results are the same.
_MAX_SENT_TERMS = 1_000_000
# Collect feature matrices of up to this many values (about 50 MB) to the driver. Larger ones stay
# in a table and gradients are aggregated across tasks; the results are the same.
_MAX_HELD_VALUES = 2_000_000
_MIN_EVIDENCE = 4.0
_USUAL_WORDS = 400
_STEPS = 400
_LEARNING_RATE = 0.1
_SPARSITY = 0.012


class Features(NamedTuple):
    """A sparse feature matrix in COO format. ``copies`` is the number of texts per row."""

    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.RecordBatch) -> "Features":
        columns = table["columns"]
        coo_arrays = (
            columns.value_parent_indices(),
            columns.flatten(),
            table["values"].flatten(),
        )
        return cls(*(array.to_numpy() for array in (table["copies"], *coo_arrays)))

    @property
    def n_rows(self) -> int:
        return len(self.copies)

    @property
    def n_texts(self) -> int:
        return self.copies.sum()

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the logit of each row. The last weight is the bias."""
        dot_products = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.copies)
        )
        return dot_products + weights[-1]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the total score over all texts, with that total appended."""
        scores = _sigmoid(self.margins(weights))
        margin_gradients = scores * (1 - scores) * self.copies
        cue_gradients = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], len(weights) - 1
        )
        return np.append(
            cue_gradients, [margin_gradients.sum(), (scores * self.copies).sum()]
        )


class StoredFeatures(NamedTuple):
    """A DataFrame-backed version of `Features` that scales to any number of texts."""

    table: DataFrame
    n_rows: int
    n_texts: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        def sum_partition(record_batches: Batches) -> Batches:
            batch_sums = (
                Features.of(batch).sums(broadcast_weights.value)
                for batch in record_batches
            )
            total = sum(batch_sums, np.zeros(len(broadcast_weights.value) + 1))
            yield pa.record_batch(
                {"at": np.flatnonzero(total), "value": total[total != 0]}
            )

        broadcast_weights = self.table.sparkSession.sparkContext.broadcast(weights)
        partial_sums = map_batches(self.table, sum_partition, "at long, value double")
        indices, values = partial_sums.groupBy("at").sum("value").toArrow().columns
        broadcast_weights.destroy()
        return np.bincount(indices.to_numpy(), values.to_numpy(), len(weights) + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: toxicity indicator terms (``cues``) and their weights, with the bias last."""

    cues: pa.Array
    weights: np.ndarray


def _term_counts(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[Features, pa.Array, np.ndarray]:
    """Return per-text term counts, the vocabulary (all terms if none are given) and word counts."""
    words = batches.split_words(texts, batches.NON_PUNCTUATION_MASK)
    codes, unique_words = batches.factorize(words.values)
    word_terms = pc.binary_join_element_wise(pc.utf8_lower(unique_words), "", " ")
    lengths = pc.utf8_length(word_terms).to_numpy()
    stems = (pc.utf8_slice_codeunits(word_terms, 0, n) for n in _STEM_LENGTHS)
    all_terms = pa.concat_arrays([word_terms, *stems])
    terms = all_terms.unique() if terms is None else terms
    term_indices = batches.lookup_indices(all_terms, terms).reshape(
        1 + len(_STEM_LENGTHS), len(word_terms)
    )
    term_indices[1:][lengths <= np.array(_STEM_LENGTHS)[:, None]] = -1
    in_vocabulary = (term_indices >= 0).any(axis=0)[codes]
    columns = term_indices[:, codes[in_vocabulary]]
    packed_keys, counts = np.unique(
        (words.owners[in_vocabulary] << 32 | columns)[columns >= 0], return_counts=True
    )
    copies = np.ones(len(texts))
    return (
        Features(copies, packed_keys >> 32, packed_keys & 2**32 - 1, counts),
        terms,
        words.counts,
    )


def extract_lexical_features(texts: pa.Array, cues: pa.Array) -> Features:
    """Return log-scaled cue counts, down-weighted in long texts to offset chance matches."""
    counts, _, n_words = _term_counts(texts, cues)
    length_norm = np.sqrt(np.maximum(n_words / _USUAL_WORDS, 1))
    return counts._replace(values=np.log2(1 + counts.values / length_norm[counts.rows]))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def train_weights(
    positives: Features | StoredFeatures,
    unlabelled: Features | StoredFeatures,
    n_cues: int,
    prior: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss with full-batch Adam."""
    weights = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_cues + 1))
    # L1 regularisation: a cue must reduce the risk by this much per unit of weight.
    l1_penalty = _SPARSITY * positives.n_rows**0.5 * prior / positives.n_texts
    l1_penalty = np.append(np.full(n_cues, l1_penalty), 0)
    for step in range(1, _STEPS + 1):
        toxic_sums = prior * positives.sums(weights) / positives.n_texts
        clean_sums = unlabelled.sums(weights) / unlabelled.n_texts - toxic_sums
        clean_gradient = clean_sums[:-1]
        clean_risk = clean_sums[-1]
        if clean_risk >= 0:
            gradient = clean_gradient - toxic_sums[:-1] + l1_penalty
        else:
            gradient = l1_penalty - clean_gradient
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * (1 - step / (_STEPS + 1)) * np.sqrt(1 - 0.99**step)
        weights -= (
            step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _aggregate_term_counts(
    docs: DataFrame, terms: pa.Array | None, max_per_text: int
) -> DataFrame:
    """Return the capped count ``n`` and document frequency ``n_texts`` of the given or all terms."""
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms)

    def count_terms(texts: pa.Array):
        counts, vocabulary, _ = _term_counts(texts, broadcast_terms.value)
        term_indices, n_texts = np.unique(counts.columns, return_counts=True)
        totals = np.bincount(counts.columns, np.minimum(counts.values, max_per_text))
        return vocabulary.take(term_indices), totals[term_indices], n_texts

    schema = "term string, n long, n_texts long"
    counts = batches.map_slices(
        docs.select("text"), count_terms, schema, slice_bytes=batches.COUNT_SLICE_BYTES
    )
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts")
    )


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct texts, their count and the input row count."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    n_texts, n_rows = texts.agg(
        F.count_distinct(F.sha2("text", 256)), F.count("*")
    ).first()
    return texts.distinct(), n_texts, n_rows


def _select_indicator_terms(
    positives: DataFrame, docs: DataFrame, prior: float, max_per_text: int
) -> DataFrame:
    """Select the terms that are strongly over-represented in the positives relative to the corpus.

    The excess must be significant under a Poisson likelihood-ratio test. It must also be large: a
    cue moves the probability of toxicity at least halfway from the prior to 1 on a log scale.
    Duplicates add no evidence, so texts are deduplicated first.
    """
    positives, n_positives, n_positive_rows = _deduplicate_texts(positives)
    docs, n_texts, n_rows = _deduplicate_texts(docs)
    positive_fraction = n_positives / n_texts
    # The prior is a fraction of rows, so rescale it by how deduplication changed the positive rate.
    prior = min(prior * positive_fraction / (n_positive_rows / n_rows), 1)
    repeated_terms = _aggregate_term_counts(positives, None, max_per_text).filter(
        "n_texts > 1"
    )
    candidates = batches.write_scratch_table(
        repeated_terms.selectExpr("term", "n as observed"), "candidates"
    )
    terms = None
    if candidates.count() <= _MAX_SENT_TERMS:
        terms = candidates.select("term").toArrow()["term"].combine_chunks()
    observed = F.col("observed")
    expected = positive_fraction * F.col("n")
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    cues = (
        candidates.join(_aggregate_term_counts(docs, terms, max_per_text), "term")
        .filter(
            (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (observed * prior**0.5 >= expected)
        )
        .select("term")
    )
    return batches.write_scratch_table(cues, "cues")


def _vectorize_texts(texts: DataFrame, cues: Broadcast) -> DataFrame:
    """Replace each ``text`` with a sparse vector of cue features (``columns`` and ``values``)."""

    def vectorize(text_batch: pa.Array, copies: pa.Array):
        features = extract_lexical_features(text_batch, cues.value)
        offsets = np.searchsorted(features.rows, np.arange(len(text_batch) + 1)).astype(
            np.int32
        )
        return (
            *(pa.ListArray.from_arrays(offsets, array) for array in features[2:]),
            copies,
        )

    schema = "columns array<long>, values array<double>, copies long"
    return batches.map_slices(
        texts.selectExpr("text", "bigint(copies)"), vectorize, schema
    )


def _as_features(described: DataFrame) -> Features | StoredFeatures:
    size_metrics = F.count("*"), F.sum("copies"), F.sum(F.size("columns") + 1)
    table, n_rows, n_texts, n_values = materialize_with_metrics(
        described, "features", *size_metrics
    )
    if n_values > _MAX_HELD_VALUES:
        return StoredFeatures(table, n_rows, n_texts)
    # Sort by row hash so that floating-point sums are exactly reproducible.
    collected = (
        table.withColumn("hash", F.xxhash64(*table.columns)).toArrow().sort_by("hash")
    )
    return Features.of(collected.combine_chunks().to_batches()[0])


def _sample_texts(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` ids by hash and return one text for each."""
    sampled_ids = sample_at_most(ids.select("doc_id").distinct(), "doc_id", limit)
    texts = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    return texts.groupBy("doc_id").agg(F.max("text").alias("text")).select("text")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    evidence_per_text: int = EVIDENCE_PER_TEXT,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model with documents labelled ``toxic`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of toxic documents. By default it is estimated from ``labels``, which
    are otherwise used only to identify positives. At most ``max_positives`` positives are compared
    with the full corpus, and every over-represented term becomes a cue; each text contributes at
    most ``evidence_per_text`` occurrences to that test. Cues are broadcast, so exceeding
    ``max_cues`` raises ValueError. The risk is computed on the cue features of the sampled
    positives and of all documents.

    Duplicate texts count once for cue selection and at full frequency for training. Null labels
    are ignored, null texts are treated as empty, and rows without an id are unlabelled. If there
    are no positives, as with empty inputs, the model scores every text 0.
    """
    if prior is None:
        n_toxic, n_labelled = labels.agg(
            F.count_if(F.expr("toxic = 1")), F.count("toxic")
        ).first()
        prior = (n_toxic + 0.5) / (n_labelled + 1)
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    docs = docs.select("doc_id", "text")
    positives = materialize(
        _sample_texts(docs, labels.filter("toxic = 1"), max_positives), "positives"
    )
    if positives.isEmpty():
        return ToxicityModel(pa.array([], pa.string()), np.array([-np.inf]))
    cues = _select_indicator_terms(positives, docs, prior, evidence_per_text)
    if cues.count() > max_cues:
        raise ValueError(
            f"over {max_cues} terms are cues; raise max_cues or lower max_positives"
        )
    cues = cues.toArrow()["term"].combine_chunks().sort()
    broadcast_cues = docs.sparkSession.sparkContext.broadcast(cues)
    toxic = _vectorize_texts(
        positives.groupBy("text").agg(F.count("*").alias("copies")), broadcast_cues
    )
    # Most texts have no cues or the same few, so aggregate identical vectors into one weighted row.
    unlabelled = _vectorize_texts(docs.withColumn("copies", F.lit(1)), broadcast_cues)
    unlabelled = unlabelled.groupBy("columns", "values").agg(
        F.sum("copies").alias("copies")
    )
    features = map(_as_features, (toxic, unlabelled))
    return ToxicityModel(cues, train_weights(*features, len(cues), prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``; higher means more likely toxic.

    Texts with no cues, including null and empty texts, all get the minimum score. All rows are
    preserved, an empty input gives an empty result, and an existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array):
        return (
            _sigmoid(
                extract_lexical_features(texts, broadcast_model.value.cues).margins(
                    broadcast_model.value.weights
                )
            ),
        )

    return batches.add_columns(docs, ["text"], score_texts, "score double")
