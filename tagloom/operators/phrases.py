"""Key phrase and keyword extraction.

Key phrases use RAKE (Rose et al., 2010) and keywords use TextRank (Mihalcea and Tarau, 2004).
Both expect one row per ``doc_id``, with ``language`` and ``text`` columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.distances import top_n_per_group
from tagloom.functions.text import WORD_CHARACTERS, words
from tagloom.operators.lexicon import STOP, flag_lexicon_terms
from tagloom.operators.ranking import first_n
from tagloom.tasks import Batches, map_batches

PHRASES_PER_DOC = 10

_DAMPING = 0.85
# Each accelerated iteration multiplies the error by 0.56, so the relative error ends below 1e-7.
_PAGERANK_ITERATIONS = 30
_DOC_BATCH_SIZE = 32


def _candidate_phrases(
    docs: DataFrame, lexicon: DataFrame, keys: list[str]
) -> DataFrame:
    """Split each document at punctuation and stop words, and count each distinct phrase."""
    delimited_text = F.regexp_replace("text", rf"(?U)[^{WORD_CHARACTERS}\s]+", " , ")
    tokens = F.regexp_extract_all(F.lower(delimited_text), F.lit(r"(?U)\S+"), 0)
    delimited_tokens = F.zip_with(
        "tokens",
        "is_stop",
        lambda token, is_stop: F.when(is_stop, ",").otherwise(token),
    )
    phrases = F.regexp_extract_all(
        F.array_join(delimited_tokens, " "), F.lit(r"[^, ](?:[^,]*[^, ])?"), 0
    )
    return (
        flag_lexicon_terms(docs.withColumn("tokens", tokens), "doc_id", lexicon, [STOP])
        .select(*keys, F.posexplode(phrases).alias("pos", "phrase"))
        .groupBy(*keys, "phrase")
        .agg(F.min("pos").alias("phrase_id"), F.count("*").alias("n"))
    )


def extract_key_phrases(
    docs: DataFrame, lexicon: DataFrame, n: int = PHRASES_PER_DOC
) -> DataFrame:
    """Replace ``text`` with the ``rank``, ``phrase`` and ``score`` of its top ``n`` phrases.

    A word's score is the mean length of the phrases it occurs in (degree divided by frequency),
    and a phrase's score is the sum of its word scores. Every step groups within a document, so
    input that is already partitioned by ``doc_id`` is not shuffled again.
    """
    keys = docs.drop("text").columns
    word_window = Window.partitionBy("doc_id", "word")
    degree = F.sum(F.col("n") * F.col("length")).over(word_window)
    scored = (
        _candidate_phrases(docs, lexicon, keys)
        .withColumn("words", F.split("phrase", " "))
        .withColumn("length", F.size("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        # Keep the phrase text only on its first word's row to avoid quadratic growth with length.
        .withColumn("phrase", F.when(F.col("at") == 0, F.col("phrase")))
        .withColumn("word_score", degree / F.sum("n").over(word_window))
        .withColumn(
            "score", F.sum("word_score").over(Window.partitionBy("doc_id", "phrase_id"))
        )
        .filter(F.isnotnull("phrase"))
    )
    top_phrases = first_n(
        scored, ["doc_id"], [F.desc(F.round("score", 6)), "phrase"], n
    )
    return top_phrases.select(*keys, "rank", "phrase", "score")


def _pagerank(
    sources: np.ndarray, targets: np.ndarray, degrees: np.ndarray
) -> np.ndarray:
    """Compute PageRank on an undirected graph, whose real spectrum allows Chebyshev acceleration."""
    transition_weights = _DAMPING / np.maximum(degrees, 1)
    scores = prev_scores = np.ones(len(degrees))
    omega = 1.0
    for iteration in range(_PAGERANK_ITERATIONS):
        contributions = np.bincount(
            targets, (scores * transition_weights)[sources], len(degrees)
        )
        scores, prev_scores = (
            prev_scores + omega * (1 - _DAMPING + contributions - prev_scores),
            scores,
        )
        omega = 1 / (1 - _DAMPING**2 * (omega if iteration else 2) / 4)
    return scores


def _textrank_batch(docs: pa.RecordBatch, n: int) -> pa.RecordBatch:
    """Run TextRank on a batch of documents, treating them as disjoint subgraphs of one graph."""
    tokens = docs["tokens"].flatten().dictionary_encode()
    vocab_size = max(len(tokens.dictionary), 1)
    token_docs = np.asarray(pc.list_parent_indices(docs["tokens"]))
    doc_word_keys = token_docs * vocab_size + np.asarray(tokens.indices)
    nodes, token_nodes = np.unique(doc_word_keys, return_inverse=True)
    is_edge = (token_docs[:-1] == token_docs[1:]) & (
        token_nodes[:-1] != token_nodes[1:]
    )
    left = token_nodes[:-1][is_edge]
    right = token_nodes[1:][is_edge]
    edges = np.sort(np.concatenate([left << 32 | right, right << 32 | left]))
    edges = edges[np.diff(edges, prepend=-1) > 0]
    sources, targets = edges >> 32, edges & 0xFFFFFFFF
    degrees = np.bincount(sources, minlength=len(nodes))

    scores = _pagerank(sources, targets, degrees)[degrees > 0].round(10)
    doc_indices, word_indices = np.divmod(nodes[degrees > 0], vocab_size)
    top_indices, ranks = top_n_per_group(
        doc_indices, n, -scores, np.asarray(pc.rank(tokens.dictionary))[word_indices]
    )
    columns = {
        "doc_id": docs["doc_id"].take(doc_indices[top_indices]),
        "rank": ranks,
        "word": tokens.dictionary.take(word_indices[top_indices]),
        "score": scores[top_indices],
    }
    return pa.record_batch(columns)


def extract_keywords(docs: DataFrame, lexicon: DataFrame, n: int) -> DataFrame:
    """Return the ``rank``, ``word`` and ``score`` of each document's top ``n`` TextRank keywords.

    Two words share an edge if they are adjacent after stop word removal. Edges never cross
    documents, so each graph is solved within a single task, avoiding a shuffle per iteration.
    """

    def rank_keywords(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOC_BATCH_SIZE):
                yield _textrank_batch(batch.slice(start, _DOC_BATCH_SIZE), n)

    tokenised = docs.filter(F.isnotnull("text")).withColumn("tokens", words("text"))
    masked_tokens = F.zip_with(
        "tokens", "is_stop", lambda token, is_stop: F.when(~is_stop, token)
    )
    content_words = flag_lexicon_terms(tokenised, "doc_id", lexicon, [STOP]).select(
        "doc_id", F.array_compact(masked_tokens).alias("tokens")
    )
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        content_words,
        rank_keywords,
        f"doc_id {doc_id_type}, rank int, word string, score double",
    )
