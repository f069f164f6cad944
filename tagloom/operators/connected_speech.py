"""Connected-word speech recognition, trained from audio clips and their transcripts alone.

No word-level timestamps are needed. Training starts from a uniform alignment of each transcript
and averages the frames assigned to each state of each word. It then alternates between forced
alignment of all clips and re-estimation of the templates (Rabiner, Wilpon and Juang, 1986).

A recogniser is stored as a directory with one row per word. Tasks read only what they need, so the
vocabulary is never collected or broadcast. Only per-task sums are shuffled, never audio or frames.
"""

import dataclasses
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status, vectors, warping
from tagloom.functions.sound import AudioClip, read_clip
from tagloom.functions.text import words
from tagloom.functions.warping import N_BANDS, N_STATES, FrameExtractor, WordDecoder
from tagloom.sources import storage
from tagloom.tasks import (
    Batches,
    map_batches,
    map_rows,
    map_batches_with_resource,
    to_matrix,
)

# About 30 MB of templates.
VOCABULARY_BATCH_SIZE = 20_000

# Training stops when a pass improves the mean frame-to-state cosine similarity by less than this.
_MIN_IMPROVEMENT = 1e-3
_CLIP_BATCH_SIZE = 256
# Scales costs to negative log-likelihoods: a cosine lower by 1/4 makes a frame e times less likely.
_INVERSE_TEMPERATURE = 4.0


def prepare_training_clips(
    clips: DataFrame, extractor: FrameExtractor = FrameExtractor()
) -> DataFrame:
    """Replace ``content`` and ``transcript`` with ``spectra``, ``said`` (tokens) and ``status``.

    A clip is ``unrecognized`` if its transcript is empty or has too many words for the audio length.
    """

    def extract_spectra(content: bytes | None, tokens: list[str] | None) -> tuple:
        clip = read_clip(content)
        if clip is None:
            return None, tokens, status.INVALID_INPUT
        spectra = extractor(clip).spectra
        if not tokens or len(spectra) < N_STATES * len(tokens):
            return None, tokens, status.UNRECOGNIZED
        return spectra.astype("<f2").tobytes(), tokens, status.OK

    tokenized = clips.withColumn("transcript", words("transcript"))
    output_schema = "spectra binary, said array<string>, status string"
    return map_rows(
        tokenized, ["content", "transcript"], extract_spectra, output_schema
    )


def _open_recogniser(uri: str) -> ds.Dataset:
    filesystem, path = storage.resolve_filesystem(uri)
    return ds.dataset(path, filesystem=filesystem)


def _unpack_templates(entries: pa.Table) -> tuple[list[str], np.ndarray]:
    entries = entries.sort_by("word")
    templates = to_matrix(entries["template"]).reshape(-1, N_STATES, N_BANDS)
    return entries["word"].to_pylist(), templates


def _load_transcript_templates(
    recogniser: ds.Dataset, transcripts: Iterable[list[str]]
) -> dict[str, np.ndarray]:
    """Load templates for only the words in ``transcripts``, skipping out-of-vocabulary words."""
    unique_words = pa.array(set().union(*transcripts), pa.string())
    entries = recogniser.to_table(filter=ds.field("word").isin(unique_words))
    return dict(zip(*_unpack_templates(entries))) if len(entries) else {}


def _sum_aligned_frames(training_clips: DataFrame, recogniser: str | None) -> DataFrame:
    """Align the clips and return per-state frame ``sums`` for each ``word`` in each batch."""

    def sum_frames(batches: Batches) -> Batches:
        dataset = recogniser and _open_recogniser(recogniser)
        for batch in filter(len, batches):
            transcripts = batch["said"].to_pylist()
            sums = defaultdict(float)
            templates = dataset and _load_transcript_templates(dataset, transcripts)
            for tokens, packed in zip(transcripts, batch["spectra"]):
                spectra = (
                    np.frombuffer(packed.as_py(), "<f2")
                    .reshape(-1, N_BANDS)
                    .astype(float)
                )
                if templates:
                    states = np.concatenate([templates[word] for word in tokens])
                    state_starts = warping.forced_alignment(spectra, states)
                else:
                    state_starts = warping.uniform_alignment(
                        len(spectra), N_STATES * len(tokens)
                    )
                for word, word_sums in zip(
                    tokens,
                    np.add.reduceat(spectra, state_starts).reshape(len(tokens), -1),
                ):
                    sums[word] += word_sums
            yield pa.record_batch({"word": list(sums), "sums": list(sums.values())})

    return map_batches(
        training_clips.select("said", "spectra"),
        sum_frames,
        "word string, sums array<double>",
    )


def _mean_templates(sums: DataFrame) -> DataFrame:
    """Compute each word's ``template`` and ``fit``, the summed cosine similarity of its frames."""
    state = F.expr(f"pos div {N_BANDS}").alias("state")
    spectrum = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    states = (
        sums.select("word", F.posexplode("sums").alias("pos", "value"))
        .groupBy("word", "pos")
        .agg(F.sum("value").alias("value"))
        .repartition("word")
        .groupBy("word", state)
        .agg(spectrum.alias("spectrum"), F.sqrt(F.sum(F.pow("value", 2))).alias("fit"))
        .withColumn("spectrum", vectors.l2_normalise(F.col("spectrum")))
    )
    template = F.flatten(
        F.sort_array(F.collect_list(F.struct("state", "spectrum")))["spectrum"]
    )
    templates = states.groupBy("word").agg(
        template.alias("template"), F.sum("fit").alias("fit")
    )
    return templates.sortWithinPartitions("word")


def fit_templates(
    training_clips: DataFrame,
    extractor: FrameExtractor = FrameExtractor(),
    max_passes: int = 10,
) -> DataFrame:
    """Fit a ``template`` for each ``word`` from the valid rows of `prepare_training_clips`.

    The extractor's settings are recorded in the ``framing`` column.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    spark = training_clips.sparkSession
    training_clips = training_clips.filter(F.col("status") == status.OK)
    n_frames = (
        training_clips.agg(F.sum(F.octet_length("spectra") / (2 * N_BANDS))).first()[0]
        or 0
    )
    model_dir, score = None, 0
    for _ in range(max_passes):
        templates = _mean_templates(_sum_aligned_frames(training_clips, model_dir))
        previous_score = score
        model_dir = storage.new_scratch_dir(spark, "templates")
        templates, score = storage.write_with_metrics(
            templates, model_dir, F.sum("fit")
        )
        if (score or 0) - previous_score <= _MIN_IMPROVEMENT * n_frames:
            break
    settings = (
        F.lit(float(v)).alias(name) for name, v in dataclasses.asdict(extractor).items()
    )
    return templates.select("word", "template", F.struct(*settings).alias("framing"))


def _iter_vocabulary_batches(
    uri: str, batch_size: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield a recogniser's words and templates in batches of one to two times ``batch_size``.

    The last batch may be smaller.
    """
    buffer = []
    for batch in _open_recogniser(uri).to_batches(
        batch_size=batch_size, batch_readahead=0
    ):
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield _unpack_templates(pa.Table.from_batches(buffer))
            buffer = []
    if any(map(len, buffer)):
        yield _unpack_templates(pa.Table.from_batches(buffer))


def _read_recogniser_metadata(
    spark: SparkSession, model_dir: str
) -> tuple[str, int, FrameExtractor]:
    """Return a stored recogniser's URI, vocabulary size and frame extractor."""
    n_words, settings = (
        spark.read.parquet(model_dir).agg(F.count("*"), F.first("framing")).first()
    )
    return (
        storage.qualify_uri(spark, model_dir),
        n_words,
        FrameExtractor(*settings or ()),
    )


def _build_alignment_result(
    clip: AudioClip | None, hearing: WordDecoder | None
) -> tuple:
    if clip is None:
        return False, None, status.INVALID_INPUT, None, None
    if not (decoded := hearing.words()):
        return True, clip.n_frames, status.UNRECOGNIZED, None, None
    tokens, starts = zip(*decoded)
    return True, clip.n_frames, status.OK, " ".join(tokens), starts


def _find_candidate_words(
    decoders: list[WordDecoder | None],
    vocab_batches: Iterable[tuple[list[str], np.ndarray]],
    n_choices: int,
) -> list[list[list[tuple[str, float]]]]:
    """Return the ``n_choices`` best ``(word, cost)`` pairs for each decoded word of each clip."""
    segments = [decoder.sounds() if decoder else [] for decoder in decoders]
    candidates = [[[] for _ in clip_segments] for clip_segments in segments]
    for vocab, templates in vocab_batches:
        for segment, best in zip(
            itertools.chain(*segments), itertools.chain(*candidates)
        ):
            costs = _INVERSE_TEMPERATURE * warping.word_costs(segment, templates)
            best += [
                (vocab[i], costs[i]) for i in costs.argsort(kind="stable")[:n_choices]
            ]
            best[:] = sorted(best, key=lambda candidate: candidate[::-1])[:n_choices]
    return candidates


def transcribe(
    clips: DataFrame,
    recogniser: str,
    column: str = "content",
    words_at_once: int = VOCABULARY_BATCH_SIZE,
    n_choices: int = 0,
) -> DataFrame:
    """Transcribe a column of audio files with the model stored in the ``recogniser`` directory.

    Replaces the column with ``is_readable``, ``n_frames``, ``status``, ``text`` and
    ``word_starts``, the index of each word's first sample. Any sequence of in-vocabulary words can
    be recognised, with or without pauses. A vocabulary larger than ``words_at_once`` is read in
    batches, which does not change the results.

    If ``n_choices`` is set, ``choices`` lists that many best candidates for each decoded word, each
    with its ``word`` and its ``cost``, a negative log-likelihood.
    """
    uri, n_words, extractor = _read_recogniser_metadata(clips.sparkSession, recogniser)

    def open_transcriber():
        fits_in_memory = n_words <= words_at_once
        cached_batches = (
            list(_iter_vocabulary_batches(uri, words_at_once))
            if fits_in_memory
            else None
        )

        def get_vocab_batches() -> Iterable[tuple[list[str], np.ndarray]]:
            return (
                cached_batches
                if fits_in_memory
                else _iter_vocabulary_batches(uri, words_at_once)
            )

        def run_decoding_pass(decoders: list[WordDecoder]) -> int:
            return sum(
                decoder.consider(*batch)
                for batch in get_vocab_batches()
                for decoder in decoders
                if decoder
            )

        def transcribe_batch(rows: list[tuple]) -> Iterator[tuple]:
            audio_clips = list(itertools.starmap(read_clip, rows))
            decoders = [clip and WordDecoder(extractor(clip)) for clip in audio_clips]
            n_improved = run_decoding_pass(decoders)
            while n_improved and not fits_in_memory:
                n_improved = run_decoding_pass(decoders)
            results = map(_build_alignment_result, audio_clips, decoders)
            if not n_choices:
                return results
            candidates = _find_candidate_words(decoders, get_vocab_batches(), n_choices)
            return (
                (*result, clip_candidates)
                for result, clip_candidates in zip(results, candidates)
            )

        return nullcontext(transcribe_batch)

    output_schema = """is_readable boolean, n_frames bigint, status string, text string,
        word_starts array<bigint>"""
    if n_choices:
        output_schema += ", choices array<array<struct<word string, cost double>>>"
    return map_batches_with_resource(
        clips, [column], open_transcriber, output_schema, _CLIP_BATCH_SIZE
    )


def align(clips: DataFrame, recogniser: str) -> DataFrame:
    """Replace ``content`` and ``transcript`` with ``status`` and the force-aligned ``words``.

    Each word has a ``start_frame`` (first sample), an ``end_frame`` (exclusive) and a ``fit``: the
    mean cosine similarity of its frames to its template, which is low if a different word was
    spoken. A clip is ``unrecognized`` if its transcript is empty, contains an out-of-vocabulary
    word, or has too many words for the audio length.
    """
    uri, _, extractor = _read_recogniser_metadata(clips.sparkSession, recogniser)

    def align_clip(
        content: bytes | None, tokens: list[str], templates: dict[str, np.ndarray]
    ) -> tuple:
        if (clip := read_clip(content)) is None:
            return status.INVALID_INPUT, None
        starts, spectra = extractor(clip)
        if not 0 < N_STATES * len(tokens) <= len(
            spectra
        ) or not templates.keys() >= set(tokens):
            return status.UNRECOGNIZED, None
        states = np.concatenate([templates[word] for word in tokens])
        bounds = np.append(warping.forced_alignment(spectra, states), len(spectra))
        cosines = (spectra * states.repeat(np.diff(bounds), axis=0)).sum(axis=1)
        ends = starts + max(1, int(extractor.step * clip.sample_rate))
        spans = zip(tokens, itertools.pairwise(bounds[::N_STATES]))
        return status.OK, [
            (w, starts[a], ends[b - 1], cosines[a:b].mean()) for w, (a, b) in spans
        ]

    def open_aligner():
        dataset = _open_recogniser(uri)

        def align_batch(rows: list[tuple]) -> list[tuple]:
            templates = _load_transcript_templates(
                dataset, (tokens for _, tokens in rows)
            )
            return [align_clip(*row, templates) for row in rows]

        return nullcontext(align_batch)

    tokenized = clips.withColumn(
        "transcript", F.coalesce(words("transcript"), F.array())
    )
    output_schema = """status string,
        words array<struct<word string, start_frame bigint, end_frame bigint, fit double>>"""
    input_columns = ["content", "transcript"]
    return map_batches_with_resource(
        tokenized, input_columns, open_aligner, output_schema, _CLIP_BATCH_SIZE
    )
