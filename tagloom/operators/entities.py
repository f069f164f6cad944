"""Extract entity mentions from commands, by lexicon lookup or with a trained tagger.

Both methods take one row per ``utterance_id`` with its ``text``, and return ``token_start``,
``token_end`` (zero-based token indices, end exclusive), ``entity_type`` and the ``mention`` text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import words
from tagloom.functions.vectors import let
from tagloom.tasks import estimate_num_tasks

DEVICE, OPERATION, ROOM = ENTITY_TYPES = ("Device", "Operation", "Room")
# Sized to allow for a task holding several votes for each token it tags.
CHARACTERS_PER_TASK = 1_500_000

# Weights of the tagger's context features ("views"), keyed by offsets from the current token.
# Features that include the token itself weigh more than those that cover only its neighbours.
_VIEW_WEIGHTS = {
    (0,): 3.0,
    (-1, 0): 4.0,
    (0, 1): 3.0,
    (-1, 1): 1.0,
    (-2, -1): 0.7,
    (1, 2): 0.7,
}


def find_mentions(
    commands: DataFrame, lexicon: DataFrame, language: str = "en"
) -> DataFrame:
    """Find token spans that match a lexicon term, excluding those nested in a longer mention."""
    terms = (
        lexicon.filter(
            (F.col("language") == language) & F.col("kind").isin(*ENTITY_TYPES)
        )
        .select(F.col("kind").alias("entity_type"), words("term").alias("term"))
        .filter(F.size("term") > 0)
    )
    lengths = [
        length for (length,) in terms.select(F.size("term")).distinct().collect()
    ]
    surface_forms = terms.select(
        "entity_type", F.array_join("term", " ").alias("mention")
    ).distinct()
    start = F.col("token_start")
    end = F.col("token_end")
    matches = (
        commands.select("utterance_id", words("text").alias("tokens"))
        # With a non-outer explode, Spark would infer a filter that tokenizes each text again.
        .select("*", F.posexplode_outer("tokens").alias("token_start", "token"))
        .withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
        .withColumn("token_end", start + F.col("length"))
        .filter(end <= F.size("tokens"))
        .withColumn(
            "mention", F.array_join(F.slice("tokens", start + 1, F.col("length")), " ")
        )
        .join(surface_forms, "mention")
    )
    by_start = Window.partitionBy("utterance_id").orderBy(start)
    previous_max_end = F.max(end).over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_max_end = F.max(end).over(
        by_start.rangeBetween(Window.unboundedPreceding, 0)
    )
    is_outermost = (running_max_end == end) & (
        F.coalesce(previous_max_end, F.lit(0)) < end
    )
    return (
        matches.withColumn("is_outermost", is_outermost)
        .filter("is_outermost")
        .select("utterance_id", "token_start", "token_end", "entity_type", "mention")
    )


def _build_context_windows(commands: DataFrame) -> DataFrame:
    """Return one row per token position ``pos``, with its context by offset in ``around``."""
    radius = max(abs(offset) for offsets in _VIEW_WEIGHTS for offset in offsets)

    def build_windows(padded: Column) -> Column:
        n_words = F.array_size(padded) - 2 * radius
        offsets = range(-radius, radius + 1)
        shifted = (F.slice(padded, radius + offset + 1, n_words) for offset in offsets)
        fields = ", ".join(f"`{offset}` string" for offset in offsets)
        return F.arrays_zip(*shifted).cast(f"array<struct<{fields}>>")

    padding = F.lit([""] * radius)
    context_windows = let(F.concat(padding, words("text"), padding), build_windows)
    return commands.select(
        "utterance_id", F.posexplode(context_windows).alias("pos", "around")
    )


def _context_features() -> Column:
    """Return a generator expression that emits each feature's key (``view``) and ``weight``."""

    def build_feature(offsets: tuple[int, ...], weight: float) -> Column:
        names = [str(offset) for offset in offsets]
        key = F.concat_ws(
            " ", F.lit(",".join(names)), *(F.col("around")[name] for name in names)
        )
        return F.struct(key.alias("view"), F.lit(weight).alias("weight"))

    return F.inline(
        F.array(
            *(
                build_feature(offsets, weight)
                for offsets, weight in _VIEW_WEIGHTS.items()
            )
        )
    )


def _spans_to_token_labels(annotated: DataFrame) -> DataFrame:
    """Return the label of each token inside an annotated span."""
    start = F.col("token_start")
    end = F.col("token_end")
    return (
        annotated.select(
            "utterance_id", F.size(words("text")).alias("n_words"), "entities"
        )
        .select("utterance_id", "n_words", F.inline("entities"))
        .filter((start >= 0) & (start < end) & (end <= F.col("n_words")))
        .withColumn("pos", F.explode(F.sequence(start, end - 1)))
        .withColumns({"entity_type": F.col("type"), "continues": F.col("pos") > start})
        .select("utterance_id", "pos", "entity_type", "continues")
    )


def train_tagger(annotated: DataFrame) -> DataFrame:
    """Learn each context feature's votes for token labels from ``text`` and annotated ``entities``.

    A label is an ``entity_type`` (empty outside mentions) plus whether the token ``continues`` a
    mention. Votes are weighted relative label frequencies, smoothed to discount rare features.
    """
    feature_count = F.sum("count").over(Window.partitionBy("view"))
    return (
        _build_context_windows(annotated)
        .join(_spans_to_token_labels(annotated), ["utterance_id", "pos"], "left")
        .fillna({"entity_type": "", "continues": False})
        .select("entity_type", "continues", _context_features())
        .groupBy("view", "weight", "entity_type", "continues")
        .count()
        .withColumn("vote", F.col("weight") * F.col("count") / (feature_count + 0.5))
        .select("view", "entity_type", "continues", "vote")
    )


def tag_mentions(commands: DataFrame, tagger: DataFrame) -> DataFrame:
    """Assign each token the label with the most votes, then merge the tokens into mentions."""
    by_position = Window.partitionBy("utterance_id").orderBy("pos")
    by_votes = Window.partitionBy("utterance_id", "pos").orderBy(
        F.desc(F.rint(F.col("votes") * 1e9)), "entity_type", "continues"
    )
    is_continuation = (
        F.col("continues")
        & (F.lag("pos").over(by_position) == F.col("pos") - 1)
        & (F.lag("entity_type").over(by_position) == F.col("entity_type"))
    )
    n_tasks = estimate_num_tasks(commands, F.length("text"), CHARACTERS_PER_TASK)
    return (
        _build_context_windows(commands.repartition(n_tasks, "utterance_id"))
        .select(
            "utterance_id",
            "pos",
            F.col("around")["0"].alias("token"),
            _context_features(),
        )
        .join(tagger, "view", "left")
        # This shuffles only if the tagger was too large to broadcast.
        .repartition(n_tasks, "utterance_id")
        .groupBy("utterance_id", "pos", "token", "entity_type", "continues")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("choice", F.row_number().over(by_votes))
        .filter((F.col("choice") == 1) & (F.col("entity_type") != ""))
        .withColumn("opens_at", F.when(~is_continuation.eqNullSafe(True), F.col("pos")))
        .withColumn("token_start", F.max("opens_at").over(by_position))
        .groupBy("utterance_id", "token_start", "entity_type")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "token"))).token.alias("tokens")
        )
        .select(
            "utterance_id",
            "token_start",
            (F.col("token_start") + F.size("tokens")).alias("token_end"),
            "entity_type",
            F.array_join("tokens", " ").alias("mention"),
        )
    )
