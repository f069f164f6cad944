"""Merkle tree over a corpus: a single root hash covers all rows, each with a short inclusion proof.

Each source has a subtree whose leaves are its rows in ascending id order. The subtree roots,
ordered by source, are the leaves of the top tree. Leaf positions come from `bitmap_rank`. A node's
position determines its parent and its slot in that parent, so each level takes one aggregation over
small groups. Proofs are propagated top-down in the same way, from each node to its few children,
and are only fully assembled in the task that returns them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import bitmap_rank
from tagloom.operators.ranking import number_rows
from tagloom.sources import storage
from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import repartition_small_input

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

_NODE_KEY = ["group", "position"]
_PROOF_SCHEMA = "array<struct<left array<string>, right array<string>>>"
_HEADER_SCHEMA = "root string, fields array<string>, fan_out int"
_TABLE_NAMES = ("index", "tied", "branches")


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if empty) and the tables needed to verify its rows.

    ``index`` maps rows to leaf positions. Rows near a duplicate or null id are listed in ``tied``
    instead. ``branches`` holds the digests (``slots``) of each group of sibling leaves and the
    ``proof`` of their parent.
    """

    root: str | None
    fields: Sequence[str]
    fan_out: int
    index: DataFrame
    tied: DataFrame
    branches: DataFrame

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The header is written last as a completion marker."""
        spark = self.index.sparkSession
        if storage.exists(spark, folder):
            raise FileExistsError(folder)
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        header = spark.createDataFrame(
            [(self.root, list(self.fields), self.fan_out)], _HEADER_SCHEMA
        )
        header.coalesce(1).write.parquet(f"{folder}/header")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        header = spark.read.parquet(f"{folder}/header").first()
        return cls(
            *header, *(spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES)
        )


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``digest`` and a non-null ``group`` key that sorts like ``source``."""

    def encode_field(name: str) -> list[Column]:
        value = F.col(name).cast("string")
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        return [F.coalesce(length_prefix, F.lit("-")), value]

    group = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    return repartition_small_input(docs).select(
        group.alias("group"),
        F.col("doc_id").cast("long").alias("doc_id"),
        _hash(*(part for name in fields for part in encode_field(name))).alias(
            "digest"
        ),
    )


def _is_single_node() -> Column:
    """Check whether a tree is down to one node, which is then promoted without rehashing."""
    return (F.col("position") == 0) & (F.size("slots") == 1)


def _assign_parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Replace each node's ``position`` with its parent's, and add its ``slot`` in that parent."""
    slot = (F.col("position") % fan_out).cast("int")
    return nodes.withColumns(
        {"slot": slot, "position": F.expr(f"position div {fan_out}")}
    )


def _build_levels(
    nodes: DataFrame, n_nodes: int, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the sibling groups of each level, bottom-up, and the root node of each ``group``."""
    digest_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "digest")))
    slots = F.transform(
        F.sequence(F.lit(0), F.size("keyed") - 1), lambda i: F.col("keyed")[i]
    )
    digest = F.when(_is_single_node(), F.col("slots")[0]).otherwise(
        _hash(F.col("slots"))
    )
    levels = []
    while n_nodes > 1 or not levels:
        parents = (
            _assign_parents(nodes, fan_out)
            .groupBy(*_NODE_KEY)
            .agg(digest_by_slot.alias("keyed"))
        )
        levels.append(
            materialize(parents.select(*_NODE_KEY, slots.alias("slots")), "level")
        )
        nodes = levels[-1].select(*_NODE_KEY, digest.alias("digest"))
        n_nodes = -(-n_nodes // fan_out)
    return levels, nodes


def _extend_proof() -> Column:
    """Return the proof of the child in ``slot``: its siblings, then the parent's ``proof``."""
    left = F.slice("slots", 1, F.col("slot"))
    right = F.slice("slots", F.col("slot") + 2, F.size("slots"))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.when(_is_single_node(), F.col("proof")).otherwise(F.concat(step, "proof"))


def _propagate_proofs(
    proofs: DataFrame, levels: Sequence[DataFrame], fan_out: int
) -> DataFrame:
    """Propagate ``proof`` from the nodes above ``levels`` down to the nodes of the lowest level."""
    for level in reversed(levels):
        # Force a sort-merge join: proofs compress so well that Spark would underestimate their
        # size and broadcast them.
        children = level.hint("merge").join(proofs, _NODE_KEY)
        children = children.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.size("slots") - 1))
        )
        position = F.col("position") * fan_out + F.col("slot")
        proofs = children.withColumns({"proof": _extend_proof(), "position": position})
        proofs = proofs.drop("slots", "slot")
    return proofs


def _rank_tied_leaves(leaves: DataFrame, index: DataFrame, n_crowded: int) -> DataFrame:
    """Rank the leaves that the bitmap index cannot: null ids first, with ties broken by digest."""
    if not n_crowded:
        return leaves.limit(0).withColumn("position", F.lit(0).cast("long"))
    word_key = ["group", "word"]
    crowded_words = index.filter("is_crowded").select(*word_key, "before")
    tied = leaves.select("*", bitmap_rank.word_index("doc_id")).join(
        crowded_words, word_key
    )
    numbered = number_rows(tied, word_key, ["doc_id", "digest"], "number")
    position = (F.col("before") + F.col("number") - 1).alias("position")
    return materialize(numbered.select(*leaves.columns, position), "tied")


def _build_top_tree(subroots: DataFrame, fan_out: int) -> tuple[str | None, DataFrame]:
    """Return the root hash, and each group's ``subroot`` node with its ``proof``."""
    sources = subroots.select(
        F.lit("").alias("group"), F.col("group").alias("source"), "digest"
    )
    sources = number_rows(sources, ["group"], ["source"], "position")
    sources, n_sources = materialize_with_metrics(
        sources.withColumn("position", F.col("position") - 1), "subroots", F.count("*")
    )
    levels, root_node = _build_levels(sources, n_sources, fan_out)
    empty_proof = F.array().cast(_PROOF_SCHEMA).alias("proof")
    proofs = _propagate_proofs(
        root_node.select(*_NODE_KEY, empty_proof), levels, fan_out
    ).join(sources, _NODE_KEY)
    proofs = proofs.selectExpr(
        "source AS group", "0L AS position", "digest AS subroot", "proof"
    )
    return root_node.first().digest if n_sources else None, proofs


def build_manifest(
    docs: DataFrame, *, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build the Merkle tree of all rows, ordered by ``source`` and ``doc_id``.

    A leaf is the SHA-256 of the row's ``fields``, each encoded as its byte length, a colon and its
    text, or as a hyphen if null. Empty and null texts therefore hash differently, and texts are
    never truncated. Each group of ``fan_out`` consecutive nodes (the last may be smaller) is
    replaced by the hash of their hex digests until one node remains. Sources are ordered by their
    UTF-8 bytes, nulls first.

    Every row becomes a leaf, including duplicates. Null ids sort first within their source, and
    duplicate ids are ordered by leaf digest. An empty table has no root. Other columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    leaves = materialize(_build_leaves(docs, fields), "leaves")
    index, max_group_size, n_crowded = materialize_with_metrics(
        bitmap_rank.build_index(leaves, "doc_id"),
        "ranks",
        F.max(F.col("before") + F.col("n_rows")),
        F.count_if("is_crowded"),
    )
    tied = _rank_tied_leaves(leaves, index, n_crowded)
    ranked = bitmap_rank.with_ranks(leaves, "doc_id", index).filter(
        F.isnotnull("position")
    )
    (leaf_level, *upper_levels), subroots = _build_levels(
        ranked.unionByName(tied), max_group_size or 0, fan_out
    )
    root, subroot_proofs = _build_top_tree(subroots, fan_out)
    branches = leaf_level.hint("merge").join(
        _propagate_proofs(subroot_proofs, upper_levels, fan_out), _NODE_KEY
    )
    return Manifest(root, fields, fan_out, index, tied, branches)


def _locate(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    located = bitmap_rank.with_ranks(leaves, "doc_id", manifest.index)
    if manifest.tied.isEmpty():
        return located
    for join_key in (F.col("digest"), F.struct("group", "doc_id")):
        first_positions = manifest.tied.groupBy(join_key.alias("key")).agg(
            F.min("position").alias("first")
        )
        located = located.join(
            materialize(first_positions, "ties"), join_key == F.col("key"), "left"
        )
        located = located.select(
            *leaves.columns, F.coalesce("position", "first").alias("position")
        )
    return located


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda digest, step: _hash(step.left, digest, step.right)
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row's current content against the leaf recorded for its source and id.

    Returns ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``proof`` (the ``left`` and
    ``right`` siblings at each level), the ``folded_root`` recomputed from the row and that proof,
    and a ``verified`` flag. The input may be any subset of the corpus, including an empty one.

    If several leaves share a row's id, the first with a matching digest is used, falling back to
    the first overall. A row that is not in the manifest gets only the root and fails verification.
    Other columns are ignored.
    """
    leaves = _assign_parents(
        _locate(_build_leaves(docs, manifest.fields), manifest), manifest.fan_out
    )
    # Salt null positions to avoid skewing the join. Negative positions never match a branch.
    salted_position = -1 - F.pmod(F.xxhash64("digest"), 2**32)
    leaves = leaves.withColumn("position", F.coalesce("position", salted_position))
    joined = leaves.hint("merge").join(manifest.branches, _NODE_KEY, "left")
    root = F.lit(manifest.root).cast("string")
    return (
        joined.withColumn("proof", _extend_proof())
        .select(
            "doc_id",
            F.get("slots", "slot").alias("leaf"),
            "subroot",
            root.alias("root"),
            "proof",
            compute_root_from_proof("digest", "proof").alias("folded_root"),
        )
        .withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the recorded ``doc_id`` and ``source`` pairs that are missing from ``docs``.

    Inclusion proofs cannot detect deletions. Only bitmaps are compared, so no text is read. An id
    is reported once per source, even if it was recorded several times, and only if all of its rows
    are missing. Null counts as a valid id and source. For an empty table, all pairs are reported.
    Rows that are not in the manifest and other columns are ignored.
    """
    missing = bitmap_rank.find_missing_ids(
        _build_leaves(docs, ["doc_id"]), "doc_id", manifest.index
    )
    source = F.when(F.col("group") != "", F.substr("group", F.lit(2)))
    return missing.select("doc_id", source.alias("source"))
