"""A trie of the turns that conversations begin with, to encode shared beginnings once.

Conversations are cut into blocks of a few turns, and each block is known by a
digest of all turns up to its end. Conversations with equal digests share every
turn of the block, so they are first grouped block by block, and a group counts
as one from there on, however many members it has. Only where several groups
follow the same beginning can they part inside a block; there, and only there,
the turns are grouped one by one.

What a node's subtree saves needs no walk through the tree. Of the
conversations through a node, the smallest one has to be encoded; each other
one shares a beginning with a smaller conversation, and saves that beginning
from the node on. So sums over a node's members give the sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linejoin.operators.ordering import with_global_position
from linejoin.operators.running import TOTAL, XOR, with_earlier
from linejoin.session import materialize, materialize_at, remove_scratch

BLOCK_TURNS = 8
WORD = r"[^\x20\x09-\x0D]+"
#: Conversations whose ids are joined into one piece of text before a node's list is hashed.
_IDS_PER_PIECE = 1 << 16
#: Neighbouring rows of one conversation that a join brings together in one task.
_ROWS_PER_STRETCH = 1_000_000


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth``; the
    root has depth 0. ``n_convs`` counts the conversations that begin so,
    ``n_children`` the beginnings one turn longer, ``n_leaves`` the longest ones
    below. ``saved_tokens`` are the words of the subtree's turns that need no
    second encoding, and ``ends_sha256`` is the digest of the comma-joined ids
    that end here.

    Turns are taken in order of ``turn``, nulls first; turns that share a number
    stand in an order that their contents decide. A null role or text is an
    empty one. ``conversations`` may name ids without any turn, which belong to
    the root alone. Rows without a ``conv_id`` are left out, and other columns
    too. No conversation gives no rows.
    """
    grouped, path = materialize_at(_turn_blocks(turns, block_turns), "turn-blocks")
    blocks = materialize(_paths(grouped, conversations), "turn-paths")
    remove_scratch(turns.sparkSession, path)
    member = [F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")]
    nodes = _per_node(blocks, member, [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")])
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "turn-nodes")

    # The smallest member of a node is also that of all nodes below it on its own path.
    firsts = nodes.groupBy("conv_id").agg(F.min("words_before").alias("shared"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct("block", "last", "words_after")).alias("end")).select("conv_id", "end.*")
    shared = ends.join(firsts, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "words_after").alias("shared"), F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        _stretches(F.lit(0), F.col("block")),
    )
    sums = [F.sum("shared").alias("shared"), F.sum("n_leaves").alias("n_leaves")]
    first_shared = F.min(F.struct("conv_id", "shared"))
    valued = blocks.withColumn("stretch", _stretch(F.col("block"))).join(shared, ["conv_id", "stretch"])
    below = _per_node(valued, [first_shared.alias("first"), *sums], [F.min("first").alias("first"), *sums])
    below = materialize(below.select("node", "first", "shared", "n_leaves"), "turn-sums")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("words_before")
    return (
        nodes.join(parents, "parent", "left")
        .join(below, "node")
        .join(_ids_digests(ends.select(F.col("last").alias("node"), "conv_id")), "node", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _digest(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _stretch(position: Column) -> Column:
    return F.floor(position / _ROWS_PER_STRETCH)


def _stretches(first: Column, last: Column) -> Column:
    """One row per stretch of positions, so that a very long conversation is joined in many tasks."""
    return F.explode(F.sequence(_stretch(first), _stretch(last))).alias("stretch")


def _turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation's turns in blocks: digests and words of the turns, and of the block."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digests = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    order = [F.col("conv_id"), *(F.col(c).asc_nulls_first() for c in ("turn", "a", "b"))]
    numbered = with_global_position(digests, order)
    starts = numbered.groupBy("conv_id").agg(F.min("pos").alias("start"), F.max("pos").alias("end"))
    starts = starts.select("conv_id", "start", _stretches(F.col("start"), F.col("end")))
    depth = (F.col("pos") - F.col("start") + 1).cast("int")
    placed = numbered.withColumn("stretch", _stretch(F.col("pos"))).join(starts, ["conv_id", "stretch"]).select(
        "conv_id", depth.alias("depth"), F.xxhash64(depth, "a").alias("a"), F.xxhash64(depth, "b").alias("b"), "words"
    )
    return placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"),
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("turns"),
    )


def _paths(blocks: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Blocks with the digests before and after them, and the nodes of their turns; the root stands in each first block."""
    before = with_earlier(blocks, "conv_id", "block", {"before_a": (XOR, "a"), "before_b": (XOR, "b"), "words_before": (TOTAL, "words")})
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(blocks, "conv_id", "left_anti")
        before = before.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("block")), allowMissingColumns=True)

    # The state after each turn: digest of the path so far, and its words.
    state = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for c, n in (("before_a", "a"), ("before_b", "b"), ("words_before", "words"))])
    n_turns = F.coalesce(F.size("turns"), F.lit(0))
    states = F.transform(
        F.sequence(F.lit(0), n_turns),
        lambda i: F.aggregate(
            F.slice("turns", F.lit(1), i), state,
            lambda s, t: F.struct(s.a.bitwiseXOR(t.a).alias("a"), s.b.bitwiseXOR(t.b).alias("b"), (s.words + t.words).alias("words")),
        ),
    )
    root = F.struct(
        F.lit(0).alias("depth"), _digest(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("node"),
        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("words_before"),
    )
    own = F.transform(
        "turns",
        lambda t, i: F.struct(
            t.depth.alias("depth"), _digest(F.get("states", i + 1).a, F.get("states", i + 1).b).alias("node"),
            _digest(F.get("states", i).a, F.get("states", i).b).alias("parent"), F.get("states", i).words.alias("words_before"),
        ),
    )
    with_states = before.select("conv_id", "block", F.coalesce("turns", F.array().cast(before.schema["turns"].dataType)).alias("turns"), states.alias("states"))
    first, last = F.get("states", F.lit(0)), F.get("states", F.size("states") - 1)
    return with_states.select(
        "conv_id", "block", _digest(first.a, first.b).alias("first"), _digest(last.a, last.b).alias("last"), last.words.alias("words_after"),
        F.when(F.col("block") == 0, F.concat(F.array(root), own)).otherwise(own).alias("nodes"),
    )


def _per_node(blocks: DataFrame, of_group: list[Column], of_node: list[Column]) -> DataFrame:
    """Aggregates over each node's members, first per group of equal blocks, then per turn where groups part."""
    groups = blocks.withColumnsRenamed({"first": "from", "last": "to"}).groupBy("block", "from", "to").agg(F.first("nodes").alias("nodes"), *of_group)
    alone = groups.groupBy("block", "from").agg(F.count(F.lit(1)).alias("n"), F.first("to").alias("to")).where("n = 1").select("block", "to")
    place = ["node", "depth", "parent", "words_before"]

    def turn_by_turn(some: DataFrame) -> DataFrame:
        return some.select(F.explode("nodes").alias("of_turn"), "*").select("of_turn.*", *[c for c in some.columns if c not in ("block", "from", "to", "nodes")])

    apart = turn_by_turn(groups.join(alone, ["block", "to"], "left_anti")).groupBy(*place).agg(*of_node)
    return apart.unionByName(turn_by_turn(groups.join(alone, ["block", "to"], "left_semi")))


def _ids_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas.

    The digest of a list can only be taken from its start to its end. Ids are
    joined into pieces of text first, so a node where very many conversations
    end passes through its task as a few long pieces, one after the other.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / _IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    made = ordered.mapInArrow(run, "a long, b long, ends_sha256 string")
    return made.select(_digest(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["a", "b", "ends_sha256"])
