"""The trie of conversation prefixes, with sums over its subtrees by the Euler-tour technique.

Conversations that start with the same turns share a path from the root.  To sum over every
subtree without walking the tree level by level, each node gets an enter and an exit arc, and
the arcs are linked into the one tour that a depth-first walk would take.  Ranking this list
gives each arc the sums over all arcs before it; a subtree's sum is the difference between
its node's two arcs.

The list is ranked in two steps.  Nodes with equal first turns lie in the same partition, so
most links stay inside one and are followed there; what is left is a list of whole stretches,
which is ranked in one task if it is small and by pointer doubling over joins if it is not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfacets.operators.common import materialize_small, maybe_broadcast, running_totals, stage

# Arcs that one task follows, and the longest list of stretches ranked in one task.
TASK_ARCS = 1 << 20
# Characters of a text that order rows which agree in conversation, turn and role.
ORDER_CHARS = 100
# Turns at the start of a conversation that decide where its nodes lie.
LEAD_TURNS = 4
# Ids joined into one piece of text before they are hashed in order.
JOINED_IDS = 10_000
# Largest table of stretches sent to all executors.
BROADCAST_STRETCHES = 200_000

KEY = ["k1", "k2"]
SUMS = ["leaves", "tokens"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, their number from 1 in their conversation.

    Turns are in order of ``turn``, null first; where it ties, of role and text.  A null role
    or text becomes empty.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.substring("text", 1, ORDER_CHARS).asc(), F.md5("text").asc()]
    return running_totals(rows, ["conv_id"], order, {"place": F.lit(1)})


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, the key of the conversation up to this turn, the
    key up to the turn before as ``p1`` and ``p2``, and the turn's code points.

    A key is the sum of a 128-bit digest of each turn with its place, kept in four parts so that
    the sums of up to 2^31 turns fit.
    """
    rows = ordered_turns(turns)
    digest = F.md5(F.concat_ws("|", "place", F.length("role"), "role", "text"))
    four = {f"s{k}": F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)}
    small = rows.select("conv_id", F.col("place").alias("depth"), F.length("text").cast("long").alias("chars"),
                        *[c.alias(f"own_{n}") for n, c in four.items()])
    sums = running_totals(small, ["conv_id"], [F.col("depth")], {n: F.col(f"own_{n}") for n in four})

    def key(parts: list[Column], names: list[str]) -> list[Column]:
        low = [p.bitwiseAND(F.lit((1 << 32) - 1)) for p in parts]
        return [F.shiftleft(low[2 * k], 32).bitwiseOR(low[2 * k + 1]).alias(name) for k, name in enumerate(names)]

    return sums.select("conv_id", "depth", "chars", *key([F.col(n) for n in four], KEY),
                       *key([F.col(n) - F.col(f"own_{n}") for n in four], ["p1", "p2"]))


def _ends_digest(ends: DataFrame) -> DataFrame:
    """Per key, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Many tasks join the ids into pieces of text; only the hash itself runs through a key's pieces in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            k1, k2, ids = (batch.column(c).to_numpy() for c in (*KEY, "conv_id"))
            edges = np.flatnonzero((np.diff(k1) != 0) | (np.diff(k2) != 0)) + 1
            cuts = np.union1d(np.concatenate([[0], edges]), np.arange(0, len(ids), JOINED_IDS)).astype(np.int64)
            stops = [*cuts[1:].tolist(), len(ids)]
            yield pa.RecordBatch.from_pydict({
                "k1": pa.array(k1[cuts]), "k2": pa.array(k2[cuts]), "first": pa.array(ids[cuts]),
                "ids": pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts.tolist(), stops)], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if (k1, k2) == open_key:
                    state.update(b"," + ids.encode())
                    continue
                if open_key:
                    done.append((*open_key, state.hexdigest()))
                open_key, state = (k1, k2), hashlib.sha256(ids.encode())
            yield packed(done)
        if open_key:
            yield packed([(*open_key, state.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                           enumerate((pa.int64(), pa.int64(), pa.string()))], names=["e1", "e2", "ends_sha256"])

    pieces = (ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
              .mapInArrow(join, "k1 long, k2 long, first long, ids string"))
    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first")
            .mapInArrow(digest, "e1 long, e2 long, ends_sha256 string"))


def _follow(ids: np.ndarray, following: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the links among the given elements of a list, all at once by pointer doubling.

    For each element: the first of its stretch (as an index), the sums over the elements of
    the stretch before it, and whether it is the last one.
    """
    n = len(ids)
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, following, sorter=order), n - 1)]
    linked = ids[at] == following
    first = np.arange(n)
    before = np.zeros_like(sums)
    first[at[linked]] = np.flatnonzero(linked)
    before[at[linked]] = sums[linked]
    while True:
        further = first[first]
        if (further == first).all():
            return first, before, ~linked
        before = before + before[first]
        first = further


def rank_list(arcs: DataFrame, task_arcs: int = TASK_ARCS) -> DataFrame:
    """The sums over all elements before each one of a linked list.

    ``arcs`` has ``arc``, ``following`` (the next element; -1 after the last) and ``SUMS``.  Links
    between elements with near ids are cheap, others cost a join.  Returns ``arc`` and ``SUMS``.
    """
    fields = ", ".join(f"{c} long" for c in SUMS)
    parts = max(1, -(-arcs.count() // task_arcs))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        ids, following = (table.column(c).to_numpy() for c in ("arc", "following"))
        sums = np.stack([table.column(c).to_numpy() for c in SUMS], 1)
        first, before, last = _follow(ids, following, sums)
        whole = np.where(last[:, None], before + sums, 0)
        columns = {"arc": ids, "first": ids[first], "following": np.where(last, following, -2)}
        columns |= {c: before[:, k] for k, c in enumerate(SUMS)} | {f"all_{c}": whole[:, k] for k, c in enumerate(SUMS)}
        yield from pa.table(columns).to_batches(1 << 16)

    schema = f"arc long, first long, following long, {fields}, " + ", ".join(f"all_{c} long" for c in SUMS)
    dealt = arcs.coalesce(1) if parts == 1 else arcs.repartitionByRange(parts, "arc")
    local = stage(dealt.mapInArrow(stretches, schema), "stretches")
    if parts == 1:
        return local.select("arc", *SUMS)
    rest = stage(local.where("following != -2").select(F.col("first").alias("arc"), "following",
                                                       *[F.col(f"all_{c}").alias(c) for c in SUMS]), "stretch_list")
    small = rest.count() <= task_arcs
    starts = rank_list(rest, task_arcs) if small else _doubled(rest)
    starts, few = materialize_small(starts.select(F.col("arc").alias("start"), *[F.col(c).alias(f"start_{c}") for c in SUMS]),
                                    BROADCAST_STRETCHES)
    return (local.join(maybe_broadcast(starts, few), F.col("first") == F.col("start"))
            .select("arc", *[(F.col(c) + F.col(f"start_{c}")).alias(c) for c in SUMS]))


def _doubled(rest: DataFrame) -> DataFrame:
    """``rank_list`` by pointer doubling: in every round each element adds what the one it points
    to has summed up, and then points as far again."""
    total = rest.agg(*[F.sum(c).alias(c) for c in SUMS]).first()
    while not rest.where("following != -1").isEmpty():
        ahead = rest.select(F.col("arc").alias("__at"), F.col("following").alias("__following"),
                            *[F.col(c).alias(f"__{c}") for c in SUMS])
        further = (rest.join(ahead, F.col("following") == F.col("__at"))
                   .select("arc", F.col("__following").alias("following"), *[(F.col(c) + F.col(f"__{c}")).alias(c) for c in SUMS]))
        rest = stage(rest.where("following = -1").union(further), "doubled")
    return rest.select("arc", *[(F.lit(total[c]) - F.col(c)).alias(c) for c in SUMS])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_arcs: int = TASK_ARCS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has conv_id (whole numbers), turn, role and text, ordered as ``ordered_turns`` says;
    repeated rows are turns of their own, and other columns are ignored.  ``conversations`` may
    list further conv_ids, whose conversations have no turns.  Rows with a null conv_id belong
    to no conversation.  Without conversations there are no nodes.

    A node's members are the conversations that start with it.  Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, the members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree, itself included; ``saved_tokens``, what its
    subtree saves if each shared turn is kept once, in code points; ``ends_sha256``, over the
    ids of the members that end here, ascending and joined by commas.
    """
    prefixes = stage(_prefixes(turns.where("conv_id is not null")), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    none = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", none.alias("depth"), none.alias("chars"),
                                  *[none.alias(k) for k in (*KEY, "p1", "p2")])
    steps = stage(prefixes.unionByName(roots), "steps")
    nodes = steps.groupBy("depth", *KEY, "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"))

    # Nodes of conversations with equal first turns lie side by side.
    leads = [f"lead{k}" for k in range(1, LEAD_TURNS + 1)]
    ways = steps.groupBy(F.col("conv_id").alias("way")).agg(
        *[F.max(F.when(F.col("depth") == k, F.col("k1"))).alias(lead) for k, lead in enumerate(leads, 1)])
    nodes = stage(nodes.join(ways, F.col("conv_id") == F.col("way"))
                  .repartitionByRange(*leads, "conv_id", "depth").sortWithinPartitions(*leads, "conv_id", "depth")
                  .drop("way", *leads).withColumn("node", F.monotonically_increasing_id()), "nodes")

    above = nodes.select(F.col("k1").alias("a1"), F.col("k2").alias("a2"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").join(above, (F.col("p1") == F.col("a1")) & (F.col("p2") == F.col("a2")))
    children = stage(running_totals(below.select("node", "parent", "parent_conv_id"), ["parent"], [F.col("node")],
                                    {"place": F.lit(1)}), "children")
    counts = children.groupBy(F.col("parent").alias("of")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = stage(nodes.join(children, "node", "left").join(counts, F.col("node") == F.col("of"), "left")
                 .select("node", "depth", *KEY, "conv_id", "parent", "parent_conv_id", "place", "n_convs",
                         F.coalesce("n_children", F.lit(0)).alias("n_children"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "tree")

    # The enter arc of node v is 2v, its exit arc 2v + 1.
    child = children.select(F.col("parent").alias("__of"), F.col("place").alias("__place"), F.col("node").alias("__child"))
    into, out = 2 * F.col("node"), 2 * F.col("node") + 1
    enter = tree.join(child.where("__place = 1"), F.col("node") == F.col("__of"), "left").select(
        into.alias("arc"), F.coalesce(2 * F.col("__child"), out).alias("following"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("saved").alias("tokens"))
    leave = tree.join(child, (F.col("parent") == F.col("__of")) & (F.col("place") + 1 == F.col("__place")), "left").select(
        out.alias("arc"), F.coalesce(2 * F.col("__child"), 2 * F.col("parent") + 1, F.lit(-1)).alias("following"),
        none.alias("leaves"), none.alias("tokens"))
    sums = rank_list(stage(enter.union(leave), "arcs"), task_arcs)

    sign = F.when(F.col("arc") % 2 == 0, -1).otherwise(1)
    subtrees = sums.groupBy(F.shiftright("arc", 1).alias("top")).agg(*[F.sum(sign * F.col(c)).alias(c) for c in SUMS])
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv_id", "last.k1", "last.k2")
    ends = _ends_digest(last)
    return (tree.join(subtrees, F.col("node") == F.col("top"))
            .join(ends, (F.col("k1") == F.col("e1")) & (F.col("k2") == F.col("e2")), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("tokens").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
