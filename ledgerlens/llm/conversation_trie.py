"""Prefixes that conversations share, and the text that a trainer saves by computing each of them once.

Every distinct beginning of a conversation is a node of a tree. Conversations become paths, ``TURN`` bytes for each turn,
and equal ones are counted together. The sorted paths are dealt to shards by range, so that a shard holds neighbours.
It writes its tree as balanced parentheses, in which a subtree is what lies between a parenthesis and its partner. The
partner is found through blocks that know their lowest excess of open parentheses. Sums over a subtree are then the
difference of two running sums.

Only the first and the last path of a shard can have nodes in common with other shards. These spines are few; one more
tree merges them. A node's text is never moved: a path has its digest and length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .byte_bpe import spread
from .range_minimum import RangeMinimum

#: Bytes of a turn in a path: 16 of a digest of role and text, 4 of the text's length in characters.
TURN = 20
#: Turns that make a shard's tree, and parentheses in a block.
SHARD, BLOCK = 200_000, 32
HIGH = np.iinfo(np.int64).max
NODE = "node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_chars long"
#: What a spine passes on for each of its nodes, without the subtrees of other spine nodes.
PARTS = ("first", "members", "children", "leaves", "saved")
SPINE = "path binary, " + ", ".join(f"{p} array<long>" for p in PARTS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``node``, the digest of the path, for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, NULL first, and those with
    the same number by their content; a NULL role or text counts as empty. Turns without ``conv_id`` belong to no
    conversation. ``conversations`` may name more ids, whose conversations have no turns. The turns of one conversation
    meet in one task, each as a digest.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    each = turns.select(F.col("conv_id").cast("long"), F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("key")).alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    own = each.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    return own.select("conv_id", path.alias("path")).withColumn("node", F.unhex(F.md5("path")))


def shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differs = (int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length()
    return (8 * n - differs) // 8 // TURN


def closing(excess: np.ndarray, opened: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """For each open parenthesis its partner: the first place after it where fewer are open.

    Looks through the rest of its own block, then climbs a tree of the blocks' lowest excess until a later part is low
    enough, and descends to the first such block. A highest excess would only be needed to search for a rise.
    """
    low = int(excess.min()) - 1
    size = 1 << max(0, (len(excess) // block).bit_length())
    blocks = np.full((size, block), low, np.int64)
    blocks.ravel()[:len(excess)] = excess
    lowest = [blocks.min(axis=1)]
    while len(lowest[-1]) > 1:
        lowest.append(lowest[-1].reshape(-1, 2).min(axis=1))
    below, at = excess[opened], opened // block
    near = (blocks[at] < below[:, None]) & (np.arange(block) > (opened % block)[:, None])
    found = near.any(axis=1)
    out = at * block + near.argmax(axis=1)
    far = np.flatnonzero(~found)
    at, level, climbing = at[far], np.zeros(len(far), np.int64), np.ones(len(far), bool)
    for k, row in enumerate(lowest[:-1]):
        on = np.flatnonzero(climbing)
        stop = (at[on] % 2 == 0) & (row[at[on] | 1] < below[far[on]])
        at[on] = np.where(stop, at[on] | 1, at[on] // 2)
        level[on[stop]], climbing[on[stop]] = k, False
    for k in range(len(lowest) - 1, 0, -1):
        on = np.flatnonzero(level == k)
        left = 2 * at[on]
        at[on], level[on] = left + (lowest[k - 1][left] >= below[far[on]]), k - 1
    out[far] = at * block + (blocks[at] < below[far][:, None]).argmax(axis=1)
    return out


class PathTree:
    """The tree of sorted, distinct paths. Nodes are numbered as their parentheses open; 0 is the root."""

    def __init__(self, paths: list[bytes]):
        lengths = np.array([len(p) // TURN for p in paths], np.int64)
        self.shared = np.array([0, *(shared_turns(a, b) for a, b in pairwise(paths))], np.int64)
        new = lengths - self.shared
        self.ends = np.cumsum(new)  # the node at which each path ends
        self.depth = np.concatenate([[0], spread(self.shared + 1, new)])
        self.chars = np.concatenate([[0], *(np.frombuffer(p, ">u4").reshape(-1, 5)[s:, 4] for p, s in zip(paths, self.shared))]).astype(np.int64)
        closed = np.concatenate([[0], lengths[:-1]]) - self.shared
        steps = np.stack([closed, new], axis=1).ravel()
        signs = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(paths)), steps), np.full(lengths[-1] + 1, -1)])
        opened = np.flatnonzero(signs == 1)
        close = closing(np.cumsum(signs), opened)
        self.last = np.searchsorted(opened, close)  # nodes opened before the partner: where each subtree ends
        self.leaf = signs[opened + 1] == -1
        number = np.arange(len(opened))
        order = np.argsort(self.depth, kind="stable")
        by_depth = self.depth[order] * len(number) + order
        above = np.searchsorted(by_depth, (self.depth - 1) * len(number) + number) - 1
        self.parent = np.where(number > 0, order[np.maximum(above, 0)], -1)

    def subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over every node's subtree, its top included."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.last] - total[:-1]

    def names(self, paths: list[bytes]) -> np.ndarray:
        """Digest of the turns down to each node."""
        out = [hashlib.md5(b"", usedforsecurity=False).digest()]
        for path, shared in zip(paths, self.shared.tolist()):
            prefix = hashlib.md5(path[:shared * TURN], usedforsecurity=False)
            for at in range(shared * TURN, len(path), TURN):
                prefix.update(path[at:at + TURN])
                out.append(prefix.digest())
        return np.array(out, object)

    def figures(self, first: np.ndarray, members: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray) -> dict[str, np.ndarray]:
        """Totals of every subtree. The arguments are what each node has outside this tree."""
        convs = self.subtree(members)
        kids = children + np.bincount(self.parent[1:], minlength=len(children))
        own = (convs - 1) * self.chars
        return {"first": RangeMinimum(first)(np.arange(len(first)), self.last), "members": convs, "children": kids,
                "leaves": self.subtree(leaves + (kids == 0)), "saved": self.subtree(saved + own), "own": own}


def node_rows(tree: PathTree, names: np.ndarray, figures: dict[str, np.ndarray], own: np.ndarray, apart: np.ndarray) -> dict[str, pa.Array]:
    """Rows of the nodes ``own``. Those in ``apart`` have a parent whose ``conv_id`` another shard may know."""
    parent = tree.parent[own]
    known = (parent >= 0) & ~apart[own]
    return {"node": pa.array(names[own], pa.binary()), "parent": pa.array(np.where(apart[own], names[parent], None), pa.binary()),
            "conv_id": pa.array(figures["first"][own]), "parent_conv_id": pa.array(figures["first"][parent], mask=~known),
            "depth": pa.array(tree.depth[own]), "n_convs": pa.array(figures["members"][own]), "n_children": pa.array(figures["children"][own]),
            "n_leaves": pa.array(figures["leaves"][own]), "saved_chars": pa.array(figures["saved"][own])}


def shard_rows(paths: list[bytes], first: np.ndarray, members: np.ndarray) -> Iterator[dict[str, pa.Array]]:
    """The finished nodes of a shard, then its spines."""
    tree = PathTree(paths)
    n = len(tree.depth)
    weight, lowest, none = np.zeros(n, np.int64), np.full(n, HIGH), np.zeros(n, np.int64)
    weight[tree.ends], lowest[tree.ends] = members, first
    figures = tree.figures(lowest, weight, none, none, none)
    ends = [np.arange(tree.ends[0] + 1), np.zeros(len(paths[-1]) // TURN + 1, np.int64)]
    reach = np.flatnonzero(tree.depth < len(ends[1]))
    np.maximum.at(ends[1], tree.depth[reach], reach)
    spine = np.zeros(n, bool)
    spine[np.concatenate(ends)] = True
    apart = np.concatenate([[False], spine[tree.parent[1:]]])
    yield node_rows(tree, tree.names(paths), figures, np.flatnonzero(~spine), apart)
    below = np.flatnonzero(spine)[1:]
    parts = {p: figures[p].copy() for p in PARTS}
    parts["leaves"] -= tree.leaf
    parts["saved"] -= figures["own"]
    for part, total in (("members", figures["members"]), ("leaves", figures["leaves"]), ("saved", figures["saved"]), ("children", np.ones(n, np.int64))):
        np.subtract.at(parts[part], tree.parent[below], total[below])
    rows = [(paths[0], ends[0], 0)] + [(paths[-1], ends[1], int(shared_turns(paths[0], paths[-1])) + 1)] * (len(paths) > 1)
    lists = {p: [[HIGH if p == "first" else 0] * skip + parts[p][own[skip:]].tolist() for _, own, skip in rows] for p in PARTS}
    yield {"path": pa.array([p for p, _, _ in rows], pa.binary()), **{p: pa.array(v, pa.list_(pa.int64())) for p, v in lists.items()}}


def merged_spines(rows: pa.Table) -> dict[str, pa.Array]:
    """The nodes on the spines of all shards."""
    paths = rows["path"].to_pylist()
    tree = PathTree(paths)
    total = {p: np.full(len(tree.depth), HIGH if p == "first" else 0, np.int64) for p in PARTS}
    on = np.zeros(1, np.int64)
    for i, (path, shared, end) in enumerate(zip(paths, tree.shared.tolist(), tree.ends.tolist())):
        on = np.concatenate([on[:shared + 1], np.arange(end - len(path) // TURN + shared + 1, end + 1)])
        for p, sums in total.items():
            (np.minimum if p == "first" else np.add).at(sums, on, rows[p][i].values.to_numpy())
    return node_rows(tree, tree.names(paths), tree.figures(**total), np.arange(len(tree.depth)), np.zeros(len(tree.depth), bool))


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths`` (``conv_id``, ``path``), the empty one included.

    ``node`` is its digest, ``conv_id`` its smallest member, ``parent_conv_id`` that of the beginning one turn shorter,
    ``n_convs`` its members, ``n_children`` the ways to go on, ``n_leaves`` the distinct ends below it, and
    ``saved_chars`` the characters that need not be read again if it and all beginnings below it are read once each.
    Repeated ``conv_id`` count as often as they stand there. Without conversations, there are no nodes.
    """
    spark = paths.sparkSession
    distinct = written(spark, paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("members")), "conversation-paths")
    names = [c.split()[0] for c in f"{NODE}, {SPINE}".replace("array<long>", "").split(", ")]

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {c: pa.binary() if c in ("node", "parent", "path") else pa.list_(pa.int64()) if c in PARTS else pa.int64() for c in names}
        held, turns = [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            all_rows = pa.Table.from_batches(held)
            for rows in shard_rows(all_rows["path"].to_pylist(), all_rows["first"].to_numpy(), all_rows["members"].to_numpy()):
                n = len(next(iter(rows.values())))
                yield pa.RecordBatch.from_arrays([rows.get(c, pa.nulls(n, kinds[c])) for c in names], names)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                turns += batch["path"].nbytes // TURN
                if turns >= shard_turns:
                    yield from shard()
                    held, turns = [], 0
        if held:
            yield from shard()

    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    found = written(spark, ordered.mapInArrow(grown, f"{NODE}, {SPINE}"), "conversation-nodes")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], pa.schema([("path", pa.binary())]))])
        if rows.num_rows:
            yield pa.RecordBatch.from_pydict(merged_spines(rows))

    spines = found.where("path IS NOT NULL").select("path", *PARTS).repartition(1).sortWithinPartitions("path")
    top = written(spark, spines.mapInArrow(merged, NODE), "conversation-spines")
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    rest = found.where("node IS NOT NULL").join(above, "parent", "left")
    return rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known")).select(top.columns).unionByName(top).drop("parent")
