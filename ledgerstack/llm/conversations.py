"""The tree of common beginnings of conversations, as used to share work between them.

Conversations are sorted by their turns and cut into ranges. Each range becomes a ternary
search tree of turns, which settles every node that no other range can hold. Only the nodes
along a range's first and last conversation may continue in a neighbour; those are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.session import stored

#: Turns that one search tree holds, which bounds a task's memory, and conversation ids listed in one row.
TURNS_A_TREE, IDS_A_ROW = 500_000, 1_000
KEY_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
_NODE = ("shard long, place int, parent_place int, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, turn binary, n_words long, first_id long, ids binary")
_MERGED = ("shard long, place int, node long, first boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long")
_COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class TurnTree:
    """A ternary search tree of sequences of numbers; node 0 is the empty sequence.

    Each node knows the node it continues (``up``), which always has a smaller number.
    """

    def __init__(self) -> None:
        self.turn, self.up = [-1], [0]
        self._lower, self._higher, self._next = [0], [0], [0]

    def _new(self, turn: int, up: int) -> int:
        self.turn.append(turn)
        self.up.append(up)
        for links in (self._lower, self._higher, self._next):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node of ``turns``, made if there is none."""
        at = 0
        for turn in turns:
            node, links, above = self._next[at], self._next, at
            while node and self.turn[node] != turn:
                links, above = (self._lower if turn < self.turn[node] else self._higher), node
                node = links[node]
            if not node:
                node = links[above] = self._new(turn, at)
            at = node
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from 0 to ``node``."""
        nodes = [node]
        while node:
            node = self.up[node]
            nodes.append(node)
        return nodes[::-1]


def _medians_first(size: int) -> Iterator[int]:
    """0 to ``size`` - 1, the middle of each stretch before what lies on its sides."""
    stretches = [(0, size)]
    for low, high in stretches:
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _tree_rows(shard: int, conversations: pa.Table) -> pa.RecordBatch:
    """All nodes of one range of sorted conversations, those on its borders with what is known of them."""
    ids, paths, words = (conversations.column(i).combine_chunks() for i in range(3))
    ids = ids.to_numpy()
    flat = pa.array([b"".join(paths.to_pylist())], pa.binary()).buffers()[2]
    ends = np.cumsum(np.diff(np.append(0, words.offsets.to_numpy()[1:] - words.offsets[0].as_py())))
    keys = pa.Array.from_buffers(pa.binary(KEY_BYTES), int(ends[-1]), [None, flat]).dictionary_encode()
    order = np.lexsort(np.frombuffer(b"".join(keys.dictionary.to_pylist()), ">u8").reshape(-1, 2).T[::-1])
    rank = np.argsort(order)
    turns = rank[keys.indices.to_numpy()]
    turn_words = np.zeros(len(order) + 1, np.int64)  # the last one for the root, which has no text
    turn_words[turns] = words.flatten().to_numpy()
    turns, starts = turns.tolist(), np.append(0, ends[:-1]).tolist()
    same = paths.dictionary_encode().indices.to_numpy()
    first = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    last = np.append(first[1:], len(ids))

    tree, node_of = TurnTree(), np.zeros(len(first), np.int64)
    for i in _medians_first(len(first)):
        row = first[i]
        node_of[i] = tree.insert(turns[starts[row]:ends[row]])
    size = len(tree.turn)
    place = np.full(size, -1)
    left, right = tree.path(node_of[0]), tree.path(node_of[-1])
    border = left + [n for n, other in zip(right, left + [-1] * len(right)) if n != other]
    place[border] = np.arange(len(border))

    up, inner = tree.up, (place < 0).tolist()
    n_words = turn_words[tree.turn].tolist()
    members, least, depth = [0] * size, [int(ids.max())] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, a, b in zip(node_of.tolist(), first.tolist(), last.tolist(), strict=True):
        members[node], least[node] = b - a, int(ids[a])
    for node in range(1, size):
        depth[node] = depth[up[node]] + 1
    for node in range(size - 1, 0, -1):
        above = up[node]
        members[above] += members[node]
        least[above] = min(least[above], least[node])
        if inner[node]:
            saved[node] += (members[node] - 1) * n_words[node]
            leaves[node] = leaves[node] or 1
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    digests = np.full(size, _digest(ids[:0]), object)
    listed = []
    for node, a, b in zip(node_of.tolist(), first.tolist(), last.tolist(), strict=True):
        if inner[node]:
            digests[node] = _digest(ids[a:b])
        else:
            listed += [(place[node], ids[i:min(b, i + IDS_A_ROW)]) for i in range(a, b, IDS_A_ROW)]

    up, more = np.array(up), len(listed)
    turn = np.array(tree.turn)
    spelled = keys.dictionary.cast(pa.binary()).take(pa.array(order))

    def column(values, missing=None, kind=None, extra=None) -> pa.Array:
        values = pa.array(values, kind, mask=missing)
        return pa.concat_arrays([values, pa.nulls(more, values.type) if extra is None else pa.array(extra, values.type)])

    inside, known = place < 0, place[up] < 0
    least = np.array(least)
    return pa.RecordBatch.from_arrays([
        column(np.full(size, shard), extra=[shard] * more),
        column(place, inside, pa.int32(), [p for p, _ in listed]),
        column(place[up], known | ~inside, pa.int32()),
        column(least), column(np.array(depth)), column(least[up], ~known | ~inside),
        *(column(np.array(x)) for x in (members, children, leaves, saved)),
        column(digests, ~inside, pa.string()),
        pa.concat_arrays([spelled.take(pa.array(turn, mask=inside | (turn < 0))), pa.nulls(more, pa.binary())]),
        column(np.array(n_words)),
        column(np.zeros(size, np.int64), np.ones(size, bool), extra=[int(i[0]) for _, i in listed]),
        column([None] * size, kind=pa.binary(), extra=[",".join(map(str, i.tolist())).encode() for _, i in listed])],
        names=[c.split()[0] for c in _NODE.split(", ")])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree after another from a partition's sorted conversations."""
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch.column(2).flatten())
        if turns >= TURNS_A_TREE:
            yield _tree_rows(shard, pa.Table.from_batches(held))
            shard, held, turns = shard + 1, [], 0
    if sum(map(len, held)):
        yield _tree_rows(shard, pa.Table.from_batches(held))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the border nodes of neighbouring ranges; they come in the order of ranges and places."""
    nodes: list[list] = []  # up, turn, words, smallest member, depth, members, children, leaves, saved
    path: list[int] = []
    shards, places, at = [], [], []
    for batch in batches:
        for shard, place, depth, turn, *counts in zip(*(batch.column(c).to_pylist() for c in (
                "shard", "place", "depth", "turn", "n_words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                strict=True):
            if depth < len(path) and nodes[path[depth]][1] == turn:
                known = nodes[path[depth]]
                known[3] = min(known[3], counts[1])
                known[5:] = [a + b for a, b in zip(known[5:], counts[2:], strict=True)]
            else:
                del path[depth:]
                nodes.append([path[-1] if path else 0, turn, *counts[:2], depth, *counts[2:]])
                path.append(len(nodes) - 1)
            shards.append(shard)
            places.append(place)
            at.append(path[depth])
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        node[7] = node[7] or 1
        node[8] += (node[5] - 1) * node[2]
        if i:
            above = nodes[node[0]]
            above[6] += 1
            above[7] += node[7]
            above[8] += node[8]
    seen = -1
    rows = []
    for shard, place, i in zip(shards, places, at, strict=True):
        up, _, _, conv_id, depth, *counts = nodes[i]
        rows.append((shard, place, i, i > seen, conv_id, depth, nodes[up][3] if depth else None, *counts))
        seen = max(seen, i)
    names = [c.split()[0] for c in _MERGED.split(", ")]
    if rows:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_()] + [pa.int64()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, listed in parts one after the other."""
    def rows() -> Iterator[tuple[int, str]]:
        node, running = None, None
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if at != node:
                    if running:
                        yield node, running.hexdigest()
                    node, running = at, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ids.as_py())
        if running:
            yield node, running.hexdigest()

    for node, digest in rows():
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest])], names=["node", "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn`` (orders a conversation's turns, null first), ``role`` and ``text``;
    a null role or text counts as empty, and rows without ``conv_id`` are left out. Turns with one number
    follow by role, then by an order of texts that doesn't depend on that of the rows. ``conversations``
    may list the ``conv_id`` of further conversations, which have no turns.

    Returns per node: ``conv_id``, the smallest one that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, that of the node one turn shorter (null for the root); ``n_convs``, how many begin
    so; ``n_children``; ``n_leaves``, the nodes below it, or itself, that nothing continues; ``saved_tokens``,
    the words of turns that need no second reading if all conversations below it share their beginnings;
    and ``ends_sha256``, the SHA-256 of the ids that end there, ascending and joined by commas. Without
    any conversation there is no node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # one digest for both: the role's length keeps them apart
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    keyed = turns.select("conv_id", F.struct("turn", role.alias("role"), key.alias("key"),
                                             F.regexp_count(text, F.lit(WORD)).alias("n_words")).alias("turn"))
    if conversations is not None:
        keyed = keyed.union(conversations.select("conv_id", F.lit(None).cast(keyed.schema["turn"].dataType)))
    listed = keyed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    rows = stored(listed.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"),
                                F.col("turns.n_words").alias("words")), "conversations")
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(rows.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_plant, _NODE), "turn-trees")
    # at most two conversations' nodes for each range
    border = found.where("place IS NOT NULL AND ids IS NULL")
    merged = stored(border.coalesce(1).sortWithinPartitions("shard", "place").mapInArrow(_merge, _MERGED), "border-nodes")
    place = merged.select("shard", "place", "node", F.col("conv_id").alias("at_conv_id"))
    ends = (found.where("ids IS NOT NULL").select("shard", "place", "first_id", "ids").join(place, ["shard", "place"])
            .repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids")
            .mapInArrow(_hash_lists, "node long, ends string"))
    inner = found.where("place IS NULL")
    below = (inner.where("parent_place IS NOT NULL").drop("place", "parent_conv_id").withColumnRenamed("parent_place", "place")
             .join(place, ["shard", "place"]).withColumnRenamed("at_conv_id", "parent_conv_id"))
    top = merged.where("first").join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)))
    columns = [*_COUNTS, "ends_sha256"]
    return inner.where("parent_place IS NULL").select(columns).union(below.select(columns)).union(top.select(columns))
