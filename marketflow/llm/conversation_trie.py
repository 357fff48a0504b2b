"""Prefix trie of conversations: which openings they share, and what serving each opening once would save.

A node is a distinct sequence of opening turns; its members are the
conversations that begin with it.  Conversations become rows of turn hashes,
which Spark deals out in ranges of their order, so that the members of a node
lie side by side:

1. Each range is padded into matrices and sorted.  Where a column first differs
   from the row above, new nodes start; sums over these runs give every depth.
2. Nodes on the first or last row of a range can go on in its neighbours. Only
   these rows, two to a range, are gathered and put through the same steps again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import stored

#: Turns that one task sorts at once; a turn takes about 200 bytes there.
RANGE_TURNS = 1_000_000
#: Turns that are padded and sorted together; longer conversations take several passes.
PAD_TURNS = 16
#: Stands for "no further turn", and sorts first.
PAD = np.iinfo(np.int64).min

NODE = "conv_id bigint, depth int, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
#: ``edge`` tells nodes on the first (0) and last (1) row of a range from the rest (null); ``parent_edge``
#: says on which of these rows the parent lies, if it does.
RANGE_NODE = (f"{NODE}, range bigint, edge int, parent_edge int, parent_conv_id bigint, a bigint, b bigint, "
              "chars int, ends array<bigint>")
EDGE_NODE = f"{NODE}, range bigint, edge int, parent_conv_id bigint, is_first boolean"


def turn_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row a conversation: ``conv_id`` and ``path``, its turns as hashes behind a common root."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # two hashes tell turns apart where one would meet its double in billions of rows; -2^63 is left for padding
    turn = F.struct(F.col("turn"), F.greatest(F.xxhash64(role, text), F.lit(int(PAD) + 1)).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"), F.char_length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))  # rows without a turn are not collected
    root = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), F.lit(0).alias("chars")))
    return (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.concat(root, F.transform("turns", lambda t: F.struct(t.a, t.b, t.chars))).alias("path")))


def sort_paths(turns: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the paths, and how many leading turns each shares with the one before it.

    Path i is ``turns[first[i]:first[i] + length[i]]``.  Equal paths keep their order.
    """
    order = np.arange(len(first))
    common = np.zeros(len(first), dtype=np.int64)
    group = np.zeros(len(first), dtype=np.int64)  # sorted rows of one group agree in all turns so far
    at = np.arange(len(first))
    for left in range(0, int(length.max()), PAD_TURNS):
        at = at[length[order[at]] >= left]
        rows = order[at]
        column = left + np.arange(min(PAD_TURNS, int(length[rows].max()) - left))
        filled = column < length[rows, None]
        matrix = np.full((*filled.shape, turns.shape[1]), PAD)
        matrix[filled] = turns[(first[rows, None] + column)[filled]]
        matrix = matrix.reshape(len(rows), -1)
        by = np.lexsort((*matrix.T[::-1], group[at]))
        order[at], matrix = rows[by], matrix[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        known = group[at][1:] != group[at][:-1]
        agree = (~changed[:, turns.shape[1] - 1::turns.shape[1]]).sum(axis=1)
        common[at[1:][~known]] = left + agree[~known]
        group[at] = np.append(0, np.cumsum(known | changed[:, -1]))
    return order, np.minimum(common, length[order])


@dataclass
class Trie:
    """Nodes of sorted paths, each before its descendants (preorder)."""

    row: np.ndarray  #: first row of each node
    rows: np.ndarray  #: number of its rows
    depth: np.ndarray
    parent: np.ndarray  #: the parent's number; -1 for the root
    node: np.ndarray  #: node of every turn of every row
    at: np.ndarray  #: where each node's first row holds its last turn
    _by_depth: np.ndarray
    _runs: np.ndarray
    _number: np.ndarray
    _after: np.ndarray

    @classmethod
    def of(cls, length: np.ndarray, common: np.ndarray) -> Trie:
        begin = np.cumsum(length) - length
        row = np.repeat(np.arange(len(length)), length)
        depth = np.arange(len(row)) - begin[row]
        new = depth >= common[row]
        by_depth = np.argsort(depth, kind="stable")  # the turns of a node are neighbours in this order
        runs = np.flatnonzero(new[by_depth])
        number = (np.cumsum(new) - 1)[by_depth[runs]]
        sizes = np.diff(np.append(runs, len(row)))
        node = np.empty(len(row), dtype=np.int64)
        node[by_depth] = np.repeat(number, sizes)
        rows = np.empty(len(runs), dtype=np.int64)
        rows[number] = sizes
        at = np.flatnonzero(new)
        parent = np.where(depth[at] > 0, node[at - 1], -1)
        started = np.append(0, np.cumsum(length - common))  # nodes that start before each row
        return cls(row[at], rows, depth[at], parent, node, at, by_depth, runs, number, started[row[at] + rows])

    def over_rows(self, add: np.ufunc, turn_values: np.ndarray) -> np.ndarray:
        """Values of the rows' turns, combined for each node."""
        out = np.empty(len(self.row), dtype=np.int64)
        out[self._number] = add.reduceat(turn_values[self._by_depth], self._runs)
        return out

    def over_subtree(self, node_values: np.ndarray) -> np.ndarray:
        """Sum over each node and all nodes below it."""
        before = np.append(0, np.cumsum(node_values))
        return before[self._after] - before[:-1]

    def over_children(self, node_values: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Sum over the children of each node that are in ``which``."""
        out = np.zeros(len(self.row), dtype=np.int64)
        which = which & (self.parent >= 0)
        np.add.at(out, self.parent[which], node_values[which])
        return out


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    filled = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(filled) if filled else None


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range; those on its first and last row are given as parts, turn by turn."""
    table = _table(batches)
    if table is None:
        return
    table = table.sort_by("conv_id").combine_chunks()
    path = table["path"].chunk(0)
    offsets = path.offsets.to_numpy()
    turn = path.values
    a, b, chars = (turn.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    first, length = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64)
    order, common = sort_paths(np.column_stack([a, b]), first, length)
    conv, first, length = table["conv_id"].to_numpy()[order], first[order], length[order]
    trie = Trie.of(length, common)
    last_turn = first[trie.row] + trie.depth
    smallest = trie.over_rows(np.minimum, np.repeat(conv, length))
    on_first, on_last = trie.row == 0, trie.row + trie.rows == len(conv)
    inner = ~(on_first | on_last)
    children = np.bincount(trie.parent[1:], minlength=len(trie.row))
    leaves = trie.over_subtree(children == 0)
    saved = trie.over_subtree((trie.rows - 1) * chars[last_turn])
    ends = np.bincount(trie.node[np.cumsum(length) - 1], minlength=len(trie.row))
    ended = pa.ListArray.from_arrays(np.append(0, np.cumsum(ends)).astype(np.int32), conv)

    def rows(which: np.ndarray, **columns) -> pa.Table:
        n = len(which)
        base = {"conv_id": smallest[which], "depth": trie.depth[which].astype(np.int32), "n_convs": trie.rows[which],
                "n_children": children[which], "n_leaves": leaves[which], "saved_tokens": saved[which],
                "range": np.full(n, TaskContext.get().partitionId()), "edge": pa.nulls(n, pa.int32()),
                "parent_edge": pa.nulls(n, pa.int32()), "parent_conv_id": pa.nulls(n, pa.int64()),
                "a": a[last_turn[which]], "b": b[last_turn[which]], "chars": chars[last_turn[which]],
                "ends": ended.take(pa.array(which))}
        return pa.table(base | columns)

    which = np.flatnonzero(inner)
    parent = trie.parent[which]
    known = inner[parent]
    side = np.where(on_first[parent], 0, 1).astype(np.int32)
    yield from rows(which, parent_edge=pa.array(side, mask=known),
                    parent_conv_id=pa.array(smallest[parent], mask=~known)).to_batches(10_000)

    # what the inner nodes add to the edge nodes right above them
    added = {name: trie.over_children(x, inner) for name, x in
             (("n_children", np.ones_like(saved)), ("n_leaves", leaves), ("saved_tokens", saved))}
    for edge, row in enumerate((0, len(conv) - 1)):
        end = int(length[:row + 1].sum())
        path_nodes = trie.node[end - length[row]:end]
        own = np.ones(len(path_nodes), dtype=bool) if edge == 0 else ~on_first[path_nodes]  # count shared nodes once
        yield from rows(path_nodes, edge=np.full(len(own), edge, dtype=np.int32), n_convs=trie.rows[path_nodes] * own,
                        **{name: x[path_nodes] * own for name, x in added.items()},
                        ends=pa.array([e if o else None for e, o in zip(ended.take(pa.array(path_nodes)).to_pylist(), own)],
                                      pa.list_(pa.int64()))).to_batches(10_000)


def _joined_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the edge rows of all ranges; one row for each turn, the node's first one marked."""
    table = _table(batches)
    if table is None:
        return
    table = table.sort_by([("range", "ascending"), ("edge", "ascending"), ("depth", "ascending")]).combine_chunks()
    col = {name: table[name].to_numpy() for name in table.column_names}
    first = np.flatnonzero(col["depth"] == 0)
    length = np.diff(np.append(first, table.num_rows))
    order, common = sort_paths(np.column_stack([col["a"], col["b"]]), first, length)
    first, length = first[order], length[order]
    trie = Trie.of(length, common)
    source = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(table.num_rows)  # input row of each turn
    convs, smallest = (trie.over_rows(f, col[c][source]) for f, c in ((np.add, "n_convs"), (np.minimum, "conv_id")))
    children = (trie.over_rows(np.add, col["n_children"][source]) + np.bincount(trie.parent[1:], minlength=len(convs)))
    leaves = trie.over_subtree(trie.over_rows(np.add, col["n_leaves"][source]) + (children == 0))
    saved = trie.over_subtree(trie.over_rows(np.add, col["saved_tokens"][source])
                              + (convs - 1) * col["chars"][source[trie.at]])
    is_first = np.zeros(table.num_rows, dtype=bool)
    is_first[trie.at] = True
    node = trie.node
    out = {"conv_id": smallest[node], "depth": trie.depth[node].astype(np.int32), "n_convs": convs[node],
           "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
           "range": col["range"][source], "edge": col["edge"][source],
           "parent_conv_id": pa.array(smallest[trie.parent[node]], mask=trie.parent[node] < 0), "is_first": is_first}
    yield from pa.table(out).to_batches(10_000)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each of them.

    ``turns`` holds conv_id, turn, role and text; ``members`` may list further
    conversations (conv_id), which have no turn.  Nodes are named by their
    smallest member and depth and have these columns: conv_id, depth,
    parent_conv_id (null at the root), n_convs (members), n_children, n_leaves
    (nodes without children from here on down) and saved_tokens (characters
    that are not read again if each node from here on down is read once).  The
    second table has conv_id and depth of a node and ``ends``, conversations
    with no turn after it.  A node with very many has several such rows; each
    is ascending, and they do not overlap.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and
    text, so a repeated row is a repeated turn.  Null roles and texts are read
    as empty.  Rows without a conversation are left out, other columns are not
    read, and an empty table has no nodes.  One conversation's turn hashes
    must fit in a task.
    """
    paths = stored(turn_paths(turns, members), "conversation-paths")
    n_turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(n_turns // RANGE_TURNS + 1, paths.sparkSession.sparkContext.defaultParallelism)
    # equal paths are dealt out by id, so a conversation that was logged a million times fills no task
    ranges = paths.repartitionByRange(int(shards), "path", "conv_id")
    parts = stored(ranges.mapInArrow(_range_nodes, RANGE_NODE), "conversation-ranges")
    edge = F.col("edge").isNotNull()
    joined = stored(parts.where(edge).select("range", "edge", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
                                             "saved_tokens", "a", "b", "chars")
                    .repartition(1).mapInArrow(_joined_edges, EDGE_NODE), "conversation-edges")
    place = joined.select("range", "edge", F.col("depth").alias("_depth"), F.col("conv_id").alias("_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = (parts.where(~edge).select(*columns, "range", F.col("parent_edge").alias("edge"), (F.col("depth") - 1).alias("_depth"))
             .join(place, ["range", "edge", "_depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id")))
    nodes = inner.select(*columns).unionByName(joined.where("is_first").select(*columns))
    ended = F.size("ends") > 0
    ends = parts.where(~edge & ended).select("conv_id", "depth", "ends").unionByName(
        parts.where(edge & ended).select("range", "edge", F.col("depth").alias("_depth"), "ends")
        .join(place, ["range", "edge", "_depth"]).select(F.col("_conv_id").alias("conv_id"), F.col("_depth").alias("depth"), "ends"))
    return nodes, ends
