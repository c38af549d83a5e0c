"""Shared beginnings of conversations as a prefix trie, packed into double arrays shard by shard.

Conversations are sorted by their turns and cut into shards of neighbours. Each shard packs a double-array trie over
dense turn ids. Only the nodes on a shard's edges also occur in other shards; their figures are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.storage import row_key, saved
from cardlake.llm.text import scramble

TRIES = 32
"""Free slots tried for the children of a branching node before they go behind the last slot."""
DIGEST_CHARS = 1 << 20
KEY = "struct<a: bigint, b: bigint>"
NODE = f"node {KEY}, parent {KEY}, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends {KEY}, shared boolean"


class DoubleArray:
    """A trie whose node s reaches its child by turn id t at slot base[s] + t, if check there names s. The root is slot 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.array([0], np.int64)

    def _reserve(self, size: int) -> None:
        more = max(size - len(self.check), 0)
        if more:
            more += len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _free(self, start: int, many: int) -> np.ndarray:
        """The first ``many`` free slots from ``start`` on."""
        self._reserve(start + many)
        found = start + np.flatnonzero(self.check[start:] < 0)[:many]
        if len(found) < many:
            self._reserve(2 * len(self.check) + many)
            found = start + np.flatnonzero(self.check[start:] < 0)[:many]
        return found

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the children of nodes that have none yet; pairs are distinct and sorted by parent, then turn."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(first, len(parents)))
        start = int(self._free(0, 1)[0])
        for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            kids = turns[at : at + size]
            bases = self._free(start, TRIES) - kids[0]
            self._reserve(int(bases[-1] + kids[-1]) + 1)
            fits = np.flatnonzero((self.check[bases[:, None] + kids] < 0).all(axis=1))
            base = int(bases[fits[0]]) if len(fits) else int(np.flatnonzero(self.check >= 0)[-1] + 1 - kids[0])
            self._reserve(int(base + kids[-1]) + 1)
            self.base[parents[at]] = base
            self.check[base + kids] = parents[at]
        single = first[sizes == 1]
        slots = self._free(start, len(single))
        self.base[parents[single]] = slots - turns[single]
        self.check[slots] = parents[single]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by a turn, or -1."""
        slots = self.base[nodes] + turns
        known = (slots >= 0) & (slots < len(self.check))
        known[known] = (self.check[slots[known]] == nodes[known]) & (slots[known] > 0)
        return np.where(known, slots, -1)


def pack(turns: np.ndarray, starts: np.ndarray) -> DoubleArray:
    """The trie of the sequences that begin at ``starts`` in ``turns``; the last entry is the end."""
    trie = DoubleArray()
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    nodes = np.zeros(len(sizes), np.int64)
    for depth in range(sizes.max(initial=0)):
        order = order[: np.searchsorted(-sizes[order], -depth)]
        turn = turns[starts[order] + depth]
        at = np.lexsort((turn, nodes[order]))
        parent, child = nodes[order][at], turn[at]
        new = np.ones(len(at), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (child[1:] != child[:-1])
        trie.add(parent[new], child[new])
        nodes[order] = trie.step(nodes[order], turn)
    return trie


def _shard_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of some neighbouring sequences with these sequences' part of every figure.

    A node shared with the sequence before (depth at most ``seen``) is counted as a node there, so that parts add up.
    """
    column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    path = batch.column("path")
    starts = path.offsets.to_numpy().astype(np.int64)
    encoded = path.values.dictionary_encode()
    turns = encoded.indices.to_numpy().astype(np.int64)
    keys = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint64).reshape(-1, 2)
    trie = pack(turns, starts)

    sizes, seen, ahead, convs, low = np.diff(starts), column("seen"), column("ahead"), column("n"), column("low")
    chars = np.concatenate(([0], np.cumsum(batch.column("sizes").values.to_numpy())))
    slots = len(trie.check)
    total = {c: np.zeros(slots, np.int64) for c in ("depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    least, ends = np.full(slots, np.iinfo(np.int64).max), np.full(slots, -1, np.int64)
    node_keys, shared = np.zeros((slots, 2), np.uint64), np.zeros(slots, bool)
    order = np.argsort(-sizes, kind="stable")
    nodes = np.zeros(len(sizes), np.int64)
    for depth in range(sizes.max() + 1):
        order = order[: np.searchsorted(-sizes[order], -depth, "right")]
        if depth:
            turn, parents = turns[starts[order] + depth - 1], nodes[order]
            nodes[order] = trie.step(parents, turn)
            node_keys[nodes[order]] = scramble(node_keys[parents] * np.uint64(31) + keys[turn] + np.uint64(1))
            np.add.at(total["n_children"], parents, depth > seen[order])
        at, end = nodes[order], starts[order] + sizes[order]
        total["depth"][at] = depth
        np.add.at(total["n_convs"], at, convs[order])
        np.add.at(total["n_leaves"], at, ahead[order] < sizes[order])
        mentioned = chars[end] - chars[starts[order] + max(depth - 1, 0)]
        owned = chars[end] - chars[starts[order] + np.maximum(np.maximum(depth, seen[order] + 1), 1) - 1]
        np.add.at(total["saved_tokens"], at, convs[order] * mentioned - owned)
        np.minimum.at(least, at, low[order])
        done = sizes[order] == depth
        ends[at[done]] = order[done]
        shared[at[((order == 0) & (depth <= seen[order])) | ((order == len(sizes) - 1) & (depth <= ahead[order]))]] = True

    at = np.flatnonzero(trie.check >= 0)
    parent = trie.check[at]
    root = pa.array(at == 0)
    pair = lambda k: pa.StructArray.from_arrays([pa.array(k[:, 0].view(np.int64)), pa.array(k[:, 1].view(np.int64))], ["a", "b"])
    null = lambda values: pc.if_else(root, pa.scalar(None, values.type), values)
    ended = pc.take(batch.column("ends"), pa.array(ends[at], mask=ends[at] < 0))
    figures = [pa.array(total[c][at]) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    columns = [pair(np.ascontiguousarray(node_keys[at])), null(pair(np.ascontiguousarray(node_keys[parent]))), pa.array(total["depth"][at]), pa.array(least[at]), null(pa.array(least[parent])), *figures, ended, pa.array(shared[at])]
    return pa.record_batch(columns, ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "shared"])


def _common(path: Column, other: Column) -> Column:
    """How many leading turns two different paths share; -1 if there is no other."""
    same = F.zip_with(path, other, lambda x, y: F.coalesce(x == y, F.lit(False)))
    place = F.array_position(same, F.lit(False))
    return F.when(other.isNull(), -1).when(place == 0, F.size(path)).otherwise(place - 1).cast("long")


def paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the keys of each conversation's turns in order, and how many characters each has."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), key.alias("key"), F.char_length(text).cast("long").alias("size")).alias("t"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("t.key").alias("path"), F.col("t.size").alias("sizes"))


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations (conv_id, turn, role, text), and where each conversation ends.

    A node stands for the conversations that begin with the same turns (role and text). The first table has a row per node:
    node, parent (NULL for the root), depth, conv_id (the smallest member), parent_conv_id (the parent's), n_convs, n_children,
    n_leaves (childless nodes from it down), saved_tokens (characters that need not be processed again when each node's last turn is
    computed once, from it down) and ends, the key of the conversations that end there. The second table has conv_id and ends.

    Turns are ordered by turn (NULL first), then role, then a hash of the text; a NULL role or text is empty, and
    repeated rows are turns of their own. ``everyone`` (conv_id) adds conversations that may have no turns; they end at the
    root. Turns without a conv_id are left out. Other columns are ignored. Without conversations both tables are empty. One conversation must
    fit into a row, at about 50 bytes a turn.
    """
    whole = saved(paths(turns, everyone).withColumn("ends", row_key("path")))
    distinct = whole.groupBy("path", "sizes", "ends").agg(F.count("*").alias("n"), F.min("conv_id").alias("low"))
    sorted_ = saved(distinct.repartitionByRange("path").withColumn("shard", F.spark_partition_id()))
    # One row per shard: the last path of the shard before and the first of the one after.
    by_shard = Window.orderBy("shard")
    edges = sorted_.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    within = Window.partitionBy("shard").orderBy("path")
    near = sorted_.join(edges, "shard").select(
        "*", F.coalesce(F.lag("path").over(within), "before").alias("previous"), F.coalesce(F.lead("path").over(within), "after").alias("next")
    )
    near = near.select("path", "sizes", "ends", "n", "low", _common(F.col("path"), F.col("previous")).alias("seen"), _common(F.col("path"), F.col("next")).alias("ahead"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _shard_nodes(batch)

    found = saved(near.mapInArrow(run, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = found.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.first("ends", ignorenulls=True).alias("ends"))
    upper = saved(upper)
    nodes = found.where("not shared").drop("shared").unionByName(upper.withColumn("parent_conv_id", F.lit(None).cast("long")))
    lows = upper.select(F.col("node").alias("_node"), F.col("conv_id").alias("_low"))
    nodes = nodes.join(lows, F.col("parent") == F.col("_node"), "left").withColumn("parent_conv_id", F.coalesce("_low", "parent_conv_id"))
    return nodes.drop("_node", "_low"), whole.select("conv_id", "ends")


def member_digests(members: DataFrame) -> DataFrame:
    """(ends, sha256): the SHA-256 of the decimal conv_ids that end at each node, ascending and joined by commas.

    Ids are written out in many tasks; then each list's text is hashed in order, one piece after another, as
    SHA-256 demands.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("ends").flatten()
            key = np.stack([a.to_numpy(), b.to_numpy()])
            cut = np.flatnonzero((np.diff(key, axis=1) != 0).any(axis=0)) + 1
            first = np.unique(np.concatenate(([0], cut, np.arange(0, batch.num_rows, DIGEST_CHARS // 20)))).astype(np.int64)
            ids = batch.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[x:y])) for x, y in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
            yield pa.record_batch([batch.column("ends").take(pa.array(first)), batch.column("conv_id").take(pa.array(first)), pa.array(texts)], ["ends", "first", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("ends").to_pylist(), batch.column("text").to_pylist()):
                if key == now:
                    state.update(b"," + text.encode())
                    continue
                if now is not None:
                    done.append((now, state.hexdigest()))
                now, state = key, hashlib.sha256(text.encode())
            yield _digests(done)
        if now is not None:
            yield _digests([(now, state.hexdigest())])

    pieces = members.repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id").mapInArrow(write, f"ends {KEY}, first long, text string")
    return pieces.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(digest, f"ends {KEY}, sha256 string")


def _digests(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.record_batch([pa.array([k for k, _ in rows], kind), pa.array([d for _, d in rows], pa.string())], ["ends", "sha256"])
