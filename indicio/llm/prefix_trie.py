"""A trie of conversations: how many share each opening, and what storing shared openings once would save.

Each conversation becomes a path of fixed-width turn digests. Equal paths are merged, then sorted and cut into
shards, so that a shard holds neighbouring subtrees, however many conversations share a first turn. A task
numbers its shard's turns densely, packs the trie into BASE and CHECK arrays, and follows those to the node
of every turn. Only nodes on a shard's first and last path can continue in another shard; these few
are merged over all shards at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicio.llm.staging import staged

TURNS_PER_SHARD = 500_000
SMALL_SHARD = 20_000  # turns from which a shard is worth a task of its own while cores are free
IDS_PER_ROW = 10  # as a power of two: conversation ids that are hashed as one stretch
_WIDTH = 24  # bytes of a turn in a path: its digest and the length of its text
_NONE = hashlib.sha256().hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is state BASE[s] + c if CHECK says that s is its parent."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.end = 1  # states from here on are free

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each state by its code; -1 where there is none."""
        to = self.base[states] + codes
        good = (to > 0) & (to < len(self.check))
        good[good] = self.check[to[good]] == states[good]
        return np.where(good, to, -1)

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give childless states their children: distinct pairs, sorted by parent, then code."""
        begins = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        ends = np.r_[begins[1:], len(parents)]
        several = ends - begins > 1
        free = None
        for begin, end in zip(begins[several], ends[several]):
            offsets = codes[begin:end] - codes[begin]
            first = self.end
            if offsets[-1] > 4 * len(offsets) + 64:  # too wide to append each time: look for holes that fit
                if free is None:
                    free = np.flatnonzero(self.check[: self.end] < 0)
                tried = free[:: max(1, len(free) // 64)]
                tried = tried[tried + offsets[-1] < len(self.check)]
                good = tried[(self.check[tried[:, None] + offsets[: 1 << 10]] < 0).all(axis=1)] if len(tried) else tried
                first = next((f for f in good if (self.check[f + offsets] < 0).all()), self.end)
            self._take(parents[begin], first + offsets, codes[begin])
        lone = begins[~several]
        if len(lone) < 1000:
            slots = np.arange(self.end, self.end + len(lone))
        else:
            free = np.flatnonzero(self.check[: self.end] < 0)[: len(lone)]
            slots = np.r_[free, np.arange(self.end, self.end + len(lone) - len(free))]
        self._take(parents[lone], slots, codes[lone])

    def _take(self, parents, slots: np.ndarray, codes) -> None:
        if not len(slots):
            return
        self.end = max(self.end, int(slots.max()) + 1)
        if self.end > len(self.check):
            more = max(self.end, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]
        self.check[slots] = parents
        self.base[parents] = (slots if np.ndim(parents) else slots[0]) - codes


def _turns(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(dense id of every turn, bytes in its text, number of turns of each path)."""
    parts = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 3)
    high, low = (pd.factorize(parts[:, k].astype(np.uint64))[0] for k in (0, 1))
    codes = pd.factorize(high.astype(np.int64) * (int(low.max(initial=0)) + 1) + low)[0]
    return codes.astype(np.int64), parts[:, 2].astype(np.int64), np.array([len(p) // _WIDTH for p in paths], np.int64)


def shard_nodes(paths: list[bytes], n: np.ndarray, least: np.ndarray, ends: list[str]) -> pd.DataFrame:
    """The nodes of distinct sorted paths, each taken by `n` conversations, `least` being their smallest.

    Nodes on the first and last path come with a key, `node`, and with only what the other nodes below
    them contribute; nodes under those have their parent's key in place of its conversation.
    """
    codes, sizes, lengths = _turns(paths)
    starts = np.cumsum(lengths) - lengths
    trie, n_codes = DoubleArray(2 * len(codes) + 2), int(codes.max(initial=0)) + 1
    longest_first = np.argsort(-lengths, kind="stable")
    states, at, levels = np.zeros(len(paths), np.int64), np.zeros(len(codes), np.int64), [np.zeros(1, np.int64)]
    for depth in range(int(lengths.max(initial=0))):
        longest_first = longest_first[: np.searchsorted(-lengths[longest_first], -depth)]
        place = starts[longest_first] + depth
        edges = np.unique(states[longest_first] * n_codes + codes[place])
        trie.add(edges // n_codes, edges % n_codes)
        levels.append(trie.step(edges // n_codes, edges % n_codes))
        at[place] = states[longest_first] = trie.step(states[longest_first], codes[place])

    width = trie.end
    of = np.repeat(np.arange(len(paths)), lengths)
    members, smallest, size, end_of = (np.zeros(width, np.int64) for _ in range(4))
    np.add.at(members, at, n[of])
    smallest[:] = least.min()
    smallest[at] = np.iinfo(np.int64).max
    np.minimum.at(smallest, at, least[of])
    members[0], smallest[0], size[at], end_of[:] = n.sum(), least.min(), sizes, -1
    end_of[states] = np.arange(len(paths))

    border = np.zeros(width, bool)
    border[0] = True
    keys: dict[int, bytes] = {0: b""}
    for i in {0, len(paths) - 1}:
        digest = hashlib.md5(usedforsecurity=False)
        for k in range(lengths[i]):
            digest.update(paths[i][k * _WIDTH : (k + 1) * _WIDTH])
            slot = int(at[starts[i] + k])
            border[slot], keys[slot] = True, digest.digest()
    parents = trie.check[:width]
    children, leaves, saved = np.zeros(width, np.int64), np.zeros(width, np.int64), np.where(border, 0, (members - 1) * size)
    for level in reversed(levels[1:]):
        level = level[~border[level]]
        leaves[level] += children[level] == 0
        for total, part in ((children, 1), (leaves, leaves[level]), (saved, saved[level])):
            np.add.at(total, parents[level], part)
    slots = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    known = ~border[parents[slots]]
    return pd.DataFrame({
        "conv_id": smallest[slots], "depth": depth, "parent_conv_id": pd.Series(smallest[parents[slots]]).where(known).astype("Int64"),
        "n_convs": members[slots], "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": [ends[i] if i >= 0 else _NONE for i in end_of[slots]],
        "node": [keys.get(s) for s in slots.tolist()],
        "parent_node": [keys.get(p) if s else None for s, p in zip(slots.tolist(), parents[slots].tolist())],
        "size": size[slots]})


def merge_border(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole nodes from the parts that several shards have of them."""
    rows = rows.assign(ends_sha256=rows["ends_sha256"].where(rows["ends_sha256"] != _NONE))
    nodes = rows.groupby("node", as_index=False).agg(
        {"conv_id": "min", "depth": "first", "n_convs": "sum", "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum",
         "ends_sha256": "first", "parent_node": "first", "size": "first"}).sort_values("depth", ignore_index=True)
    parent = nodes["node"].map(dict(zip(nodes["node"], nodes.index)).get).to_numpy()  # own places, then the parents'
    parent = nodes["parent_node"].map(dict(zip(nodes["node"], parent)).get).fillna(-1).to_numpy(np.int64)
    children, leaves, saved = (nodes[c].to_numpy(np.int64).copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    saved += (nodes["n_convs"].to_numpy() - 1) * nodes["size"].to_numpy()
    for i in range(len(nodes) - 1, -1, -1):  # deepest first
        leaves[i] += children[i] == 0
        if (up := parent[i]) >= 0:
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    above = pd.Series(nodes["conv_id"].to_numpy()[parent]).where(parent >= 0).astype("Int64")
    return nodes.assign(parent_conv_id=above, n_children=children, n_leaves=leaves, saved_tokens=saved,
                        ends_sha256=nodes["ends_sha256"].fillna(_NONE))


def distinct_paths(turns: DataFrame) -> DataFrame:
    """path, n, least and ends (the digest of the ids that take it) of every distinct sequence of turns."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    turn = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    paths = (turns.select("conv_id", "place", turn.alias("turn")).where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "turn"))))["turn"].alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns", "")).alias("path")))
    # Ids are hashed in order, in stretches of bounded size: one path may hold a large part of all conversations.
    stretches = (paths.groupBy(F.md5("path").alias("key"), F.shiftright("conv_id", IDS_PER_ROW).alias("stretch"))
                 .agg(F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
                      F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = path = None
        n = least = 0
        ends = hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.key == key:
                    ends.update(b",")
                    n += row.n
                else:
                    if key is not None:
                        done.append((path, n, least, ends.hexdigest()))
                    key, path, n, least, ends = row.key, row.path, row.n, row.least, hashlib.sha256()
                ends.update(row.ids.encode())
            yield pd.DataFrame(done, columns=["path", "n", "least", "ends"])
        if key is not None:
            yield pd.DataFrame([(path, n, least, ends.hexdigest())], columns=["path", "n", "least", "ends"])

    return (stretches.repartition("key").sortWithinPartitions("key", "stretch")
            .mapInPandas(digests, "path binary, n long, least long, ends string"))


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per node: every distinct sequence of first turns of any conversation, and the root.

    `turns` has conv_id (a whole number), place, role and text; a row without a place only says that the
    conversation exists. conv_id is the smallest member, parent_conv_id the parent's; n_convs counts members,
    n_children and n_leaves the nodes below; saved_tokens is what storing the subtree's repeated texts once
    would save, in bytes; ends_sha256 is the digest of the ids of the conversations that end here.

    Null roles and texts count as empty. Rows without a conv_id don't count, an empty table has no nodes, and
    further columns are ignored. Rows with the same place follow each other by their digests. The turns
    of one conversation must fit in a task, at 24 bytes each.
    """
    paths = staged(distinct_paths(turns), "paths")
    total = paths.agg(F.sum(F.octet_length("path")) / _WIDTH).first()[0] or 0
    cores = paths.sparkSession.sparkContext.defaultParallelism
    shards = max(1, int(total // TURNS_PER_SHARD), min(cores, int(total // SMALL_SHARD)))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            yield shard_nodes(rows["path"].tolist(), rows["n"].to_numpy(), rows["least"].to_numpy(), rows["ends"].tolist())

    found = staged(paths.repartitionByRange(shards, "path").sortWithinPartitions("path")
                   .mapInPandas(nodes, f"{_NODE}, node binary, parent_node binary, size long"), "nodes")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            yield merge_border(pd.concat(parts, ignore_index=True))

    # Two paths a shard: a tiny part of all nodes, whatever the size of the data.
    border = staged(found.where("node is not null").repartition(1).mapInPandas(merge, found.schema), "border")
    columns = [c.split()[0] for c in _NODE.split(", ")]
    inner = found.where("node is null")
    above = border.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    under = inner.where("parent_node is not null").join(above, "parent_node").withColumn("parent_conv_id", F.col("above"))
    return inner.where("parent_node is null").select(columns).union(under.select(columns)).union(border.select(columns))
