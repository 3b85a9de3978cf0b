"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Conversations are sorted by the digests of their turns, so those with a common beginning are neighbours. The
length of the beginning that two neighbours share is known for each pair. For each beginning of each
conversation, a table of minima over runs of these lengths lets a binary search find how far to the left and to the
right it extends. That interval holds the members of one node of the trie.

The sorted conversations are searched in runs of bounded size. A node that crosses the border of runs is put
together from its parts; every other node is complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.frames import stored
from tidemart.llm.hashing import BASE, mix
from tidemart.operators.ranking import global_positions

# Conversations of one task, at least 2.
RUN_ROWS = 4096
NODE = "a long, b long"
PARTS = (f"{NODE}, run int, depth long, above_a long, above_b long, conv_id long, above_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, begins boolean, crosses boolean, above_crosses boolean, ends string")


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Minima over all runs of 1, 2, 4, ... values."""
    tables, width = [values], 1
    while 2 * width <= len(values):
        last = tables[-1]
        tables.append(np.minimum(last[:-width], last[width:]))
        width *= 2
    return tables


def extents(common: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depths`` turns of ``rows``, each found by a search of its own.

    ``common[i]`` is the number of turns that rows i - 1 and i begin with alike.
    """
    tables, last = minima(common), len(common) - 1
    left, right = rows.copy(), rows.copy()
    for level in range(len(tables) - 1, -1, -1):
        table, step = tables[level], 1 << level
        start = left - step + 1
        left = np.where((start >= 1) & (table[np.maximum(start, 0)] >= depths), left - step, left)
        start = right + 1
        fits = start + step - 1 <= last
        right = np.where(fits & (table[np.where(fits, start, 0)] >= depths), right + step, right)
    return left, right


def _shared(turns: list[bytes]) -> np.ndarray:
    """How many digests of 16 bytes each item begins with like the one before it; -1 for the first."""
    out = np.full(len(turns), -1)
    for i in range(1, len(turns)):
        n = min(len(turns[i - 1]), len(turns[i]))
        if turns[i - 1][:n] == turns[i][:n]:
            out[i] = n // 16
        else:
            x, y = (np.frombuffer(t, np.uint8, n) for t in (turns[i - 1], turns[i]))
            out[i] = int((x != y).argmax()) // 16
    return out


def run_nodes(run: int, rows: pd.DataFrame, first: int, last: int) -> pd.DataFrame:
    """The nodes, or parts of nodes, of the sorted conversations at places ``first`` to ``last``.

    ``rows`` also holds the neighbours of the run, if there are any.
    """
    rows = rows.sort_values("place")
    place = rows["place"].to_numpy()
    shared = _shared(rows["turns"].tolist())
    own = (place >= first) & (place <= last)
    after = shared[-1] if place[-1] > last else -1
    common, conv_id, sizes = shared[own], rows["conv_id"].to_numpy()[own], rows["sizes"][own].tolist()
    turns, n = rows["turns"][own].tolist(), int(own.sum())
    lengths = np.array([len(t) // 16 for t in turns])

    # Each row has a candidate for each depth from 0 to its length, at start[row] + depth.
    start = np.concatenate([[0], np.cumsum(lengths + 1)])
    row = np.repeat(np.arange(n), lengths + 1)
    depth = np.arange(start[-1]) - start[row]
    inside = depth > 0
    digest = np.frombuffer(b"".join(turns), np.uint64).reshape(-1, 2)
    step = depth[inside].astype(np.uint64) * np.uint64(BASE)

    def summed(values: np.ndarray) -> np.ndarray:
        """Sums of the values of a row's turns up to each depth."""
        all_ = np.zeros(start[-1], values.dtype)
        all_[inside] = values
        total = np.cumsum(all_)
        return total - total[start[row]]

    a, b = (summed(mix(digest[:, side] + step)).view(np.int64) for side in (0, 1))
    size = summed(np.concatenate([np.asarray(s, np.int64) for s in sizes]) if n else np.zeros(0, np.int64))

    left, right = extents(common, row, depth)
    nodes = np.flatnonzero(left == row)
    l, r, d = row[nodes], right[nodes], depth[nodes]
    crosses_left = (l == 0) & (common[0] >= d)
    crosses = crosses_left | ((r == n - 1) & (after >= d))
    above = np.maximum(nodes - 1, 0)
    is_top = d == 0

    def over(values: np.ndarray, first_: np.ndarray) -> np.ndarray:
        """Sums of row values from ``first_`` to ``r``."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[r + 1] - total[first_]

    whole = size[start[1:] - 1]
    # What a row adds to the trie: its turns beyond those shared with the row before.
    new = whole - size[start[:-1] + np.maximum(common, 0)]
    before = np.where(is_top, 0, size[above])
    distinct = whole[l] - np.maximum(size[start[l] + np.maximum(common[l], 0)], before) + over(new, l + 1)
    saved = over(whole, l) - (r - l + 1) * before - distinct
    ends_here = np.append(common[1:], after) < lengths
    # A child counts where it begins; its parent is the node that holds the row's shorter beginning.
    node_at = np.zeros(start[-1], np.int64)
    node_at[nodes] = np.arange(len(nodes))
    begins = ~crosses_left
    parent = node_at[start[left[above]] + depth[above]]
    children = np.bincount(parent[begins & ~is_top], minlength=len(nodes))

    tables, level = minima(conv_id), np.floor(np.log2(r - l + 1)).astype(int)
    smallest = np.array([min(tables[k][i], tables[k][j - (1 << k) + 1]) for k, i, j in zip(level, l, r, strict=True)], np.int64)
    # Equal conversations follow each other, those that end at a node come first in it.
    equal = np.append(np.flatnonzero(~((common == lengths) & (np.roll(lengths, 1) == lengths))), n)
    if n and equal[0]:
        equal = np.concatenate([[0], equal])
    stop = equal[np.searchsorted(equal, l, "right")]
    ends = [",".join(map(str, conv_id[i:j])) if length == at else ""
            for i, j, length, at in zip(l, stop, lengths[l], d, strict=True)]
    ends = [e if open_ else hashlib.sha256(e.encode()).hexdigest() for e, open_ in zip(ends, crosses, strict=True)]
    return pd.DataFrame({
        "a": a[nodes], "b": b[nodes], "run": run, "depth": d, "above_a": a[above], "above_b": b[above],
        "conv_id": smallest, "above_conv_id": smallest[parent], "n_convs": r - l + 1, "n_children": children,
        "n_leaves": over(ends_here, l), "saved_tokens": saved, "begins": begins, "crosses": crosses,
        "above_crosses": crosses[parent], "ends": ends})


def _ends_digests(parts: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes put together from ``parts``, whose lists of ids stream through in order."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, filled = None, None, False
        for batch in batches:
            done = []
            for key_a, key_b, ends in zip(*(batch[c].to_pylist() for c in ("a", "b", "ends")), strict=True):
                if now != (key_a, key_b):
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest, filled = (key_a, key_b), hashlib.sha256(), False
                if ends:
                    digest.update(("," if filled else "").encode() + ends.encode())
                    filled = True
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*now, digest.hexdigest()), strict=True))], schema)

    return (parts.select("a", "b", "run", "ends").repartition("a", "b").sortWithinPartitions("a", "b", "run")
            .mapInArrow(digests, f"{NODE}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of depth d stands for the conversations, its members, whose first d turns are the same; the root holds
    all. ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent (null for the root).
    ``n_leaves`` counts the childless nodes in a node's subtree and ``saved_tokens`` the bytes of last turns there
    that need no storing, once for each member but one. ``ends_sha256`` digests the ids, joined by commas, of the
    members that have no further turns.

    ``conversations`` may name further ones without turns. Turns ascend by ``turn``, null first, equal ones by
    their digest; a null role or text is empty. Rows without a ``conv_id`` take no part, repeated rows are turns of
    their own, and no conversations give no nodes. Texts count whole: of each turn only a digest of 16 bytes and its
    size are sent around, and those of one conversation meet in a row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    listed = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                          F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("item"))
    if conversations is not None:
        listed = listed.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(listed.schema["item"].dataType)))
    rows = stored(listed.where("conv_id is not null").groupBy("conv_id")
                  .agg(F.sort_array(F.collect_list("item")).alias("items"))
                  .select("conv_id", F.unhex(F.array_join("items.digest", "")).alias("turns"), F.col("items.size").alias("sizes")),
                  "conversations")
    ranked = global_positions(rows, [F.col("turns"), F.col("conv_id")], "place")
    total = rows.count()

    # The first and last row of a run are also the neighbours of the runs beside it.
    run = F.floor(F.col("place") / run_rows).cast("int")
    neighbour = F.when(F.col("place") % run_rows == 0, run - 1).when((F.col("place") + 1) % run_rows == 0, run + 1)
    dealt = ranked.withColumn("run", F.explode(F.array_distinct(F.array(run, F.coalesce(neighbour, run)))))
    dealt = dealt.where((F.col("run") >= 0) & (F.col("run") * run_rows < total))

    def nodes_of(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * run_rows
        return run_nodes(int(key[0]), frame, first, min(first + run_rows, total) - 1)

    parts = stored(dealt.groupBy("run").applyInPandas(nodes_of, PARTS), "nodes")
    open_parts = parts.where("crosses")
    # A node begins in one run; its parent has a part there too.
    origin = F.max(F.when(F.col("begins"), F.struct("run", "above_a", "above_b"))).alias("origin")
    joined = (open_parts.groupBy("a", "b").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), origin)
        .join(_ends_digests(open_parts), ["a", "b"]))
    joined = stored(joined.select("*", "origin.*").drop("origin"), "joined")
    above = (open_parts.select("run", "a", "b").join(joined.select("a", "b", "conv_id"), ["a", "b"])
             .select("run", F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parent = F.when(F.col("depth") > 0, F.col("above_conv_id")).alias("parent_conv_id")
    whole = parts.where("not crosses").withColumnRenamed("ends", "ends_sha256")
    link = ["run", "above_a", "above_b"]
    pending = whole.where("above_crosses and depth > 0").select(*link, *(c for c in columns if c != "parent_conv_id")).union(
        joined.where("depth > 0").select(*link, *(c for c in columns if c != "parent_conv_id")))
    return (whole.where("not above_crosses or depth = 0").withColumn("parent_conv_id", parent).select(columns)
            .union(joined.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .union(pending.join(above, link).select(columns)))
