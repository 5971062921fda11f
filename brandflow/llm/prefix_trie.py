"""The trie of conversation beginnings: which turns many conversations share.

1. A conversation becomes a path: for each of its turns, a digest of all turns up
   to there, and the turn's bytes.  Equal conversations make one path.
2. Paths are sorted across the cluster, so the members of a node, the
   conversations that begin with the same turns, stand side by side.
3. Each task takes the longest common prefixes (LCP) of neighbours.  A sparse
   table answers what the least LCP of any stretch is; with it each prefix searches
   the left and the right end of its members on its own, by halving steps.  Sums
   over that stretch give its members, leaves and savings.
4. A node whose members lie in several tasks gets a part from each; parts are
   added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandflow.llm.stored import stored

# A turn in a path: a digest of the turns up to it, in two halves, and the size of its text.
STEP = np.dtype([("high", ">u8"), ("low", ">u8"), ("size", ">i8")])
DIGEST = 16
NO_ID = np.iinfo(np.int64).max
PARTS = "node binary, parent binary, depth long, n_convs long, conv_id long, n_leaves long, saved_bytes long"


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its rows, which come one after another, in order."""
    path, last, begun = [], None, False
    done_ids, done_paths = [], []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(done_ids, pa.int64()), pa.array(done_paths, pa.binary())], ["conv_id", "path"])

    for rows in batches:
        for conv_id, said, role, text in zip(*(column.to_pylist() for column in rows.columns)):
            if begun and conv_id != last:
                done_ids.append(last)
                done_paths.append(b"".join(path))
                path = []
            last, begun = conv_id, True
            if said:
                role, text = role.encode(), text.encode()
                digest = hashlib.blake2b(path[-1][:DIGEST] if path else b"", digest_size=DIGEST)
                digest.update(len(role).to_bytes(8, "big") + role + text)
                path.append(digest.digest() + len(text).to_bytes(8, "big"))
        yield batch()
        done_ids, done_paths = [], []
    if begun:
        done_ids, done_paths = [last], [b"".join(path)]
        yield batch()


def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Entry ``k`` holds the least of each ``2**k`` neighbouring values."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def member_stretches(common: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of the paths that share their first ``depth`` turns with path ``at``.

    ``common`` is the sparse table of each path's LCP with the one before it.
    """
    n, left, right = len(common[0]), at.copy(), at + 1
    for k in reversed(range(len(common))):
        step, least = 1 << k, common[k]
        fits = right + step <= n
        right[fits] += step * (least[right[fits]] >= depth[fits])
        fits = left >= step
        left[fits] -= step * (least[left[fits] - step + 1] >= depth[fits])
    return left, right


def _least_in(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value of each stretch, from two entries that cover it."""
    level = np.frexp((right - left).astype(float))[1] - 1
    found = np.empty(len(left), np.int64)
    for k in np.unique(level):
        on = level == k
        found[on] = np.minimum(table[k][left[on]], table[k][right[on] - (1 << k)])
    return found


def _total(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _nodes(paths: list[bytes], copies: np.ndarray, ids: np.ndarray, before: bytes | None) -> pa.RecordBatch:
    """What sorted paths add to the nodes they pass; ``before`` is the path ahead of the first, if any."""
    n = len(paths)
    steps = np.frombuffer(b"".join([before or b"", *paths]), STEP)
    length = np.array([len(x) // STEP.itemsize for x in [before or b"", *paths]])
    begin = _total(length)[:-1]
    owner = np.repeat(np.arange(n + 1), length)
    number = np.arange(len(steps)) - begin[owner]
    # Digests cover all turns so far: as many are equal as the common prefix is long.
    partner = np.where((owner > 0) & (number < length[owner - 1]), begin[owner - 1] + number, -1)
    high, low = steps["high"].astype(np.uint64), steps["low"].astype(np.uint64)
    same = (partner >= 0) & (high == high[partner]) & (low == low[partner])
    common = np.bincount(owner, same, n + 1).astype(np.int64)[1:]
    extends = common == length[:-1]
    if before is None:
        common[0], extends[0] = -1, False

    size = _total(steps["size"].astype(np.int64))
    up_to = lambda path, turns: size[begin[path + 1] + np.maximum(turns, 0)] - size[begin[path + 1]]
    every = np.arange(n)
    length, whole = length[1:], up_to(every, length[1:])
    # Each path brings the prefixes it does not share; the first also those that lie in other tasks.
    fewest = common + 1
    fewest[0] = 0
    brought = length - fewest + 1
    at = np.repeat(every, brought)
    depth = np.arange(len(at)) - np.repeat(_total(brought)[:-1] - fewest, brought)
    left, right = member_stretches(_sparse_table(common), at, depth)

    shared = common[left] >= depth
    between = lambda values: (total := _total(values))[right] - total[left + 1]
    members = _total(copies)[right] - _total(copies)[left]
    said = _total(copies * whole)[right] - _total(copies * whole)[left] - members * up_to(left, depth - 1)
    distinct = between(whole - up_to(every, common)) + whole[left] - up_to(left, np.where(shared, common[left], depth - 1))
    leaves = right - left - between(extends) - (shared & extends[left])

    def key(turns: np.ndarray) -> pa.Array:
        return pa.array([paths[i][(k - 1) * STEP.itemsize :][:DIGEST] if k > 0 else b"" for i, k in zip(at.tolist(), turns.tolist())], pa.binary())

    first = _least_in(_sparse_table(ids), left, right)
    columns = [key(depth), key(depth - 1), depth, members, pa.array(first, mask=first == NO_ID), leaves, said - distinct]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x.astype(np.int64)) for x in columns], NAMES[:7])


NAMES = ["node", "parent", "depth", "n_convs", "conv_id", "n_leaves", "saved_bytes", "first_path", "last_path"]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of nodes from a task's sorted paths, then one row with its first and last path."""
    first = last = None
    schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column(0).to_pylist()
        ids = batch.column(2).fill_null(NO_ID).to_numpy()
        found = _nodes(paths, batch.column(1).to_numpy(), ids, last)
        none = pa.nulls(found.num_rows, pa.binary())
        found = pa.RecordBatch.from_arrays([*found.columns, none, none], NAMES)
        schema = found.schema
        yield found
        first, last = paths[0] if first is None else first, paths[-1]
    if schema is not None:
        ends = [pa.nulls(1, field.type) for field in schema][:7]
        yield pa.RecordBatch.from_arrays([*ends, pa.array([first], pa.binary()), pa.array([last], pa.binary())], NAMES)


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take back what a task counted anew although the task before it had it: shared turns, and leaves that go on."""
    for batch in batches:
        for first, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            alone = _nodes([first], np.array([0]), np.array([NO_ID]), None)
            joined = _nodes([first], np.array([0]), np.array([NO_ID]), before)
            less = [pa.array(joined.column(i).to_numpy() - alone.column(i).to_numpy()) for i in (5, 6)]
            yield pa.RecordBatch.from_arrays([*joined.columns[:5], *less], NAMES[:7])


def conversation_paths(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation (see the module's description)."""
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("said"), "turn",
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    if also is not None:
        nothing = F.lit(None).cast(rows.schema["turn"].dataType)
        rows = rows.union(also.select(F.col("conv_id").cast("long"), F.lit(False), nothing, empty, empty))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "said", "role", "text").mapInArrow(_paths, "conv_id long, path binary")


def prefix_trie(turns: DataFrame, also: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables.  Nodes: ``node`` (a key; empty for the root), ``conv_id``
    (the smallest of its members, the conversations that begin with its turns),
    ``depth`` (how many turns), ``parent``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or itself,
    without children) and ``saved_bytes`` (UTF-8 bytes of text that need not be
    kept or computed again when each node below it, and itself, is held once).
    Ends: ``node`` and ``conv_id`` of every conversation that ends there.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own.  A null role or text is empty.  Rows without a
    conversation id make one conversation without an id.  ``also`` may name
    conversations (``conv_id``) that count as members of the root even if they
    have no turns.  Without any conversation there are no nodes.  Other columns
    are ignored.
    """
    convs = stored(conversation_paths(turns, also))
    classes = convs.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    ordered = classes.repartitionByRange("path").sortWithinPartitions("path")
    parts = stored(ordered.mapInArrow(_parts, f"{PARTS}, first_path binary, last_path binary"))
    # One row for each task.
    ends = parts.where("first_path is not null").select(
        "first_path", F.lag("last_path").over(Window.orderBy("first_path")).alias("before")
    )
    seams = ends.where("before is not null").mapInArrow(_seams, PARTS)
    nodes = stored(
        parts.where("first_path is null").drop("first_path", "last_path").union(seams).groupBy("node").agg(
            F.min("parent").alias("parent"),
            F.min("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_bytes")],
        )
    )
    below = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(below, "node", "left").join(above, "parent", "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    last = F.when(F.length("path") > 0, F.substring("path", -STEP.itemsize, DIGEST)).otherwise(F.lit(b""))
    return nodes, convs.select(last.alias("node"), "conv_id")


ID_BLOCK_BITS = 16


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the SHA-256 of its ids in ascending order, joined by commas.

    Ids are joined in blocks of 65,536 possible ones, and the blocks of a node
    are read one after another, so no task holds all ids of a node.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.where("conv_id is not null").groupBy("node", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
