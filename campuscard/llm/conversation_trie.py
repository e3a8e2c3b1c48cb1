"""The trie of all turns that conversations begin with, built as a burst trie.

It shows which openings many conversations share and how much text is saved by
storing or computing each shared turn once.

Every turn becomes an id of twenty bytes: the 128-bit hash of its role and
text, then the text's length.  A conversation is the string of its turn ids,
and equal conversations count as one from here on.

1. Containers hold the conversations below a trie head.  The first one is
   split by the first turn.  Containers with more than ``most`` different
   conversations burst: their head becomes a trie node, and its conversations
   go to new containers by their next turn.  This repeats until none is too large.
2. The remaining containers are dealt over the tasks, sorted, and swept into
   nodes in one pass that remembers only the open branch.
3. Burst nodes add up what lies below them.

Texts are read once and never leave the first stage; all later steps move turn ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.llm.texts import discard, saved
from campuscard.session import ship_package

TURN = 20  # bytes of a turn id, the last four of which are the text's length
NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ends_sha256 string")


def _start(path: Column | str, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(turns) * TURN)


def _paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str) -> DataFrame:
    """``conv, path``: the turn ids of each conversation in order, in one binary string."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                       F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.struct(
        F.col(turn_col).isNotNull().alias("placed"), F.col(turn_col).alias("place"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv")),
                                allowMissingColumns=True)
    return (rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv", F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), "")).alias("path")))


def _sequences(paths: DataFrame) -> DataFrame:
    """``path, conv, n, ends``: each distinct path, its smallest conversation, their number and the hash of their ids.

    Ids are sorted over all tasks first and joined to blocks, so that the one
    task that hashes the ids of a very common path reads a few blocks only.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, group in groupby(zip(*(batch.column(c).to_pylist() for c in ("path", "conv"))), lambda r: r[0]):
                convs = [conv for _, conv in group]
                rows.append((path, convs[0], len(convs), ",".join(map(str, convs))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.binary(), pa.int64(), pa.int64(), pa.string()))], names=["path", "conv", "n", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path = None
        for batch in batches:
            rows = []
            for path, conv, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if open_path and open_path[0] == path:
                    open_path[2] += n
                    open_path[3].update(b"," + ids.encode())
                else:
                    rows += [open_path] if open_path else []
                    open_path = [path, conv, n, hashlib.sha256(ids.encode())]
            yield finished(rows)
        yield finished([open_path] if open_path else [])

    def finished(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3].hexdigest() for r in rows], pa.string())],
            names=["path", "conv", "n", "ends"])

    blocks = (paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
              .mapInArrow(joined, "path binary, conv long, n long, ids string"))
    return (blocks.repartition("path").sortWithinPartitions("path", "conv")
            .mapInArrow(hashed, "path binary, conv long, n long, ends string"))


class _Node:
    """An open node of the sweep; ``below`` holds the finished nodes just under it."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size, self.conv = depth, size, None
        self.n = self.leaves = self.saved = 0
        self.ends, self.below = "", []

    def add(self, conv: int, n: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(conv, self.conv)


def sweep(rows: Iterator[tuple]) -> Iterator[list]:
    """Nodes of containers from their rows ``path, top, conv, n, ends, parent`` in the order of the paths.

    ``top`` is the depth of the container's head and ``parent`` the smallest
    conversation of the node above it.  The head's node ends with its path, all others with null.
    """
    branch: list[_Node] = []
    before, parent = b"", None

    def close() -> Iterator[list]:
        node = branch.pop()
        for child in node.below:
            child[2] = node.conv
            yield child
        saved_bytes = node.saved + (node.n - 1) * node.size
        found = [node.depth, node.conv, parent, node.n, len(node.below), node.leaves or 1, saved_bytes, node.ends, None]
        if branch:
            above = branch[-1]
            above.add(node.conv, node.n)
            above.leaves += found[5]
            above.saved += saved_bytes
            above.below.append(found)
        else:
            found[8] = before[:node.depth * TURN]
            yield found

    for path, top, conv, n, ends, above in rows:
        shared = 0
        while shared < len(before) and before[shared:shared + TURN] == path[shared:shared + TURN]:
            shared += TURN
        while branch and (shared < top * TURN or branch[-1].depth * TURN > shared):
            yield from close()
        before, parent = path, above
        for depth in range(branch[-1].depth + 1 if branch else top, len(path) // TURN + 1):
            branch.append(_Node(depth, int.from_bytes(path[depth * TURN - 4:depth * TURN], "big")))
        branch[-1].add(conv, n)
        branch[-1].ends = ends
    while branch:
        yield from close()


def _swept(containers: DataFrame) -> DataFrame:
    """Every node of the containers; those at their heads have the head's ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*[pa.int64()] * 7, pa.string(), pa.binary()]
        names = [part.split()[0] for part in NODE.split(", ")] + ["path"]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        full: list[list] = []
        for node in sweep(rows):
            full.append(node)
            if len(full) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), types)], names=names)
                full = []
        if full:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), types)], names=names)

    return (containers.repartition("head").sortWithinPartitions("path")
            .select("path", "top", "conv", "n", "ends", "parent").mapInArrow(run, f"{NODE}, path binary"))


def _burst(sequences: DataFrame, most: int) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """Per round: the nodes that burst, from the root on; the containers that remain; the table these are read from."""
    def summed(rows: DataFrame, depth: int) -> DataFrame:
        here = F.max(F.when(F.length("path") == depth * TURN, F.col("ends")))
        return rows.groupBy("head").agg(
            F.count(F.lit(1)).alias("size"), F.min("conv").alias("conv"), F.sum("n").alias("n"), here.alias("ends"),
            F.min("parent").alias("parent")).withColumn("depth", F.lit(depth))

    nothing = F.lit(None).cast("long")
    rows = sequences.withColumn("parent", nothing).withColumn("head", _start("path", 0))
    burst, containers, tables = [saved(summed(rows, 0), "trie-nodes")], [], []
    while True:
        depth, above = len(burst), burst[-1].select("head", F.col("conv").alias("parent"))
        rows = saved(rows.drop("parent").join(above, "head").where(F.length("path") >= depth * TURN)
                     .withColumn("head", _start("path", depth)), "trie-rows")
        tables.append(rows)
        large = saved(summed(rows, depth).where(F.col("size") > most), "trie-nodes")
        containers.append(rows.join(large.select("head"), "head", "left_anti").withColumn("top", F.lit(depth)))
        if large.isEmpty():
            return burst, containers, tables
        burst.append(large)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 1000,
                id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per distinct sequence of turns that some conversation begins with.

    ``turns`` has one row per turn: conversation, turn number, ``role`` and
    ``text``; null roles and texts count as empty, null turn numbers come
    first, and turns with equal numbers are put in a fixed order, whatever the
    order of the rows.  ``conversations`` may name conversations without turns.
    Rows without a conversation are left out; other columns are ignored.  An
    empty table gives an empty result.

    A node's turns are the first ``depth`` turns of conversation ``conv_id``,
    the smallest that begins with them; the root has depth 0.
    ``parent_conv_id`` is the parent's ``conv_id``, ``n_convs`` the number of
    conversations that begin so, ``n_children`` and ``n_leaves`` count the
    nodes just below and the childless ones of the subtree.  ``saved_bytes``
    is the text saved in the subtree by keeping each node's last turn once, and
    ``ends_sha256`` the hash of the ids (in order, joined by commas) of the
    conversations that end here.
    """
    ship_package(turns.sparkSession)
    paths = saved(_paths(turns, conversations, id_col, turn_col), "trie-paths")
    sequences = saved(_sequences(paths), "trie-sequences")
    discard(paths)
    rounds, containers, tables = _burst(sequences, most)
    nodes = saved(_swept(reduce(DataFrame.unionByName, containers)), "trie-containers")
    discard(sequences, *tables)

    last_size = F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long")
    burst = reduce(DataFrame.unionByName, rounds).withColumn("own", F.when(F.col("depth") > 0, (F.col("n") - 1) * last_size).otherwise(F.lit(0)))
    parts = nodes.where("path is not null").select("path", "depth", "n_leaves", "saved_bytes").unionByName(
        burst.where("depth > 0").select(F.col("head").alias("path"), F.col("depth").cast("long").alias("depth"),
                                        F.lit(0).cast("long").alias("n_leaves"), F.col("own").alias("saved_bytes")))
    below = (parts.withColumn("level", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)))
             .groupBy(_start("path", F.col("level").cast("int")).alias("head"))
             .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("below"),
                  F.count(F.when(F.col("level") == F.col("depth") - 1, 1)).alias("n_children")))
    heads = burst.join(below, "head", "left").select(
        F.col("depth").cast("long"), F.col("conv").alias("conv_id"), F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("own") + F.coalesce("below", F.lit(0))).alias("saved_bytes"), F.col("ends").alias("ends_sha256"))
    return heads.unionByName(nodes.drop("path")).withColumn(
        "ends_sha256", F.coalesce(F.nullif("ends_sha256", F.lit("")), F.sha2(F.lit(""), 256)))
