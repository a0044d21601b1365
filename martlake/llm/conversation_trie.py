"""Prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

The tree is built from its deepest level up. At each level the conversations that end there meet the
nodes that survive from the level below; all with the same turns so far are one node. Then the last
turn is stripped and the rest is regrouped. So every node is counted when it is found, and only
nodes, not conversations, move up. Levels with many nodes are grouped by Spark; runs of levels that
few conversations reach are peeled within a task, as one very long conversation has many of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import cut_lineage, scratch_path

# Turns that one task may peel over several levels.
TASK_TURNS = 20_000
# Ids of equal conversations that are listed together before their digest is taken.
LISTED_IDS = 4096

_NODE = ("depth int, key binary, parent binary, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_bytes bigint, ends_sha256 string, path array<binary>, sizes array<int>")
_NODE_ARROW = pa.schema([
    ("depth", pa.int32()), ("key", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_bytes", pa.int64()), ("ends_sha256", pa.string()), ("path", pa.list_(pa.binary())),
    ("sizes", pa.list_(pa.int32()))])
_ROOT = b""


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): a digest of the turns up to each one, and each text's UTF-8 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns").to_pylist():
                seen, path, size = hashlib.blake2b(digest_size=16), [], []
                for turn in turns or []:
                    role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                    role, text = role.encode(), text.encode()
                    seen.update(b"%d,%d:" % (len(role), len(text)) + role + text)
                    path.append(seen.digest())
                    size.append(len(text))
                paths.append(path)
                sizes.append(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())),
                 pa.array(sizes, pa.list_(pa.int32()))], names=["conv_id", "path", "sizes"])

    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turns") \
        .mapInArrow(run, "conv_id bigint, path array<binary>, sizes array<int>")


def _distinct_conversations(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: their smallest id, number and the digest of all their ids."""
    key = F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.lit(_ROOT))
    # Many equal ones are listed by ranges of ids, so no task holds more than a range at once.
    ranges = paths.groupBy(key.alias("key"), F.expr(f"conv_id div {LISTED_IDS}").alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if node and node["key"] == row["key"]:
                    ids.update(b"," * bool(node["conv_id"] is not None))
                    node["n_convs"] += row["n_convs"]
                    node["conv_id"] = row["conv_id"] if node["conv_id"] is None else node["conv_id"]
                else:
                    if node:
                        done.append(node | {"ends_sha256": ids.hexdigest()})
                    node, ids = row, hashlib.sha256()
                ids.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema=own)
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends_sha256": ids.hexdigest()}], schema=own)

    own = pa.schema([_NODE_ARROW.field(c) for c in
                     ("conv_id", "n_convs", "ends_sha256", "path", "sizes")])
    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(
        digest, "conv_id bigint, n_convs bigint, ends_sha256 string, path array<binary>, sizes array<int>")


def _key(depth: int) -> Column:
    return F.get("path", F.lit(depth - 1)) if depth else F.lit(_ROOT)


def _group_level(records: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level from the conversations that end there and the nodes below."""
    size = F.get(F.any_value("sizes"), F.lit(depth - 1)) if depth else F.lit(0)
    return records.groupBy(_key(depth).alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.count_if("below").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        (F.sum("saved_bytes") + (F.sum("n_convs") - 1) * size).alias("saved_bytes"),
        F.max("ends_sha256").alias("ends_sha256"),
        F.slice(F.any_value("path"), 1, depth).alias("path"),
        F.slice(F.any_value("sizes"), 1, depth).alias("sizes"),
    ).select(F.lit(depth).alias("depth"), "key", _key(depth - 1).alias("parent") if depth
             else F.lit(None).cast("binary").alias("parent"), "conv_id", "n_convs", "n_children",
             "n_leaves", "saved_bytes", "ends_sha256", "path", "sizes")


def peel(records: list[dict], top: int, bottom: int) -> Iterator[dict]:
    """The nodes of the levels ``bottom`` up to ``top``; those of ``top`` keep their path."""
    ending: dict[int, list[dict]] = {}
    for record in records:
        ending.setdefault(min(len(record["path"]), bottom), []).append(record)
    alive: list[dict] = []
    for depth in range(bottom, top - 1, -1):
        nodes: dict[bytes, dict] = {}
        for record in alive + ending.get(depth, []):
            key = record["path"][depth - 1] if depth else _ROOT
            node = nodes.get(key)
            if node is None:
                node = nodes[key] = {
                    "depth": depth, "key": key, "conv_id": record["conv_id"], "n_convs": 0,
                    "parent": (record["path"][depth - 2] if depth > 1 else _ROOT) if depth else None,
                    "n_children": 0, "n_leaves": 0, "saved_bytes": 0, "ends_sha256": None,
                    "path": record["path"], "sizes": record["sizes"], "below": True}
            node["conv_id"] = min((i for i in (node["conv_id"], record["conv_id"]) if i is not None),
                                  default=None)
            node["n_children"] += record["below"]
            for name in ("n_convs", "n_leaves", "saved_bytes"):
                node[name] += record[name]
            if not record["below"]:
                node["ends_sha256"] = record["ends_sha256"]
        alive = list(nodes.values())
        for node in alive:
            node["n_leaves"] = max(node["n_leaves"], 1)
            node["saved_bytes"] += (node["n_convs"] - 1) * (node["sizes"][depth - 1] if depth else 0)
            goes_on = depth == top
            yield node | {"path": node["path"][:depth] if goes_on else None,
                          "sizes": node["sizes"][:depth] if goes_on else None}


def _peel_levels(records: DataFrame, top: int, bottom: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(list(peel(rows, top, bottom)), schema=_NODE_ARROW)

    return records.repartition(_key(top)).mapInArrow(run, _NODE)


def _level_runs(lengths: dict[int, int], task_turns: int) -> list[tuple[int, int, bool]]:
    """(top, bottom, small) runs of levels, the deepest first, from the number of each length."""
    runs, reached, bottom = [], 0, max(lengths)
    at_least = [0] * (bottom + 2)
    for depth in range(bottom, -1, -1):
        at_least[depth] = at_least[depth + 1] + lengths.get(depth, 0)
    while bottom >= 0:
        top, reached = bottom, at_least[bottom]
        while top and reached + at_least[top - 1] <= task_turns:
            top -= 1
            reached += at_least[top]
        runs.append((top, bottom, reached <= task_turns))
        bottom = top - 1
    return runs


def prefix_tree(conversations: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """Every distinct opening of ``conversations`` (conv_id, turns), also the empty one, as a node.

    ``turns`` is an array of (role, text) in order; a null role, text or turn counts as empty. The
    members of a node are the conversations that begin with its turns. Columns:

    - conv_id, the smallest member, and depth, the number of turns; together they name a node;
    - parent_conv_id, the parent's conv_id, null for the root;
    - n_convs, n_children and n_leaves: members, child nodes and childless nodes in the subtree;
    - saved_bytes: UTF-8 bytes of text that sharing saves, each node's last text being kept once
      instead of n_convs times, summed over the subtree;
    - ends_sha256: SHA-256 of the ids of the members that end here, ascending and comma-joined.

    Conversations without turns belong to the root. Each repeated row counts as a member; rows
    without a conv_id do too, but are not listed. Other columns are ignored; an empty table has no
    nodes. Spark runs one step for each turn of all but the few longest conversations.
    """
    spark = conversations.sparkSession
    whole = cut_lineage(_distinct_conversations(_paths(conversations)))
    zero = F.lit(0).cast("bigint")
    ended = whole.select("conv_id", "n_convs", zero.alias("n_leaves"), zero.alias("saved_bytes"),
                         "ends_sha256", "path", "sizes", F.lit(False).alias("below"))
    lengths = {r.n: r["count"] for r in whole.groupBy(F.size("path").alias("n")).count().collect()}
    if not lengths:
        return spark.createDataFrame([], _NODE).select(*_result(F.lit(None).cast("bigint")))
    folder = scratch_path(spark, "conversation-levels")
    written: list[str] = []
    for top, bottom, small in _level_runs(lengths, task_turns):
        records = ended.where(F.size("path").between(top, bottom))
        if written:
            below = spark.read.parquet(written[-1]).where(F.col("depth") == bottom + 1)
            records = records.unionByName(below.select(
                *(c for c in ended.columns if c not in ("below", "ends_sha256")),
                F.lit(None).cast("string").alias("ends_sha256"), F.lit(True).alias("below")))
        nodes = _peel_levels(records, top, bottom) if small else _group_level(records, top)
        written.append(f"{folder}/{top}")
        nodes.write.parquet(written[-1])
    found = spark.read.parquet(*written)
    parents = found.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(*_result(F.col("parent_conv_id")))


def _result(parent: Column) -> list[Column]:
    nothing = hashlib.sha256().hexdigest()
    return [F.col("conv_id"), F.col("depth"), parent.alias("parent_conv_id"),
            *map(F.col, ("n_convs", "n_children", "n_leaves", "saved_bytes")),
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")]
