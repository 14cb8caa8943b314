"""A manifest of rows as a tree of digests, with a proof for every row.

The rows of a group are leaves in the order of their ids. Every 16 neighbours are hashed into a
node, level by level, until one node is left; the nodes of all groups are hashed in the same way
into one root, which vouches for every row. A leaf's proof is what stood beside it and its
ancestors on the way up: with it, a copy of a row can be checked against the root alone.

Leaves are dealt into superblocks of 4096 neighbours. A first pass reduces each to one node, and so
on until one node of each group is left. On the way down, a superblock's nodes meet the proof
of its own node in one cogrouped call, which reduces them again, joins the proofs and folds the
leaves up to the root. No call holds more than a superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycost.llm.stored import store

#: Nodes hashed into one, and the levels that one call reduces.
FAN, LEVELS = 16, 3
BLOCK = FAN**LEVELS
#: monotonically_increasing_id() holds the partition above these bits.
_ROW_BITS = 33


def row_digest(*values: Column) -> Column:
    """Digest (binary) of a row's values: each as ``-`` if null, else its length in bytes, ``:`` and itself."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hash(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def _climb(digests: list[bytes], size: int) -> list[list[bytes]]:
    """The levels above some neighbours of a tree of ``size`` leaves, as far as one call goes."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash(b"".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _proofs(levels: list[list[bytes]]) -> list[bytes]:
    """For each node of the lowest level: its place in every run on the way up and its siblings there.

    A step is the place as a byte, the number of siblings as a byte, and their digests.
    """
    proofs = [b""]
    for level in reversed(levels[:-1]):
        below = []
        for at, digest in enumerate(level):
            first = at - at % FAN
            siblings = level[first:at] + level[at + 1 : first + FAN]
            step = bytes([at % FAN, len(siblings)]) + b"".join(siblings)
            below.append(step + proofs[at // FAN])
        proofs = below
    return proofs


def _steps(proof: bytes) -> list[tuple[int, bytes]]:
    steps, at = [], 0
    while at < len(proof):
        place, size = proof[at], 64 * proof[at + 1]
        steps.append((64 * place, proof[at + 2 : at + 2 + size]))
        at += 2 + size
    return steps


def fold(digest: bytes, proof: bytes) -> bytes:
    """The root that follows from a leaf's digest and its proof (digests as hexadecimal text)."""
    for place, siblings in _steps(proof):
        digest = _hash(siblings[:place] + digest + siblings[place:])
    return digest


def _reduce(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes``, which have ``tree, at, size, digest``."""
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        digests = [digest.hex().encode() for digest in block.sort_values("at")["digest"]]
        top = _climb(digests, int(block["size"].iloc[0]))[-1]
        size = -(-int(block["size"].iloc[0]) // BLOCK)
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [size], "digest": [bytes.fromhex(top[0].decode())]})

    block = F.floor(F.col("at") / BLOCK).cast("long").alias("block")
    return nodes.select("tree", "at", "size", "digest").groupBy("tree", block).applyInPandas(
        run, "tree string, at long, size long, digest binary")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the stored superblock nodes above them, up to one node of each tree."""
    stages = [nodes]
    while len(stages) == 1 or (stages[-1].agg(F.max("size")).first()[0] or 0) > 1:
        stages.append(store(_reduce(stages[-1]), "manifest-nodes"))
    return stages


def _proved(nodes: DataFrame, outer: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Cogroup each superblock with the proof of its node; ``make`` gets its rows, their proofs and that row."""
    def run(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("at"), above.iloc[0]
        digests = [digest.hex().encode() for digest in block["digest"]]
        inner = _proofs(_climb(digests, int(block["size"].iloc[0])))
        return make(block, [proof + above["proof"] for proof in inner], above)

    block = F.floor(F.col("at") / BLOCK).cast("long").alias("block")
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(run, schema)


_OUTER = "tree string, at long, proof binary, subroot binary, root binary"


def _handed_down(nodes: pd.DataFrame, proofs: list[bytes], above: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "proof": proofs,
                         "subroot": above["subroot"], "root": above["root"]})


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted over all tasks, so that a large tree is spread over many of them.
    """
    by = ["tree", *order]
    ordered = store(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("part", F.shiftright("row", _ROW_BITS))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return ordered.join(spans, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def check_rows(rows: DataFrame, id_column: str, group_column: str, digest: Column, received: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check a received copy of each row against its root.

    ``digest`` and ``received`` are the digests (see :func:`row_digest`) of a row and of its copy. Returns
    the columns ``id_column``, ``leaf``, ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (digest of all siblings on
    the way up), ``folded_root`` (from the copy and the proof) and ``verified``, with digests as
    hexadecimal text. Groups are ordered by bytes, null first, and rows by id, null first; of rows with equal
    ids the smaller digest comes first, and repeated rows are leaves of their own. Other columns are
    ignored; no rows give no rows.
    """
    # A null group sorts before all others, an empty one too.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = rows.select(F.col(id_column).alias("id"), tree.alias("tree"), digest.alias("digest"), received.alias("received"),
                         F.monotonically_increasing_id().alias("given"))
    kind = leaves.schema["id"].dataType.simpleString()
    groups = _climbed(_numbered(leaves, ["id", "digest", "given"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    stages = _climbed(_numbered(subroots, ["group"]))
    empty = F.lit(b"")
    outer = stages[-1].select("tree", "at", empty.alias("proof"), empty.alias("subroot"), F.col("digest").alias("root"))
    for nodes in stages[:0:-1][1:]:
        outer = _proved(nodes, outer, _handed_down, _OUTER)

    def of_group(nodes: pd.DataFrame, proofs: list[bytes], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": nodes["group"], "at": 0, "proof": proofs, "subroot": nodes["digest"], "root": above["root"]})

    outer = _proved(stages[0], outer, of_group, _OUTER)
    for nodes in groups[:0:-1][1:]:
        outer = _proved(nodes, outer, _handed_down, _OUTER)

    def checked(leaves: pd.DataFrame, proofs: list[bytes], above: pd.Series) -> pd.DataFrame:
        root = above["root"].hex()
        folded = [fold(copy.hex().encode(), proof).decode() for copy, proof in zip(leaves["received"], proofs)]
        siblings = [_hash(b"".join(beside for _, beside in _steps(proof))).decode() for proof in proofs]
        return pd.DataFrame({"id": leaves["id"], "leaf": [leaf.hex() for leaf in leaves["digest"]], "subroot": above["subroot"].hex(),
                             "root": root, "proof_sha256": siblings, "folded_root": folded,
                             "verified": [one == root for one in folded]})

    return _proved(groups[0], outer, checked, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                   "folded_root string, verified boolean").withColumnRenamed("id", id_column)
