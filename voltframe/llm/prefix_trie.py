"""The trie of conversation prefixes, with totals over the subtree of every prefix.

Conversations that begin with the same turns share these in a prefix cache; the trie
says how many conversations share each prefix, and what that saves.

Every prefix is named by a digest of its turns. With names, a range of depths can be cut in half and
both halves built at once: the trie above the cut, and below it a forest for each cut prefix. The
halves are cut again until every range holds one depth. Totals then rise in the opposite order: step k
adds up the forests below all cuts between ranges of 2**k depths, and grafts each sum onto the
cut prefix and those of its ancestors that lie in the range above. So a conversation of n turns takes log n steps, and
every step handles each turn once at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.storage import Workspace

NAME_BYTES = 16
ROOT = bytes(NAME_BYTES)


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each distinct prefix: its name ``node``, ``parent`` (null for the root, which has no turns),
    ``depth``, ``first_id`` (smallest id of a conversation that begins with it), ``parent_first_id``, ``n_conversations``, ``n_children``, ``n_leaves``
    (prefixes without children in its subtree) and ``saved_bytes`` (text that a cache of its subtree need not read again).
    ``ends`` has the id and the whole prefix of every conversation."""

    nodes: DataFrame
    ends: DataFrame


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the prefix that each turn ends; turns come in order, one conversation after another."""
    current, depth, name = None, 0, ROOT
    for batch in batches:
        depths, nodes, parents = [], [], []
        for conversation, turn in zip(batch["id"].to_pylist(), batch["code"].to_pylist()):
            if conversation != current:
                current, depth, name = conversation, 0, ROOT
            parents.append(name)
            name = blake2b(name + turn, digest_size=NAME_BYTES).digest()
            depth += 1
            depths.append(depth)
            nodes.append(name)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch["size"]],
            ["id", "depth", "node", "parent", "size"])


def _cut(depth: Column) -> Column:
    """The step at which the range that begins at a depth is a lower half: the trailing zeros of the depth."""
    return F.bit_count(depth.bitwiseAND(-depth) - 1)


def _graft(open_totals: DataFrame, paths: DataFrame, step: int) -> DataFrame:
    """What the forests below the cuts of one step add to the prefixes in the ranges above the cuts."""
    forests = (open_totals.where(_cut(F.col("depth")) == step).groupBy("parent", "depth")
               .agg(F.min("id").alias("id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
               .select("id", F.shiftright(F.col("depth") - 1, step).alias("range"), "leaves", "saved"))
    above = paths.select("id", F.shiftright("depth", step).alias("range"), "depth", "node", "parent")
    return (above.join(forests, ["id", "range"]).groupBy("node", "parent", "depth")
            .agg(F.min("id").alias("id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> PrefixTrie:
    """Build the trie of all conversations in ``turns``.

    Turns are ordered by number, null first, and equal numbers by role and text; two turns are equal if role and text are. A null
    role or text counts as empty. ``conversations`` may list further ids, of conversations without turns, which the root
    counts. Rows without an id belong to no conversation and are ignored; so are other columns. Without any
    conversation the trie is empty and has no root.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    code = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    own = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"), code.alias("code"), F.octet_length(text).cast("long").alias("size"))
    named = (own.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text").select("id", "code", "size")
             .mapInArrow(_names, "id long, depth long, node binary, parent binary, size long"))
    named = work.keep("named", named)
    ids = named.select("id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id")))
    top = ids.distinct().select("id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size"))
    paths = work.keep("paths", named.unionByName(top))

    nodes = work.keep("nodes", paths.groupBy("node", "parent", "depth").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_conversations"), F.max("size").alias("size")))
    children = work.keep("children", nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))
    nodes = work.keep("families", nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    totals = [nodes.select("node", "parent", "depth", F.col("first_id").alias("id"), (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_conversations") - 1) * F.col("size")).alias("saved"))]
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for step in range(deepest.bit_length()):
        totals.append(work.keep(f"grafted-{step}", _graft(reduce(DataFrame.unionByName, totals), paths, step)))
    whole = reduce(DataFrame.unionByName, totals).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("first_id").alias("parent_first_id"))
    result = nodes.drop("size").join(work.keep("totals", whole), "node").join(parents, "parent", "left")
    return PrefixTrie(result, paths.groupBy("id").agg(F.max_by("node", "depth").alias("node")).withColumnRenamed("id", id_column))
