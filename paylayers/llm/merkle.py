"""A manifest that proves for each document, by itself, that it belongs to a dataset and is unchanged.

Every document is a leaf of its group's hash tree, and the groups' roots are the leaves of a last
tree. A document's proof names the siblings on its way to the root, so whoever knows the root can
check one document without the others.

Proofs come from pointer jumping: every node holds the steps to an ancestor. Joining the table of
nodes with itself appends the ancestor's own steps, which doubles the distance, until all leaves
hold the steps to their root.

A proof is text: '>' and a digest for a sibling on the right, '<' and a digest for one on the left,
'=' for a node without sibling, from the leaf up. While proofs grow, digests are kept as bytes, which
take half the room of their text: a step is then its sign and 32 bytes, all zero after '='.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.ordering import numbered
from paylayers.plans.common import stage

JOB = "merkle"
DIGEST_BYTES = 32


def row_digest(*values: Column | str) -> Column:
    """SHA-256 over values as text, each with its length in bytes; '-' stands for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and a proof lead to; it's the dataset's root if nothing changed."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        joined = F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node)).otherwise(F.concat(node, sibling))
        return F.when(step == "", node).otherwise(F.sha2(joined, 256))

    return F.aggregate(F.split(proof, "(?=[<>=])"), F.col(leaf) if isinstance(leaf, str) else leaf, up)


def _digest_text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _step(sign: str, sibling: Column | None = None) -> Column:
    """A step in bytes."""
    return F.concat(F.lit(sign.encode()), F.lit(bytes(DIGEST_BYTES)) if sibling is None else sibling)


def _proof_text(steps: Column | str) -> Column:
    """The text of a proof whose steps are in bytes."""

    def text(step: Column) -> Column:
        sign = F.unhex(F.substring(step, 1, 2)).cast("string")
        return F.when(sign == "=", sign).otherwise(F.concat(sign, F.substring(step, 3, 2 * DIGEST_BYTES)))

    each = F.regexp_extract_all(_digest_text(steps), F.lit(f".{{{2 + 2 * DIGEST_BYTES}}}"), F.lit(0))
    return F.array_join(F.transform(each, text), "")


def _steps_to_parents(leaves: DataFrame) -> DataFrame:
    """Every node of every tree with its step to its parent: tree, level, place, steps (empty for roots).

    ``leaves`` has tree, place (from 0, gapless in its tree), size (leaves of the tree) and digest.
    Digests and steps are bytes.
    """
    nodes = leaves.select("tree", "place", "size", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 1
    found = []
    for level in range((largest - 1).bit_length() + 1):
        found.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "place", F.lit(b"").alias("steps")))
        is_left = F.col("place") % 2 == 0
        pairs = stage(
            nodes.where("size > 1").groupBy("tree", F.shiftright("place", 1).alias("place")).agg(
                F.max("size").alias("size"),
                F.max(F.when(is_left, F.col("digest"))).alias("left"),
                F.max(F.when(~is_left, F.col("digest"))).alias("right"),
            ),
            JOB,
        )
        to_right = F.coalesce(_step(">", F.col("right")), _step("="))
        children = F.array(
            F.struct((F.col("place") * 2).alias("place"), to_right.alias("steps")),
            F.struct((F.col("place") * 2 + 1).alias("place"), _step("<", F.col("left")).alias("steps")),
        )
        there = F.slice(children, 1, F.when(F.isnull("right"), 1).otherwise(2))
        found.append(pairs.select("tree", F.lit(level).alias("level"), F.inline(there)))
        both = F.concat(_digest_text("left"), F.coalesce(_digest_text("right"), F.lit("")))
        nodes = pairs.select(
            "tree", "place", F.shiftright(F.col("size") + 1, 1).alias("size"), F.unhex(F.sha2(both, 256)).alias("digest")
        )
    return reduce(DataFrame.union, found)


def _leaf_proofs(leaves: DataFrame) -> DataFrame:
    """Proof of every leaf up to the root of its own tree: tree, place, steps (in bytes)."""
    nodes = stage(_steps_to_parents(leaves), JOB)
    height = nodes.agg(F.max("level")).first()[0] or 0
    distance = 1
    while distance <= height:
        # Nodes now hold the steps over ``distance`` levels; those at odd multiples of it are only asked.
        ancestors = nodes.where(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("above"), F.col("steps").alias("more")
        )
        nodes = nodes.where(F.col("level") % (2 * distance) == 0).withColumn("above", F.shiftright("place", distance))
        steps = F.concat("steps", F.coalesce("more", F.lit(b"")))
        nodes = nodes.join(ancestors, ["tree", "level", "above"], "left").select("tree", "level", "place", steps.alias("steps"))
        distance *= 2
        if distance <= height:
            nodes = stage(nodes, JOB)
    return nodes.drop("level")


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Place every row in the dataset's hash tree: row, subroot, root, proof.

    ``leaves`` has a digest named leaf, as ``row_digest`` gives it; ``row`` holds all its columns. Each
    value of ``group``, null included, has a tree of its own with its rows by ``order`` (nulls first,
    ties by digest), and the groups' roots, in order of their names' bytes, have a last one. Two neighbours at a time are
    hashed together, and one that is left over by itself. Repeated rows are leaves of their own.
    """
    named = leaves.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf")
    placed = numbered(named, ["group", "order", "leaf"])
    trees = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = stage(numbered(trees, ["group"]).withColumnRenamed("position", "tree"), JOB)
    same_group = placed["group"].eqNullSafe(trees["group"])
    rows = stage(
        placed.join(trees, same_group).select(
            "row", "tree", (F.col("position") - F.col("first")).alias("place"), "size", F.unhex("leaf").alias("digest")
        ),
        JOB,
    )
    proven = rows.join(_leaf_proofs(rows), ["tree", "place"])
    subroots = stage(
        proven.where("place = 0").select(
            F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("size"),
            F.unhex(folded_root(_digest_text("digest"), _proof_text("steps"))).alias("digest"),
        ),
        JOB,
    )
    last = subroots.join(_leaf_proofs(subroots), ["tree", "place"]).select(
        F.col("place").alias("tree"), _digest_text("digest").alias("subroot"),
        folded_root(_digest_text("digest"), _proof_text("steps")).alias("root"), F.col("steps").alias("last_steps"),
    )
    proof = _proof_text(F.concat("steps", "last_steps"))
    return proven.join(last, "tree").select("row", "subroot", "root", proof.alias("proof"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the documents' manifest, then check documents of which one in seven was changed since."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaf = row_digest("doc_id", "source", "lang", "n_chars", "text")
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(is_changed, changed).otherwise(leaf).alias("presented"))
    found = with_proofs(leaves, "lang", "doc_id").select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(F.regexp_replace("proof", "[<>=]", ""), 256).alias("proof_sha256"),
        folded_root(F.col("row.presented"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
