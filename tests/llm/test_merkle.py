"""The Merkle manifest against a plain tree, and its proofs against changed documents."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from paylayers.llm.merkle import _leaf_proofs, folded_root, row_digest, verified_documents, with_proofs


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_digest(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of leaves and the siblings of each leaf on its way to it."""
    proofs, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            proof += level[place ^ 1 : (place ^ 1) + 1]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], proofs


def plain_manifest(rows):
    """{doc_id: (leaf, subroot, root, digest of the proof)} of rows (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted(r for r in rows if r[2] == lang)
        leaves = [plain_digest(*r) for r in own]
        trees.append((own, leaves, *plain_tree(leaves)))
    root, last = plain_tree([t[2] for t in trees])
    return {
        row[0]: (leaf, subroot, root, digest(*proof, *more))
        for (own, leaves, subroot, proofs), more in zip(trees, last)
        for row, leaf, proof in zip(own, leaves, proofs)
    }


DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, "de": 1}, {None: 3, "en": 70, "é": 1, "z": 17, "": 6}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [
        (i * 7 % 1009, "s" if i % 3 else None, lang, i if i % 4 else None, None if i % 5 == 0 else "é\n" * i)
        for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))
    ]
    leaves = spark.createDataFrame(rows, DOCUMENT).repartition(3).withColumn("root", F.lit("a column named like a result"))
    leaves = leaves.withColumn("leaf", row_digest("doc_id", "source", "lang", "n_chars", "text"))
    found = with_proofs(leaves, "lang", "doc_id").select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(F.regexp_replace("proof", "[<>=]", ""), 256).alias("proof"),
        folded_root("row.leaf", "proof").alias("folded"), folded_root(F.sha2("row.leaf", 256), "proof").alias("changed"),
    ).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == plain_manifest(rows)
    assert all(r["folded"] == r["root"] != r["changed"] for r in found)


def test_repeated_rows_missing_ids_and_a_long_text(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, None), (2, "x" * 3_000_000)]
    leaves = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = with_proofs(leaves.withColumn("leaf", row_digest("doc_id", "text")), "lang", "doc_id")
    assert found.where(folded_root("row.leaf", "proof") == F.col("root")).count() == len(rows)


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert with_proofs(leaves, "lang", "doc_id").collect() == []


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_stored_documents(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    found = verified_documents(spark, tables_dir).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == plain_manifest(rows)
    n_chars = {r[0]: r[3] for r in rows}
    for r in found:
        changed = crc32(str(r["doc_id"]).encode()) % 7 == 0 and n_chars[r["doc_id"]] is not None
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not changed)


def test_growing_proofs_take_half_the_room_of_their_text(spark):
    rows = spark.range(300).select(
        F.lit(0).alias("tree"), F.col("id").alias("place"), F.lit(300).cast("long").alias("size"),
        F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"),
    )
    longest = _leaf_proofs(rows).agg(F.max(F.octet_length("steps"))).first()[0]
    assert longest == 9 * 33
