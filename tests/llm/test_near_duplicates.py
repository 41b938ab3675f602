"""Fingerprints and groups against direct, quadratic versions."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64

from paylayers.llm.gray_index import GrayIndex, gray_rank
from paylayers.llm.simhash import fingerprint, keep_one_per_group, simhash_groups


def direct_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(rows: list[tuple]) -> dict[int, int]:
    """Smallest id reachable from each fingerprint over links of three bits."""
    codes = sorted({r[1] for r in rows})
    group = {c: c for c in codes}
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {c: new if g == old else g for c, g in group.items()}
    return {c: min((i for i, d in rows if i is not None and group[d] == group[c]), default=None) for c in codes}


def test_groups_match_direct_version(odd_docs):
    rows = [(r.doc_id, direct_fingerprint(r.text)) for r in odd_docs.collect()]
    expected = direct_groups(rows)
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash_groups(odd_docs).collect()]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(got, key=key) == sorted(((i, c, expected[c]) for i, c in rows), key=key)


def test_one_document_of_each_group_stays(odd_docs):
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {r.component_id for r in simhash_groups(odd_docs).collect()}
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    # The id 7 stands for two different texts, and each is the only one of its group.
    assert sorted(ids) == sorted([7, *(g for g in groups if g is not None)])


def test_one_stays_of_groups_with_missing_or_shared_ids(spark, words):
    # Made-up texts: near copies differ in one word of 400.
    texts = [" ".join(words[(i * i + n * i) % len(words)] for i in range(400)) for n in (1, 2, 3)]
    near = [next(t + e for e in map(" x{}".format, range(99)) if 0 < (fingerprint((t + e).encode()) ^ fingerprint(t.encode())).bit_count() <= 3) for t in texts]
    rows = [(None, texts[0]), (None, texts[0]), (None, near[0])]
    rows += [(5, texts[1]), (5, near[1]), (None, texts[1])]
    rows += [(9, texts[2]), (8, near[2]), (None, near[2])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 5, 8]


def test_empty_table(odd_docs):
    assert simhash_groups(odd_docs.limit(0)).count() == 0


def test_index_finds_exactly_the_near_codes():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 2), dtype=np.uint64)
    codes = np.unique(np.append(centres[:, None] ^ flips[..., 0] ^ flips[..., 1], centres))
    index = GrayIndex(codes)
    query, place = index.within(codes, 3)
    near = np.bitwise_count(codes[:, None] ^ index.codes[None, :]) <= 3
    assert sorted(zip(query, place)) == sorted(zip(*np.nonzero(near)))
    assert (np.diff(gray_rank(index.codes).astype(object)) > 0).all()


def test_long_text_is_hashed_whole():
    text = "a b c d " * 30_000
    assert fingerprint(text.encode()) % 2**64 == direct_fingerprint("a b c d " * 30_000)
