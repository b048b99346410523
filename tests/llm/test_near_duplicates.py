"""Fingerprints, links and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from corpora import ODD_TEXTS, prose
from ordermill.llm import near_duplicates
from ordermill.llm.components import connected_components
from ordermill.llm.simhash import fingerprint, fingerprint_hex


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_groups_match_brute_force(corpus):
    base = prose(1, 400)
    texts = [" ".join(base)] * 3 + [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 400, 20)]
    texts += [" ".join(prose(i, 50)) for i in range(20, 40)] + ODD_TEXTS + ["ÄB AB c D", " ".join(base).upper()]
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = groups_of(links, range(len(texts)))
    rows = near_duplicates.near_duplicate_groups(corpus(texts)).withColumn("hex", fingerprint_hex(F.col("fp"))).collect()
    assert {r.doc_id: (r.hex, r.component_id) for r in rows} == {i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_ring_keys_lose_no_near_pair(spark, bits):
    drawn = random.Random(bits)
    prints = [drawn.getrandbits(64) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in drawn.sample(range(64), drawn.randint(1, bits + 2))) for p in prints for _ in range(8)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = near_duplicates.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), bits).distinct().collect()
    mask = (1 << 64) - 1
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}
    assert {(r.left, r.right) for r in found} == near


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(7, 7), (400, 400)]
    rows = connected_components(spark.createDataFrame(edges, "left long, right long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 300), 100)}


def test_one_document_of_each_group_stays(corpus, spark):
    text = " ".join(prose(3, 80))
    docs = corpus([text, text, "other words here", text]).union(corpus(["other words here"], first_id=2))
    docs = docs.union(docs.limit(1).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "None"]
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0
    assert spark.range(1).select(fingerprint(F.lit(None).cast("string"), 3)).first()[0] == 0
