import random

import pytest
import xxhash
from rows import documents, odd_texts, words

from lotline.llm.components import connected_components
from lotline.llm.simhash import fingerprint_of, near_duplicates, near_links


def plain_fingerprint(text):
    kept = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(kept[i:i + 3]) for i in range(max(1, len(kept) - 2))] if kept else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    """Smallest node that each can reach, by brute force."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_fingerprints_equal_the_definition():
    for text in odd_texts():
        assert fingerprint_of(text and text.encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(60))
    links = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(35)]
    links += [(i, i + 1) for i in range(100, 140)] + [(7, 7), (None, 3), (3, None), *links[:5]]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    both = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    ends = {n for a, b in links if a != b and None not in (a, b) for n in (a, b)}
    want = plain_groups(sorted(ends), lambda a, b: (a, b) in both)
    assert {r.node: r.root for r in got.collect()} == {n: r for n, r in want.items() if n != r}


def test_fingerprints_link_at_two_bits_and_not_at_three(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(3)]
    prints += [p ^ 0b111 << rng.randrange(61) for p in prints[:20]] + [0, 1, 3, 7, 15, (1 << 64) - 1]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = {r.node: r.root for r in connected_components(found).collect()}
    want = plain_groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: got.get(p, p) for p in signed} == want


def test_groups_of_documents(spark):
    rng = random.Random(1)
    base = words(rng, 400)
    near = [*base[:200], "other", *base[201:]]
    texts = [" ".join(words(rng, 80)), " ".join(base), " ".join(near), " ".join(base).upper(),
             *odd_texts()]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts, 10), 3, 2).collect()}
    prints = {10 + i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints


def test_an_empty_table_and_null_ids(spark):
    assert near_duplicates(documents(spark, ["a"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (None, "alone")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}
