import random
import re

import numpy as np
import pytest
import xxhash

from eventlens.llm import components, simhash


def brute_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42)
              for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, radius):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {k: new if g == old else g for k, g in group.items()}
    return {frozenset(v for v in values if group[v] == g) for g in group.values()}


def near_values(seed, centres=6, around=40):
    """Numbers scattered a few bits around some centres, so groups are chains."""
    rng = random.Random(seed)
    found = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(around):
            found.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    return sorted(found)


def test_fingerprint_matches_definition():
    for text in (None, "", "One", "a b c d", "Ünder ÉÀ  the\x0bSea\tand\nmore words Here", "w " * 70_000):
        assert simhash.fingerprint(text, 4) == brute_fingerprint(text)


@pytest.mark.parametrize("chunk", [4096, 16])
def test_links_connect_exactly_the_near_ones(spark, chunk):
    values = near_values(chunk)
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "simhash bigint")
    found = [tuple(int(np.int64(x).view(np.uint64)) for x in r) for r in simhash.links(rows, 4, chunk).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    group = {v: v for v in values}
    for a, b in found:
        old, new = group[b], group[a]
        group = {k: new if g == old else g for k, g in group.items()}
    assert {frozenset(v for v in values if group[v] == g) for g in group.values()} == brute_groups(values, 4)


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len(roots) == 41 + 30
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100]


def test_odd_rows_and_empty_table(odd_documents):
    rows = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()]
    assert len(rows) == 8
    zero = "0" * 16
    assert sorted(r for r in rows if r[1] == zero) == [(1, zero, 1), (2, zero, 1), (3, zero, 1)]
    assert len({r for r in rows if r[0] == 5}) == 1
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0
