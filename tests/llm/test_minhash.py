"""Near duplicates through MinHash against a comparison of all texts with all."""

from __future__ import annotations

import random
import re

import numpy as np

from parkwatch.llm.minhash import BANDS, BINS, bands, find_similar, signature
from parkwatch.llm.set_bits import parity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows, percent):
    sets, first = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(first[i], first[j])
            changed |= first[i] != low or first[j] != low
            first[i] = first[j] = low
    return {i: (len(s), first[i]) for i, s in sets}


def family(rng, first_id, copies, changed):
    """A made-up text without its original: copies that each replace ``changed`` of its 120 words."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    for i in range(copies):
        words = list(base)
        for at in rng.sample(range(120), changed):
            words[at] = f"x{rng.randrange(10**6)}"
        yield first_id + i, " ".join(words)


def test_components_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [r for start, changed in ((100, 1), (200, 2), (300, 3), (400, 9)) for r in family(rng, start, 40, changed)]
    rows += [(500 + i, f"a b c d e f g {i}") for i in range(30)] + [(600 + i, "One two\tthree") for i in range(3)] + [(700, None), (701, " \n"), (702, "one two three ")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert got == {i: (n, first, first == i) for i, (n, first) in components(rows, 85).items()}
    odd = find_similar(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {(r.component_id, r.kept) for r in odd if r.doc_id is None} == {(None, True)}
    assert {r.component_id for r in odd if r.doc_id in (6, 7, 8, 12)} == {6}
    assert find_similar(no_docs).count() == 0


def test_bands_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for size, shared in ((400, 0.85), (7, 6 / 8)):
        agree = []
        for _ in range(300):
            pool = rng.integers(0, 1 << 64, size, dtype=np.uint64)
            extra = round(size * (1 - shared) / (1 + shared))
            one, two = (np.unique(np.concatenate([pool[extra:], rng.integers(0, 1 << 64, extra, dtype=np.uint64)])) for _ in range(2))
            likeness = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
            agree.append((signature(one) == signature(two)).mean() - likeness)
            assert bands(signature(one).reshape(1, BINS)).shape == (1, BANDS)
            differing = np.bitwise_count((parity(one) ^ parity(two)).view(np.uint64)).sum()
            assert differing <= len(np.setxor1d(one, two))
        assert abs(np.mean(agree)) < 0.02
