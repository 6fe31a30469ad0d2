"""Spelling variants against a comparison of all words with all."""

from __future__ import annotations

import random
from collections import Counter

from parkwatch.llm.spelling import spelling_variants, text_words


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts):
    out = {}
    for word, n in counts.items():
        others = [(-m, w) for w, m in counts.items() if near(word, w)]
        top = min(others, default=(0, None))
        out[word] = [top[1] if -top[0] >= 2 * n and others else None, word, n, len(others), -top[0] if -top[0] >= 2 * n and others else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(row) for w, row in out.items()}


def test_forms_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(500)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=60)) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "ZÀÉ1zàé-ABABAB×÷ababab"), (903, "ABABAB " * 3000)]
    got = spelling_variants(text_words(spark.createDataFrame(docs, "doc_id long, text string")).select("word"))
    counts = Counter(w for t in texts for w in t.split())
    counts.update(["ababab×÷ababab"] + ["ababab"] * 3000)
    want = grouped({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == want
    assert any(row[0] != row[1] and row[0] for row in want.values())


def test_only_ascii_is_lower_cased_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "ÀBC Élan, Übÿ")], "doc_id long, text string")
    assert [r.word for r in text_words(docs).collect()] == ["Àbc", "Élan", "Übÿ"]
    assert spelling_variants(text_words(docs.limit(0)).select("word")).count() == 0
