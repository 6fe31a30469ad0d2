"""Checksums of chats and targets of mixed sources, worked out again in plain Python from made-up rows."""

from __future__ import annotations

import hashlib
import random

from parkwatch.llm.chat_format import conversation_digests, format_conversations
from parkwatch.llm.mixing import mix_sources


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_tell_what_was_said(spark):
    # Made-up turns; many texts imitate the template's control strings.
    rng = random.Random(4)
    bits = ["<|im_end|>\n", "<|im_start|>", "<|im_sep|>", "<!|", "<", "|", "é漢", "\U0001f600", "\n", " ", "a"]
    turns = [(conv, turn, rng.choice(["system", "user", "assistant", "assistant"]),
              rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(8)))]))
             for conv in range(40) for turn in range(rng.randrange(1, 9))]
    rows = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    chats = format_conversations(rows).cache()
    length = {r.conv_id: len(r.formatted) for r in chats.collect()}
    want = set()
    for conv in range(40):
        mine = [(role, text or "") for c, _, role, text in turns if c == conv]
        trained = "".join(text for role, text in mine if role == "assistant")
        want.add((conv, len(mine), sha("".join(f"{role}\n{text}\n" for role, text in mine)), len(trained), sha(trained), length[conv]))
    assert {tuple(r) for r in conversation_digests(chats).collect()} == want


def targets(sizes, weights, share, most):
    """Weighted shares of all words; what a source has above its limit goes to the others by weight, until none has."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in capped]
        now = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if now[s] > most * sizes[s]]
        if not above:
            return capped | now
        for s in above:
            capped[s] = most * sizes[s]
            left -= capped[s]


def test_targets_share_the_excess_of_small_sources(spark):
    sizes = {"b": 40, "a": 3, None: 500, "é": 1000, "Z": 11, "": 90}
    docs = [(i, "w " * part, source) for i, (source, part) in enumerate((s, n) for s, size in sizes.items() for n in (size // 3, size - size // 3))]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), [5, 2, 1], share=1.5, most=2.0).collect()
    want = targets(sizes, [5, 2, 1], 1.5, 2.0)
    assert {r.doc_id: (r.source_size, round(r.target, 6)) for r in rows} == {i: (sizes[s], round(want[s], 6)) for i, _, s in docs}
