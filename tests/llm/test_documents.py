"""Document operators against plain Python over small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from parkwatch.llm.encoding import WordEncoder
from parkwatch.llm.exact_dedup import build_filters, find_exact_copies, read_filter
from parkwatch.llm.mixing import mix_sources, mixed_documents
from parkwatch.llm.ngram_join import find_near_duplicates
from parkwatch.llm.packing import pack_documents, plan_sequences
from parkwatch.llm.sharding import shard_documents
from parkwatch.llm.token_files import list_documents, open_part, read_index, write_token_files
from parkwatch.session import work_dir
from tests.llm.conftest import ROWS

SPACE = "[\x20\x09-\x0d]"
WORD = "[^\x20\x09-\x0d]+"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text, end):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_plain_tokenizer(name):
    texts = ["", "a  b\n\n c\t \nx \x1c y  ", "don't <|endoftext|> İ ΑΣ.", "<|endoftext|>a, b<|endoftext|>.  <|endoftext|>  <|ENDOFTEXT|>, <|startoftext|>\n", "\u00a0 x \u2003\u2003y", "lead the the the", "z" * 999]
    encoder = WordEncoder(tokenizer(name), 2, remembered=3)
    for _ in range(2):
        ids, bounds = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [plain_ids(name, t, 2) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_line_breaks_join_no_words(name):
    texts = ["A lamb,\nb Lamb.\n's 12,\nÉté\n<|endoftext|>\na.b\n-", "b Lamb.\nA lamb,\nÉté 12,\n-\na.b"]
    encoder = WordEncoder(tokenizer(name), 2)
    ids, bounds = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [plain_ids(name, t, 2) for t in texts]
    known = len(encoder.numbers)
    encoder.encode(["A lamb,\nA Lamb.\nb lamb,\nb Lamb."])
    assert len(encoder.numbers) == known


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs):
    folder = work_dir(spark, "token-test")
    write_token_files(odd_docs, folder, tokenizer("word_bpe_49k.json"), 2)
    rows = sorted(list_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    texts = {r[0]: r[1] for r in ROWS}
    for r in rows:
        ids = plain_ids("word_bpe_49k.json", texts[r.doc_id], 2)
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert sum(len(open_part(folder, part)[0]) for part in read_index(folder)) == sum(r.n_tokens for r in rows)
    write_token_files(no_docs, folder + "-none", tokenizer("word_bpe_49k.json"), 2)
    assert list_documents(spark, folder + "-none").count() == 0


def test_quotient_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    values = np.concatenate([values, values[:100], values[:10]])
    halves = [build_filters(part, np.ones(len(part)), 3) for part in (values[:300], values[300:])]
    found = Counter()
    for half in halves:
        for _, row in half.iterrows():
            for value, count in zip(*read_filter(row, 3), strict=True):
                found[int(value)] += int(count)
    assert found == Counter(values.tolist())


def test_exact_copies(odd_docs, no_docs):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), i is None, i))
    want = Counter((i, min(g)[2], len(g), i == min(g)[2]) for g in groups.values() for _, _, i in g)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_exact_copies(odd_docs).collect())
    assert got == want
    assert find_exact_copies(no_docs).count() == 0


def test_null_and_empty_texts_are_equally_long(spark):
    rows = find_exact_copies(spark.createDataFrame([(2, ""), (1, None), (3, "")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def components(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(odd_docs, no_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_duplicates(odd_docs).collect() if r.doc_id is not None}
    assert got == components([r[:2] for r in ROWS])
    assert find_near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_two_texts_with_one_id(spark):
    # Made-up texts: id 1 stands on two that have nothing in common, and each has a near copy.
    one, two = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(1, one), (1, two), (2, one + " more"), (3, two + " more"), (4, "apart")]
    got = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 56, 1), (1, 56, 1), (2, 57, 1), (3, 57, 1), (4, 1, 4)]


def test_large_family_of_near_copies(spark):
    # Made-up copies of one text with a few words changed, so that many pairs lie near the threshold.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(150):
        words = [f"w{k}" for k in range(120)]
        for k in rng.integers(0, 120, rng.integers(0, 5)):
            words[k] = f"changed{i}x{k}"
        rows.append((i, " ".join(words)))
    got = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows)


def test_shards_move_only_to_the_new_one(odd_docs, no_docs):
    rows = shard_documents(odd_docs, 4).collect()
    assert len(rows) == len(ROWS)
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(no_docs, 4).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer("byte_bpe_50k.json"), 1, window=256).collect()
    ids = {r[0]: plain_ids("byte_bpe_50k.json", r[1], 1) for r in ROWS}
    sequences, covered = defaultdict(list), Counter()
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(np.array(part, "<u4").tobytes()), len(ids[r.doc_id]))
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == Counter({i: len(ids[i]) * n for i, n in Counter(r[0] for r in ROWS).items()})
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(no_docs, tokenizer("byte_bpe_50k.json"), 1).count() == 0


def test_packing_plan_fits_its_histogram():
    # Pieces of 5,000 full sequences, each cut at two random places, so that packing without padding is possible.
    cuts = np.sort(np.random.default_rng(5).integers(1, 128, (5000, 2)), axis=1)
    pieces = np.diff(np.concatenate([np.zeros((5000, 1), int), cuts, np.full((5000, 1), 128)], axis=1), axis=1).ravel()
    histogram = np.bincount(pieces[pieces > 0], minlength=129)
    used, plan = np.zeros(129, dtype=int), plan_sequences(histogram)
    for combination, times in plan:
        assert sum(combination) <= 128
        np.add.at(used, list(combination), times)
    assert used.tolist() == histogram.tolist()
    assert sum(times for _, times in plan) < 1.02 * 5000


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = mix_sources(odd_docs, [5, 2, 1]).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.target, r.source_size] += r["size"]
        taken[r.target, r.source_size] += r.taken
        assert r.taken <= 2 * r["size"]
    for (target, whole), words in taken.items():
        assert abs(words - target) <= 0.5 and target <= 2 * whole
    total = sum(len(re.findall(WORD, r[1] or "")) for r in ROWS)
    assert sum(r["size"] for r in rows) == total and abs(sum(taken.values()) - 1.5 * total) <= 3
    mixed = mixed_documents(odd_docs.where("doc_id != 12"), [5, 2, 1])
    wanted = mix_sources(odd_docs.where("doc_id != 12"), [5, 2, 1]).agg({"taken": "sum"}).first()[0]
    assert mixed.columns == odd_docs.columns
    assert sum(len(re.findall(WORD, r.text)) for r in mixed.collect()) == wanted
    assert mix_sources(no_docs, [5, 2, 1]).count() == 0
