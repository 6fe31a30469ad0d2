"""Toxic spans from a linear-chain conditional random field over words.

Labels name toxic documents, not words. A word counts as toxic in training if it, or how it
begins, turns up in toxic documents far more often than chance allows. The field learns
from those word labels, so that it also tags unseen words that begin alike. Forward-backward marginals
give each word's probability; their sum gives the document's score.

The fit uses a bounded random sample of labelled documents (TOXIC_SAMPLE and CLEAN_SAMPLE) and runs in one
task; the links between words are learned from at most CHAINS_FITTED runs of CHAIN words of it. Scoring reads every
word, and each text is one chain: runs of CHAIN words are worked on side by side and hand on their messages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.encoding import in_blocks
from parkwatch.llm.shingles import shingle_sets
from parkwatch.llm.tables import handing_back, slices

WORD = re.compile(r"\w+")
CHAIN = 64
SLOTS = 1 << 21
CHARS_AT_ONCE = 500_000
WORDS_KEPT = 100_000
RUNS_AT_ONCE = 1_000
SURE = 25.0
CLEAR = -30.0
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 8_000
CHAINS_FITTED = 12_000
UNKNOWN = -2.0
STEPS = 80


def word_features(word: str) -> list[int]:
    """Slots of the weights that speak for a word: its whole, and its first 4 and 5 letters."""
    word = word.lower()
    return [crc32(part.encode()) % SLOTS for part in (word, "4" + word[:4], "5" + word[:5])]


def _onward(odds: np.ndarray, before: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The forward message of words with these ``odds``, from the message of the word before each."""
    into, out, stay = np.exp(links)
    return np.clip(odds * (into + stay * before) / (1 + out * before), 1e-60, 1e60)


def marginals(emissions: np.ndarray, links: np.ndarray, follows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word being toxic, and the expected counts of the links 0-1, 1-0 and 1-1.

    ``emissions`` holds log odds, words by runs. A run that ``follows`` goes on with the chain of the run before it;
    messages cross such borders until they no longer change. The links across borders are not in the counts.
    All messages are kept as odds.
    """
    odds = np.exp(np.clip(emissions, CLEAR, -CLEAR))
    into, out, stay = np.exp(links)
    later = np.flatnonzero(follows) if follows is not None else np.empty(0, dtype=np.int64)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[0] = odds[0]
    while True:
        for t in range(1, len(odds)):
            forward[t] = _onward(odds[t], forward[t - 1], links)
        carried = _onward(odds[0, later], forward[-1, later - 1], links)
        if np.allclose(carried, forward[0, later], rtol=1e-9, atol=0):
            break
        forward[0, later] = carried
    while True:
        for t in range(len(odds) - 2, -1, -1):
            after = odds[t + 1] * backward[t + 1]
            backward[t] = (out + stay * after) / (1 + into * after)
        after = odds[0, later] * backward[0, later]
        carried = (out + stay * after) / (1 + into * after)
        if np.allclose(carried, backward[-1, later - 1], rtol=1e-9, atol=0):
            break
        backward[-1, later - 1] = carried
    both = forward * backward
    after = odds[1:] * backward[1:]
    parts = np.stack([into * after, forward[:-1] * out, forward[:-1] * stay * after])
    return both / (1 + both), (parts / (1 + parts.sum(axis=0))).sum(axis=(1, 2))


def _layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word goes in rows of CHAIN words, texts apart, and the text of each row."""
    rows = -(-counts // CHAIN)
    first = (np.cumsum(rows) - rows) * CHAIN
    place = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return place, np.repeat(np.arange(len(counts)), rows)


class _Scores(dict):
    """Log odds of each word seen, from the weights of its features."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = self[word] = float(self.weights[word_features(word)].sum())
        return value


@dataclass
class Tagger:
    """A fitted field and how the sum of squared probabilities turns into a score."""

    weights: np.ndarray
    links: np.ndarray
    slope: float
    base: float

    def tag(self, texts: list[str], scores: _Scores | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's score, and its words' probabilities."""
        scores = _Scores(self.weights) if scores is None else scores
        found = [WORD.findall(text) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((scores[w] for words in found for w in words), np.float64, int(counts.sum()))
        place, owner = _layout(counts)
        grid = np.full(len(owner) * CHAIN, CLEAR)
        grid[place] = flat
        chance = np.zeros_like(grid)
        if len(owner):
            follows = np.diff(owner, prepend=-1) == 0
            chance = np.ascontiguousarray(marginals(np.ascontiguousarray(grid.reshape(-1, CHAIN).T), self.links, follows)[0].T).ravel()
        sums = np.bincount(owner, weights=(chance ** 2).reshape(-1, CHAIN).sum(axis=1), minlength=len(texts))
        return self.score(sums), np.split(chance[place], np.cumsum(counts)[:-1])

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(sums + 0.01) + self.base)))


def unlike_texts(texts: list[str], kept: int = 8) -> np.ndarray:
    """Which texts to keep so that near copies count once: no two share any of their smallest shingle hashes."""
    seen: set[int] = set()
    out = np.zeros(len(texts), dtype=bool)
    for i in range(0, len(texts), 500):
        for j, hashes in enumerate(shingle_sets([t.encode() for t in texts[i:i + 500]]), i):
            least = set(hashes[:kept].tolist())
            out[j] = not least & seen
            seen |= least
    return out


def _telling(present: Iterable[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which features turn up in toxic documents beyond chance, by a likelihood-ratio test.

    ``present`` gives the distinct features of one document after another.
    """
    seen = np.zeros((2, SLOTS), dtype=np.int32)
    for slots, kind in zip(present, toxic, strict=True):
        seen[kind, slots] += 1
    there = np.flatnonzero(seen[1])
    clean, bad = seen[0][there].astype(float), seen[1][there].astype(float)
    n_clean, n_bad = float((toxic == 0).sum()), float((toxic == 1).sum())
    share = (clean + bad) / (n_clean + n_bad)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * sum(np.where(k > 0, k * np.log(k / (n * share)), 0) + np.where(n > k, (n - k) * np.log((n - k) / (n * (1 - share))), 0)
                        for k, n in ((clean, n_clean), (bad, n_bad)))
    out = np.zeros(SLOTS, dtype=bool)
    out[there[(ratio > SURE) & (bad / n_bad > 10 * clean / n_clean)]] = True
    return out


def fit_tagger(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Tagger:
    """Fit the field on labelled texts. With labels of one kind only, every text scores as that kind."""
    if len(set(toxic.tolist())) < 2:
        return Tagger(np.zeros(SLOTS, dtype=np.float32), np.zeros(3), 0.0, 10.0 if toxic.any() else -10.0)
    numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))
    coded = [np.array([numbers[w] for w in WORD.findall(text)], dtype=np.int32) for text in texts]
    features = np.fromiter(chain.from_iterable(map(word_features, numbers)), np.int32, 3 * len(numbers)).reshape(-1, 3)
    del numbers
    telling = _telling((np.unique(features[c]) for c in coded), toxic)
    marked = telling[features].any(axis=1)
    counts = np.fromiter(map(len, coded), np.int64, len(coded))
    place, owner = _layout(counts)
    flat = np.concatenate(coded)
    grid = np.full(len(owner) * CHAIN, -1, dtype=np.int32)
    grid[place] = flat
    truth = np.zeros(len(grid), dtype=bool)
    truth[place] = marked[flat] & np.repeat(toxic == 1, counts)
    grid, truth = grid.reshape(-1, CHAIN), truth.reshape(-1, CHAIN)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(grid))
    picked = np.concatenate([order[truth[order].any(axis=1)][:CHAINS_FITTED // 2], order[~truth[order].any(axis=1)][:CHAINS_FITTED // 2]])
    grid, truth = np.ascontiguousarray(grid[picked].T), np.ascontiguousarray(truth[picked].T)
    real = grid >= 0
    words, word = np.unique(grid[real], return_inverse=True)
    used, slot = np.unique(features[words], return_inverse=True)
    slot = slot.reshape(-1, 3)
    seen = np.array([(~truth[:-1] & truth[1:]).sum(), (truth[:-1] & ~truth[1:]).sum(), (truth[:-1] & truth[1:]).sum()], float)
    weights, links = np.full(len(used), UNKNOWN), np.zeros(3)
    speed, link_speed = np.full(len(used), 1e-3), np.full(3, 1e-3)
    emissions, chance = np.full(grid.shape, CLEAR), np.empty(grid.shape)
    for _ in range(STEPS):
        emissions[real] = weights[slot].sum(axis=1)[word]
        expected = np.zeros(3)
        for first in range(0, grid.shape[1], RUNS_AT_ONCE):
            some = slice(first, first + RUNS_AT_ONCE)
            chance[:, some], counted = marginals(emissions[:, some], links)
            expected += counted
        error = np.bincount(word, weights=(truth - chance)[real], minlength=len(words))
        slope = np.bincount(slot.ravel(), weights=np.repeat(error, 3), minlength=len(used)) - 0.01 * weights
        speed += slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
        slope = seen - expected - 0.01 * links
        link_speed += slope ** 2
        links += 0.2 * slope / np.sqrt(link_speed)
    full = np.full(SLOTS, UNKNOWN, dtype=np.float32)
    full[used] = weights
    tagger = Tagger(full, links, 1.0, 0.0)
    known = _Scores(tagger.weights)
    chances = [(p ** 2).sum() for _, block in in_blocks(texts, CHARS_AT_ONCE) for p in tagger.tag(block, known)[1]]
    x = np.stack([np.log(np.array(chances) + 0.01), np.ones(len(texts))])
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-fit @ x))
        fit += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (toxic - p) - 0.1 * fit)
    tagger.slope, tagger.base = max(float(fit[0]), 0.0), float(fit[1])
    return tagger


def train_tagger(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_SAMPLE, clean_docs: int = CLEAN_SAMPLE) -> Tagger:
    """Fit on at most ``toxic_docs`` and ``clean_docs`` documents of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    Null labels and labels of unknown documents are left out; copies and near copies of a text count once.
    """
    rows = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
            for kind, n in ((1, toxic_docs), (0, clean_docs))]
    sample = (docs.select("doc_id", "text").join(F.broadcast(rows[0].unionByName(rows[1])), "doc_id").select("doc_id", "text", "toxic")
              .where("text is not null"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values(["doc_id", "text"])
        known = known[unlike_texts(known["text"].tolist())]
        tagger = fit_tagger(known["text"].tolist(), known["toxic"].to_numpy(dtype=np.int64))
        yield pd.DataFrame([(tagger.weights.tobytes(), tagger.links.tolist(), tagger.slope, tagger.base)], columns=["weights", "links", "slope", "base"])

    fitted = sample.repartition(1).mapInPandas(fit, "weights binary, links array<double>, slope double, base double").first()
    if fitted is None:
        return fit_tagger([], np.empty(0, dtype=np.int64))
    return Tagger(np.frombuffer(fitted["weights"], dtype=np.float32), np.array(fitted["links"]), fitted["slope"], fitted["base"])


def toxicity(tagger: Tagger, text: Column) -> Column:
    """``score`` (0 to 1) of each text and the ``spans`` (start, length in characters) of its toxic words.

    Null texts count as empty; a text without words has no spans and the lowest score.
    """
    @F.pandas_udf("score double, spans array<struct<start:int,length:int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        known, scores, spans = _Scores(tagger.weights), [], []
        for _, block in in_blocks(texts.tolist(), CHARS_AT_ONCE):
            if len(known) > WORDS_KEPT:
                known.clear()
            values, chances = tagger.tag(block, known)
            scores.append(values)
            for text, chance in zip(block, chances, strict=True):
                hits = set(np.flatnonzero(chance >= 0.5).tolist())
                spans.append([{"start": m.start(), "length": m.end() - m.start()}
                              for i, m in enumerate(WORD.finditer(text)) if i in hits] if hits else [])
        return pd.DataFrame({"score": np.concatenate([np.empty(0), *scores]), "spans": pd.Series(spans, dtype=object)})

    return judge(text)


def score_texts(tagger: Tagger, rows: DataFrame, row: str) -> DataFrame:
    """The number ``row`` of each of ``rows`` and the score of its text as in :func:`toxicity`, a few megabytes of text at a time."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(tagger.weights)
        for batch in batches:
            for part in slices(batch, "text"):
                if len(known) > WORDS_KEPT:
                    known.clear()
                scores = tagger.tag([text or "" for text in part["text"].to_pylist()], known)[0]
                yield pa.record_batch([part[row], pa.array(scores, pa.float64())], [row, "score"])

    return rows.select(row, "text").mapInArrow(handing_back(judge), f"{row} long, score double")
