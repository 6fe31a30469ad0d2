"""Groups spelling variants: words that differ by one letter, found through pivotal grams.

Words hold letters of one alphabet, so that they have 8,100 different bigrams at most. All bigrams have one order, rare ones
first. A word's gram prefix is its three first bigrams in that order, and its pivots are two of them that do not overlap,
chosen by dynamic programming to meet few words. One edit leaves a pivot whole, and with it all letters
from the pivot to the word's far end. So of two near words, the one whose prefix ends earlier shares a pivot,
in its place from the start or from the end, with the other's prefix. Words met that way are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.tables import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3
# Each further letter that must match leaves about this share of the words.
SHARE = 0.15
SIGNED = "word string, n long, last int, left string, right string, places array<string>"


def text_words(docs: DataFrame) -> DataFrame:
    """One row per word of the whole texts of ``docs`` (doc_id, text): doc_id and the word, with A-Z lower-cased."""
    raw = F.col("_word")
    plain = F.octet_length(raw) == F.length(raw)
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("_word"))
            .select("doc_id", F.when(plain, F.lower(raw)).otherwise(F.translate(raw, UPPER, LOWER)).alias("word")))


def choose_pivots(word: str, places: list[int], counts: dict[str, int]) -> tuple[int, int]:
    """The places of two bigrams that do not overlap and together meet the fewest words.

    The first is met in words that begin like this one up to it, the second in words that end like it from there on.
    """
    best, pivots, left, reached = float("inf"), (places[0], places[-1]), (float("inf"), places[0]), 0
    for place in places:
        while places[reached] + 2 <= place:
            before = places[reached]
            left = min(left, (counts[word[before:before + 2]] * SHARE ** before, before))
            reached += 1
        cost = left[0] + counts[word[place:place + 2]] * SHARE ** (len(word) - 2 - place)
        if cost < best:
            best, pivots = cost, (left[1], place)
    return pivots


def signed(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with the pivots of each and the places of its gram prefix.

    ``last`` is the rank of the prefix's last bigram. A place is marked ``<`` and holds the letters up to the
    bigram, or ``>`` and holds those from it on.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram")).groupBy("gram").count()
    counts = {r["gram"]: r["count"] for r in grams.collect()}
    ranks = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                order = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(order)[PREFIX - 1]
                places = [i for i, rank in enumerate(order) if rank <= last]
                one, two = choose_pivots(word, places, counts)
                rows.append((last, "<" + word[:one + 2], ">" + word[two:], ["<" + word[:i + 2] for i in places] + [">" + word[i:] for i in places]))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=["last", "left", "right", "places"])], axis=1)

    return words.mapInPandas(sign, SIGNED)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words of ``words`` (word, n; four letters or more) that differ by one letter, once: a, n_a, b, n_b."""
    own = saved(signed(words), "signed-words")
    one = own.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"), "left", F.explode(F.array("left", "right")).alias("place"))
    two = own.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"), F.explode("places").alias("place"))
    in_order = (F.col("last_a") < F.col("last_b")) | ((F.col("last_a") == F.col("last_b")) & (F.col("a") < F.col("b")))
    # Words that share both pivots are met twice; the first pivot counts.
    once = (F.col("place") == F.col("left")) | ~F.col("b").startswith(F.expr("substring(left, 2)"))
    near = (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return one.join(two, "place").where(in_order & once & near).select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (word, form): the last form that forms lead to."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = saved(reached.join(after, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        if further.where("_moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """The likely proper form of each distinct word of ``words`` (word: one row per occurrence, of LETTERS).

    Counted are words of ``shortest`` letters or more (at least 4) that occur ``least`` times or more. A word's form is
    its near word that occurs most often, the first in code-point order if several do, and only if that is
    ``times`` as often as the word itself (at least 2). Returns word, form, root (where forms of forms end; the word itself without a form), n,
    n_near (near words) and form_n. Null words are left out; an empty table gives no rows.
    """
    known = saved(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "known-words")
    other = F.explode(F.expr("array(struct(a word, -n_b rarity, b other), struct(b word, -n_a rarity, a other))")).alias("r")
    found = (near_words(known).select(other).groupBy("r.word").agg(F.count("*").alias("n_near"), F.min(F.struct("r.rarity", "r.other")).alias("best")))
    formed = saved(known.join(found, "word", "left").withColumn("_formed", -F.col("best.rarity") >= times * F.col("n"))
                   .select("word", F.when(F.col("_formed"), F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(F.col("_formed"), -F.col("best.rarity")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
