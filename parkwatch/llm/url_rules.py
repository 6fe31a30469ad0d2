"""URL filters: listed rules, and association rules mined from the URLs they judge.

Listed rules name a host and a path. URLs that none of them fits are judged by
combinations of URL words that FP-growth finds to go with a verdict among the URLs that some
listed rule fits. Mined rules are looked up by their words.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """The part between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The part after the host up to ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as a struct of length, rule and verdict; else null.

    A rule fits its host and all subdomains where the URL's path starts with the rule's.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.array_max(F.array(*fits))


def url_words(host: Column, path: Column) -> Column:
    """What mining sees of a URL: the labels of its host and the words of its path."""
    labels, words = F.split(host, r"\."), F.regexp_extract_all(F.lower(path), F.lit("([a-z]+)"))
    return F.array_sort(F.array_distinct(F.concat(F.transform(labels, lambda w: F.concat(F.lit("host="), w)),
                                                  F.transform(words, lambda w: F.concat(F.lit("path="), w)))))


def supported_words(labelled: DataFrame, min_support: float) -> list[str]:
    """The words that enough rows of ``labelled`` hold to be in a rule: at most the mean number of words over ``min_support``."""
    least = math.ceil(min_support * labelled.count())
    counts = labelled.select(F.explode("words").alias("word")).groupBy("word").count()
    return [row["word"] for row in counts.where(F.col("count") >= least).collect()]


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from ``labelled`` (words, verdict): words, verdict, confidence and support."""
    items = labelled.select(F.concat("words", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    return (model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
            .select(F.col("antecedent").alias("words"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1 << 30).alias("verdict"),
                    "confidence", "support"))


def match_rules(shapes: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule whose words are all among ``words``, for each row of ``shapes`` that has one.

    Both tables are spread by word and joined on it; a rule matches where all its words were found. Of equally sure rules the one
    with more words wins, then the first by name.
    """
    index = rules.select(F.explode("words").alias("word"), F.size("words").alias("_size"),
                         F.array_join(F.array_sort("words"), " ").alias("_rule"), "verdict", "confidence")
    full = (shapes.select("words", F.explode("words").alias("word")).join(index, "word")
            .groupBy("words", "_rule", "verdict", "_size", "confidence").agg(F.count("*").alias("_found"))
            .where(F.col("_found") == F.col("_size")))
    return full.groupBy("words").agg(F.max(F.struct("confidence", "_size", "_rule", "verdict"))["verdict"].alias("_mined"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow",
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the listed rule that decided, else null) and verdict. URLs
    without :// and null ones have an empty host and path; where no mined rule matches
    either, the verdict is ``default``. Repeated rows are judged alike.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))
              .withColumn("words", url_words(F.col("host"), F.col("path"))))
    known = supported_words(judged.where(F.col("_listed").isNotNull()), min_support)
    judged = judged.withColumn("words", F.filter("words", lambda w: w.isin(known)))
    labelled = judged.where(F.col("_listed").isNotNull()).select("words", F.col("_listed")["verdict"].alias("verdict"))
    mined = match_rules(judged.where(F.col("_listed").isNull()).select("words").distinct(),
                        mine_rules(labelled, min_support, min_confidence))
    return (judged.join(mined, "words", "left")
            .select("page_id", "host", "path", F.col("_listed")["rule"].alias("rule"),
                    F.coalesce(F.col("_listed")["verdict"], "_mined", F.lit(default)).alias("verdict")))
