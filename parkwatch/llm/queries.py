"""Each operator over the tables of a folder, with the settings of the training-data jobs.

Every function takes ``(spark, tables_dir)`` and reads whole tables. Tokenizer
files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.llm.exact_dedup import find_exact_copies
from parkwatch.llm.minhash import find_similar
from parkwatch.llm.mixing import mix_sources
from parkwatch.llm.ngram_join import find_near_duplicates
from parkwatch.llm.packing import pack_documents
from parkwatch.llm.sharding import shard_documents
from parkwatch.llm.token_files import list_documents, write_token_files
from parkwatch.llm.toxicity import toxicity, train_tagger
from parkwatch.llm.url_rules import judge_urls
from parkwatch.plans.catalog import load
from parkwatch.session import work_dir

DOCUMENTS = "documents"
SHARDS = 24
WINDOW = 2048
SOURCE_WEIGHTS = [5, 2, 1]
# Host, start of the path, verdict.
LISTED_URLS = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what they hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(load(spark, tables_dir, DOCUMENTS), folder, tokenizer("word_bpe_49k.json"), end_id=2)
    return list_documents(spark, folder)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return find_near_duplicates(load(spark, tables_dir, DOCUMENTS))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays."""
    return find_exact_copies(load(spark, tables_dir, DOCUMENTS))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(load(spark, tables_dir, DOCUMENTS), SHARDS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in packed sequences."""
    return pack_documents(load(spark, tables_dir, DOCUMENTS), tokenizer("byte_bpe_50k.json"), end_id=1, window=WINDOW)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix_sources(load(spark, tables_dir, DOCUMENTS), SOURCE_WEIGHTS, share=1.5, most=2.0)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out fifth of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = load(spark, tables_dir, DOCUMENTS)
    tagger = train_tagger(docs, load(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(tagger, F.col("text")).alias("_judged"))
            .select("doc_id", "held_out", "_judged.score", (F.col("_judged.score") >= 0.5).cast("int").alias("predicted"), "_judged.spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(load(spark, tables_dir, "pages"), LISTED_URLS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document among those that share 85% of their shingles, found through MinHash."""
    return find_similar(load(spark, tables_dir, DOCUMENTS))
