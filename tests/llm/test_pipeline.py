"""The stages of the corpus pipeline over rows without a doc_id, and rows that share one."""

from __future__ import annotations

import gc
import random
from collections import Counter

import pyarrow as pa

from corpus_pipeline import drop_exact_copies, drop_near_duplicates, drop_toxic, mix, pack, run
from parkwatch.llm.encoding import WordEncoder
from parkwatch.llm.mixing import mixed_documents
from parkwatch.llm.tables import numbered, without

# Made-up documents: each text has its own words, but for the copies and near copies named below.
LONG = " ".join(f"word{i}" for i in range(60))
NEAR = LONG.replace("word59", "other")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def bag(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_exact_stage_decides_row_by_row(spark):
    docs = documents(spark, [(None, "alone", "a"), (None, "also alone", "a"), (1, "same id", "a"), (1, "other text", "a"),
                             (2, "twice", "a"), (2, "twice", "a"), (None, "three", "a"), (4, "three", "a"), (3, "three", "a"),
                             (5, "long er", "a"), (6, "long  er", "a"), (None, "no id", "a"), (None, "no id", "a")])
    assert bag(drop_exact_copies(spark, docs, "")) == Counter(
        [(None, "alone"), (None, "also alone"), (1, "same id"), (1, "other text"), (2, "twice"), (3, "three"), (6, "long  er"), (None, "no id")])


def test_near_duplicate_stage_decides_row_by_row(spark):
    docs = documents(spark, [(None, "alone", "a"), (None, None, "a"), (1, "same id", "a"), (1, "other text", "a"),
                             (2, "twice", "a"), (2, "twice", "a"), (None, LONG, "a"), (4, NEAR, "a"), (3, LONG, "a")])
    assert bag(drop_near_duplicates(spark, docs, "")) == Counter(
        [(None, "alone"), (None, None), (1, "same id"), (1, "other text"), (2, "twice"), (3, LONG)])


def test_mix_takes_rows_without_or_with_a_shared_id(spark):
    rows = [(None, "one two", "a"), (None, "three", "a"), (1, "four five six", "a"), (1, "seven", "a"), (2, "eight", "a"), (2, "eight", "a")]
    mixed = mixed_documents(documents(spark, rows), [1], share=2.0, most=2.0)
    assert bag(mixed) == Counter([r[:2] for r in rows] * 2)


def test_mix_starts_few_stages_at_once(spark):
    rows = [(i, f"word{i} and more", f"s{i % 4}") for i in range(50)]
    plan = mixed_documents(documents(spark, rows), [5, 2, 1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") <= 3 and plan.count("FileScan") <= 3


def test_all_stages_pass_on_columns_of_any_name(spark, tmp_path):
    # Made-up documents; "grobble" stands for an insult. The further columns bear names that the stages use themselves.
    rng = random.Random(8)
    names = ["toxic", "_row", "_size", "_taken", "_mix", "_copy", "score"]
    texts = [" ".join("grobble" if i % 4 == 0 and k % 9 == 0 else f"{rng.choice('bdfg')}{rng.choice('aeiou')}{rng.randrange(60)}" for k in range(60)) for i in range(400)]
    texts += [texts[1], texts[2] + " more", None, "", "x" * 9000]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *[i] * len(names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} long" for n in names))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    toxic = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()}
    assert len(toxic ^ set(range(0, 400, 4))) <= 8 and not toxic & {402, 403}
    assert all(r._row == r.doc_id == r.toxic for r in kept.collect())
    for stage in (drop_exact_copies, drop_near_duplicates, mix):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids and not ids & {400, 401} and all(r._size == r._taken == r.doc_id for r in kept.collect())
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_workers_keep_no_encoder_after_packing(spark):
    def encoders(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([sum(isinstance(x, WordEncoder) for x in gc.get_objects())], pa.int64())], ["n"])

    docs = documents(spark, [(i, f"some words {i}", "a") for i in range(30)])
    assert pack(spark, docs, "").count() == 30
    assert spark.range(64).repartition(16).mapInArrow(encoders, "n long").agg({"n": "sum"}).first()[0] == 0


def test_stages_pass_empty_tables_on(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [(1, "x", "a")]).where("doc_id > 1")
    for stage in (drop_toxic, drop_exact_copies, drop_near_duplicates, mix, pack):
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_rows_of_files_are_numbered_without_a_copy(spark, tmp_path):
    spark.range(300).selectExpr("id doc_id", "repeat('x', 9) text", "id _row").repartition(3).write.parquet(f"{tmp_path}/some docs")
    docs = spark.read.parquet(f"{tmp_path}/some docs")
    rows, row = numbered(docs, "rows")
    assert rows.columns == [*docs.columns, row] and set(docs.inputFiles()) <= set(rows.inputFiles())
    first = {r.doc_id: r[row] for r in rows.collect()}
    assert len(set(first.values())) == 300 and first == {r.doc_id: r[row] for r in rows.repartition(5).collect()}
    gone = rows.where("doc_id % 3 = 0")
    assert {r.doc_id for r in without(rows, gone.select(row), row).collect()} == {i for i in range(300) if i % 3}


def test_rows_that_files_hold_otherwise_are_numbered_too(spark, tmp_path):
    spark.range(50).selectExpr("id doc_id").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    for other in (docs.limit(20), docs.selectExpr("doc_id", "explode(array(1, 2)) copy"), docs.where("doc_id > 9").union(docs.where("doc_id < 10"))):
        rows, row = numbered(other, "rows")
        assert rows.select(row).distinct().count() == rows.count() == other.count()
