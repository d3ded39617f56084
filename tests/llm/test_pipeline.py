"""The stages of the corpus pipeline on documents made up for the tests, odd ones included."""

import random

import pytest

import corpus_pipeline
from voyagelens.llm import bpe, jobs

ENGLISH, GERMAN = "the and with house water green morning people".split(), "der und mit haus wasser grün morgen leute".split()
INSULTS = ["grumblex", "snarlor", "hissel"]  # invented


def documents():
    draw = random.Random(11)
    rows = []
    for i in range(240):
        words = draw.choices(ENGLISH if i % 2 else GERMAN, k=60)
        rows.append((i, " ".join(words + (INSULTS * 2 if i % 8 == 0 else [])), "en" if i % 2 else "de", f"s{i % 3}", "extra"))
    copy = rows[1][1]
    rows += [(500, copy, "en", "s0", "extra"), (501, copy, None, None, None), (501, copy, None, None, None), (None, copy + " end", "en", "s1", "x"),
             (None, " ".join(draw.choices(ENGLISH, k=60)), "en", "s1", "x"), (600, None, None, "s1", "x"), (601, "", "en", "s2", "x"), (602, "½ 12", "en", "s2", "x")]
    return rows


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _bucket string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 8 == 0)) for i in range(200)] + [(None, 1, 1), (501, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect() if r["doc_id"] is not None)


def test_each_stage_keeps_what_it_should(spark, location, rank_file):
    docs = jobs.table(spark, location, "documents")
    clean = corpus_pipeline.drop_toxic(spark, docs, location)
    assert clean.columns == docs.columns
    assert ids(clean) == sorted(r[0] for r in documents() if r[0] is not None and not (r[0] < 240 and r[0] % 8 == 0))
    known = corpus_pipeline.drop_unknown_languages(spark, docs, location)
    assert ids(known) == sorted(r[0] for r in documents() if r[0] is not None and r[0] < 600) and known.where("doc_id is null").count() == 2
    single = corpus_pipeline.drop_similar(spark, docs, location)
    texts = [r["text"] for r in single.collect()]
    assert single.columns == docs.columns and sum((t or "").startswith(documents()[1][1]) for t in texts) == 1
    assert len(texts) == len(documents()) - 4
    mixed = corpus_pipeline.mix_sources(spark, docs, location)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))
    codec = bpe.Codec(rank_file)
    encoded = corpus_pipeline.encode_texts(spark, docs, location).collect()
    assert sorted(r["ids"] for r in encoded) == sorted(codec.encode(r[1]).tolist() for r in documents())


def test_whole_pipeline(spark, location):
    found = corpus_pipeline.run(spark, location).collect()
    assert found and all(r["ids"] for r in found)


def test_empty_tables(spark, tmp_path, location):
    for name in ("documents", "labels"):
        jobs.table(spark, location, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
