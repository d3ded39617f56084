"""Turn raw documents into the token ids of a training corpus.

Toxic documents and documents in no known language go, one document of each group of similar ones
stays, the sources are mixed to their target shares, and the texts of the mix are encoded.

Each stage takes ``(spark, docs, location)``, where ``location`` is the folder of the input tables,
and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.llm import bpe, jaccard_join, jobs, language_id, mixing, toxicity
from voyagelens.runtime import stage

TOXIC = 0.7


def hand_over_in_parts(spark: SparkSession) -> None:
    """Let Spark give Python workers 4 MB of texts at a time, as texts can be very long.

    Sets this for the rest of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that are toxic with a chance of less than ``TOXIC``."""
    hand_over_in_parts(spark)
    labelled = jobs.toxicity_examples(docs, jobs.table(spark, location, "labels"))
    examples = toxicity.fit(labelled, "text", "toxic", "doc_id")
    return docs.where(toxicity.score(F.col("text"), examples)["score"] < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in one of the languages that the corpus names; null and letterless texts go."""
    hand_over_in_parts(spark)
    models = language_id.fit(docs, "text", "lang", "doc_id")
    return docs.where(~language_id.predict(F.col("text"), models)["rejected"])


def drop_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of similar ones.

    Rows are numbered first, so repeated rows count as copies, and neither null nor repeated ids matter.
    """
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    kept = jaccard_join.similar_texts(numbered, "_row", "text").where("id = class_id").select(F.col("id").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix(docs, "source", mixing.word_count(F.col("text")), "doc_id")


def encode_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document of the mix."""
    hand_over_in_parts(spark)
    texts = docs.select("doc_id", "source", F.col("text").alias("ids"))
    return bpe.token_ids(texts, "ids", jobs.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("similar texts", drop_similar),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one reads it."""
    docs = jobs.table(spark, location, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, location), name.replace(" ", "-"))
    return docs
