"""Corpus jobs over the tables of one folder, each a function ``(spark, location) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.llm import (alignment, bpe, chat_format, embedding_dedup, fingerprints, jaccard_join, language_id, mixing,
                            repetition, sampling, token_shards, toxicity, url_filter, warc)
from voyagelens.runtime import stage

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix weighted 5, 2, 1 by source takes."""
    documents = table(spark, location, "documents").select("doc_id", "source",
                                                           mixing.word_count(F.col("text")).alias("words"))
    plan = mixing.plan_mix(documents, "source", F.col("words"), "doc_id")
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    documents = table(spark, location, "documents").select("doc_id", "text")
    return (documents.withColumn("digest", bpe.round_trip_digests(F.col("text"), rank_file()))
            .select("doc_id", "digest.*"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, learned from the documents outside the held-out fold."""
    documents = table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = sampling.fold(F.col("doc_id"), 5) == 0
    models = language_id.fit(documents.where(~held_out), "text", "lang", "doc_id")
    return (documents.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), models).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"))


def toxicity_examples(documents: DataFrame, labels: DataFrame, most: int = 12_000) -> DataFrame:
    """The texts of about ``most`` labelled documents; the labels are cut before the join, so they are few."""
    chosen = sampling.about(labels.where("toxic is not null").select("doc_id", "toxic"), most, "doc_id")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """The chance that each document is toxic, with the nearest labelled documents outside the held-out fold."""
    documents, labels = table(spark, location, "documents"), table(spark, location, "labels")
    held_out = sampling.fold(F.col("doc_id"), 3) == 1
    examples = toxicity.fit(toxicity_examples(documents, labels.where(~held_out)), "text", "toxic", "doc_id")
    return (documents
            .select("doc_id", held_out.alias("held_out"),
                    toxicity.score(F.col("text"), examples).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    "found.evidence", "found.cosines"))


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of each document and of a version whose last third comes from the next document.

    Shows how far an edit moves a fingerprint, compared with the distance to an unrelated text.  ``near_others``
    counts the documents whose fingerprint differs in one to three bits; ``class_fingerprint`` is shared by all
    documents that a chain of such fingerprints joins.
    """
    texts = table(spark, location, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text").cast("long")
    order = fingerprints.next_keys(texts, "doc_id")
    sized = texts.select(F.col("doc_id").alias("key"), size.alias("n_chars"))
    wanted = stage(order.join(sized, "key").select(F.col("key").alias("owner"), "next_key", "n_chars"), "next-documents")
    endings = (texts.join(wanted, F.col("doc_id") == F.col("next_key"))
               .select("owner", "next_key", "n_chars",
                       F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 3).cast("int")).alias("ending")))
    both = texts.join(endings, F.col("doc_id") == F.col("owner")).select(
        "doc_id", "next_key", "n_chars", "text",
        F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int")),
                 "ending").alias("edited"))
    versions = both.select("doc_id", "next_key", "n_chars", F.explode(F.array(
        F.struct(F.lit(None).cast("string").alias("sha256"), F.col("text").alias("text")),
        F.struct(F.sha2(F.col("edited").cast("binary"), 256).alias("sha256"), F.col("edited").alias("text"))))
        .alias("version")).select("doc_id", "next_key", "n_chars", "version.*")
    prints = stage(fingerprints.fingerprints(versions, "text", ["doc_id", "next_key", "n_chars", "sha256"]), "fingerprints")
    own = prints.where("sha256 is null").select("doc_id", "fingerprint")
    classes = stage(fingerprints.near_classes(own), "classes-of-fingerprints")
    own = own.join(classes, "fingerprint")
    edited = prints.where("sha256 is not null").select("doc_id", "next_key", "n_chars", F.col("sha256").alias("edited_sha256"),
                                                       F.col("fingerprint").alias("edited"))
    after = prints.where("sha256 is null").select(F.col("doc_id").alias("next_key"), F.col("fingerprint").alias("following"))
    return (own.join(edited, "doc_id").join(after, "next_key")
            .select("doc_id", "n_chars", "edited_sha256", fingerprints.as_hex(F.col("fingerprint")).alias("fingerprint"),
                    fingerprints.as_hex(F.col("edited")).alias("edited_fingerprint"),
                    fingerprints.likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
                    fingerprints.likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
                    F.col("near").alias("near_others"), fingerprints.as_hex(F.col("class_id")).alias("class_fingerprint")))


ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return url_filter.judge(table(spark, location, "pages").select("page_id", "url"), "url", "page_id", ADDRESS_RULES)


def near_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Groups of embeddings that nearly coincide, with one vector of each group kept."""
    found = embedding_dedup.near_duplicates(table(spark, location, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word runs."""
    found = jaccard_join.similar_texts(table(spark, location, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def chat_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return chat_format.perspectives(table(spark, location, "conversations"), "conv_id", "turn", "role", "text")


def training_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write the token ids of all documents in training order; lists the records found in the files."""
    folder, _ = token_shards.write_shards(table(spark, location, "documents"), "text", rank_file())
    records = token_shards.read_records(spark, folder, rank_file())
    return records.select("place", "shard", "record", F.crc32("ids").alias("checksum"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to archives that hold each payload once, and list the records found there."""
    folder = warc.deduplicate_captures(table(spark, location, "pages"), "page_id", "url", "html")

    def page(record: str) -> F.Column:
        return F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast("long")

    return warc.read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its longest periodic run of words, and digests of all runs and of the text without repeats."""
    found = documents.select("doc_id", repetition.repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = longest["length"], -longest["period"]
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
                        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align(table(spark, location, "documents"), "doc_id", "text", os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = stage(found.select(F.monotonically_increasing_id().alias("row"), F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups",
                               digest.alias("groups_sha256"), "pairs", "links"), "aligned-tokens")
    links = F.aggregate("links", F.lit(0).cast("long"), lambda total, n: total + n)
    return (found.join(alignment.link_support(found, "row"), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", links.alias("n_links"), F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))
