"""Named queries of the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm import bpe, language, licenses as license_scan, mixing, model, neighbours, packing, pages, quality, repeats, simhash
from closepass.llm.common import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2, 3 in turn."""
    amounts = mixing.mixed_amounts(mixing.mix_sources(table(spark, folder, "documents")))
    return amounts.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id")) == 0
    return language.learn_and_identify(docs, held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page, with its number of characters."""
    return pages.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document, with the sentences that state them."""
    return license_scan.scan(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and quality verdict of each document."""
    return quality.judge(table(spark, folder, "documents"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model learned from four fifths of them."""
    held_out = fold(F.col("doc_id")) == 1
    scores = model.score(table(spark, folder, "documents"), ~held_out).withColumn("held_out", ~F.col("train"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as counts and checksums."""
    rows = bpe.decode(bpe.encode(table(spark, folder, "documents")))
    return rows.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
