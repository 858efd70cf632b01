"""From raw documents to packed training sequences, in five stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.llm import language, mixing, packing, repeats, simhash

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the one found; documents without any letter go, mixed-language ones stay."""
    found = language.identify(docs, language.train(docs), carry=COLUMNS)
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 4-word shingles are linked by 4 or fewer bits."""
    return simhash.keep_one(docs.select(*COLUMNS), words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every copy of passages of over 50 words that occur more than once; documents of which no word is left go."""
    cut = repeats.remove_passages(docs, words=51, carry=COLUMNS)
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source in proportion to its weight, some repeatedly and some not at all."""
    mixed = mixing.mixed_documents(docs.select(*COLUMNS))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each reads what the one before has written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
