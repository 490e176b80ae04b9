"""From raw documents to token ids: the stages that prepare a text corpus for training a language model.

Each stage takes the documents that the stage before it kept and, but for the last, returns documents with the same
columns. ``run`` writes every stage's result to the shared work folder and reads it back for the next one. Documents
are told apart by ``doc_id``, so the first stage drops rows without one; rows repeated under one id stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.bpe import encode, tokenizer_definition
from homeledger.llm.language import identify_languages, train_dictionaries
from homeledger.llm.mixing import LANGUAGE_WEIGHTS, mixing_rates
from homeledger.llm.neardup import near_duplicates
from homeledger.llm.passages import cut_passages, repeated_passages
from homeledger.llm.tables import few_rows_at_once, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is missing, has no letter, or is close to no language more than to another."""
    few_rows_at_once(docs)
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.struct("*").alias("document"), "text")
    return identify_languages(rows, train_dictionaries(docs)).where(~F.col("rejected")).select("document.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages out of all documents but the first that has them; ``n_chars`` follows the text."""
    return cut_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share; every document stays at least once."""
    rates = mixing_rates(docs, LANGUAGE_WEIGHTS).select(F.col("id").alias("doc_id"), F.col("copies").alias("times in the mix"))
    found = docs.join(rates, "doc_id").select(*[f"`{c}`" for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("times in the mix"))))
    return found.select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``exact`` says whether the ids decode to the very same text."""
    few_rows_at_once(docs, 100)  # each row holds its text twice, its ids and its word positions
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encode(docs, tokenizer_definition(), decoded="decoded").withColumn("exact", exact).select("doc_id", "lang", "source", "n_tokens", "token_ids", "exact")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_languages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
