"""From raw documents to training tokens.

Documents of poor quality and without a known language go, one document of
each near-duplicate group stays, the sources are mixed to their weights, and
the mix is cut into pieces.  Each stage takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import jobs, language_id, mixing, quality, sentencepiece_nbest, simhash
from leadspark.llm.common import prepare, written
from leadspark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = jobs.quality_model(docs, read_table(prepare(spark), folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= jobs.GOOD)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as much like a known language as its own texts of their
    length.  Without any language to learn from, all stay."""
    prototypes = jobs.language_prototypes(docs)
    if not prototypes:
        return docs
    least = jobs.least_language_scores(docs, prototypes)
    marked = docs.withColumn("_found", language_id.predict(F.col("text"), prototypes))
    return marked.where(language_id.is_known(F.col("text"), F.col("_found"), least)).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in the mix's proportions; documents may repeat."""
    return mixing.mixed_rows(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids.  Workers keep tables of the earlier stages, so
    they remember fewer parts of texts here."""
    return sentencepiece_nbest.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"), remembered=100_000).select("doc_id", "score", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(prepare(spark), folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
