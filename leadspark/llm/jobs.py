"""The corpus operators over the tables of a folder, with production
parameters.  Each job takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import fingerprints, html_text, importance, language_id, mixing, quality, sentencepiece_nbest, simhash, token_counts, token_files, toxicity, vp_tree
from leadspark.llm.common import fold, prepare
from leadspark.session import work_dir
from leadspark.sources.tables import read_table

#: Labelled documents are held out when their id's fold of five is 0, known
#: languages when their fold of four is 2.
LABEL_FOLDS, LABEL_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
GOOD, TOXIC = 0.3, 0.5


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


def _held_out(folds: int, which: int):
    return F.coalesce(fold("doc_id", folds) == which, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> dict:
    return quality.train(docs, labels.where(~_held_out(LABEL_FOLDS, LABEL_HELD_OUT)))


def language_prototypes(docs: DataFrame) -> dict[str, list[float]]:
    return language_id.train(docs.where(~_held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)))


def least_language_scores(docs: DataFrame, prototypes: dict[str, list[float]]) -> dict[str, list[float]]:
    return language_id.least_scores(docs.where(~_held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)), prototypes)


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", _held_out(LABEL_FOLDS, LABEL_HELD_OUT).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, quality.score(F.col("text"), quality_model(docs, _table(spark, folder, "labels"))), GOOD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, disguised words included."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_held_out(LABEL_FOLDS, LABEL_HELD_OUT))
    return _scored(docs, toxicity.score(F.col("text"), toxicity.train(docs, labels)), TOXIC)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vp_tree.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", _held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"), language_id.predict(F.col("text"), language_prototypes(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document into pieces, and the text
    that each decodes to."""
    model = tokenizer_file("piece_bpe_32k.model")
    choices = {"n_best": 2, "remembered": 500_000}
    return sentencepiece_nbest.decode(sentencepiece_nbest.encode(_table(spark, folder, "documents"), model, **choices), model, **choices)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes of every document."""
    return mixing.mix(_table(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one's ids
    begin, how many there are and their checksum."""
    docs = _table(spark, folder, "documents")
    files = f"{work_dir(spark, 'tokens')}/ids"
    token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), files)
    return token_files.with_checksums(token_files.read_tokens(spark, files))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether they exceed the context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
