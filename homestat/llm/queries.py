"""The operations with production settings over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm import (
    html_text,
    line_dedup,
    mixing,
    near_duplicates,
    nearest_neighbours,
    packing,
    repeated_bytes,
    source_divergence,
    toxicity,
    url_filter,
    vector_duplicates,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), keep_ids=False).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by pairs of words."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=2)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    cut = line_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "text", "removed")


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel | float:
    """The model fitted on labelled documents, without the fifth that is held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(docs, labels)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the model, to measure it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether the model's fit could see its label."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = toxicity.score_toxicity(docs, fitted_toxicity(spark, data_dir))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of every source differs from that of the others in its language."""
    return source_divergence.source_divergences(_table(spark, data_dir, "documents"))


def texts_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without bytes in 100-byte strings that also start earlier."""
    found = repeated_bytes.repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def neighbours_of_a_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to each whose id is divisible by 100, found among all."""
    return nearest_neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every vector within its label."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
