"""From raw documents to packed training sequences.

STAGES are applied in order. Each takes (spark, docs, folder), with the tables of
`folder` for reference data, and returns the documents that go on to the next stage
with the columns they came with; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.llm import decontamination, near_copies, packing, quality_classifier, repeated_text
from decoupling.llm.scratch import written
from decoupling.workspace import growing


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is chosen; a null id matches a null id."""
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(growing(chosen.select("doc_id")), F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_semi").select("row.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that their text and their site make likely to be good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _only(docs, quality_classifier.judged_documents(docs, labels).where("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, as one row even if its id stands in several.

    Documents without an id can't be told apart by it, so of these only equal texts become one row.
    """
    groups = near_copies.near_copy_groups(docs)
    kept = _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    without_id = F.when(F.col("row.doc_id").isNull(), F.xxhash64("row.text"))
    rows = kept.select(F.struct("*").alias("row")).withColumns({"id": F.col("row.doc_id"), "text_key": without_id})
    return rows.dropDuplicates(["id", "text_key"]).select("row.*")


def first_occurrences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that an earlier document has out of the texts; every document stays."""
    cut = repeated_text.without_passages(docs, repeated_text.repeated_passages(docs))
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any passage of the benchmark."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _only(docs, hits.where("n_hit = 0"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of near-equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-copies", one_of_each_group),
    ("repeated passages", first_occurrences),
    ("benchmark decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
