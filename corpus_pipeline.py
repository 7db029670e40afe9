"""A training corpus from raw documents: drop poor text, near copies and benchmark leaks, hide people, and pack.

Each stage is a function from (spark, documents, tables folder) to a DataFrame.
All but the last return the columns they were given. Stages that drop rows tell
them apart by a key of their own, as document ids may be null or repeated.
Null and empty texts pass all stages but the first, which scores them like any
other text; the last gives them a closing token each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import rows_with, with_row_keys
from eventlens.llm.decontamination import contamination
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality import KEPT_FROM, labelled_scores
from eventlens.llm.surrogates import replace_entities
from eventlens.session import run_folder, table_path

# Replace it for texts that leave your hands: who has the key can test guesses about whom a surrogate stands for.
SURROGATE_KEY = b"replace this key"


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key per row, and the name of its column, which they don't have yet."""
    name = "_row_key"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return with_row_keys(docs, name), name


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    rows, key = _keyed(docs)
    scores = labelled_scores(spark, rows, sf_dir, key)
    return rows_with(rows, key, scores.where(F.col("score") < KEPT_FROM).select("id"), keep=False).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if all ids are null."""
    rows, key = _keyed(docs)
    groups = near_duplicates(rows, key).select(F.col("id").alias(key), "component")
    first = (groups.join(rows.select(key, "doc_id"), key).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")))
    return rows_with(rows, key, first.select(f"first.{key}")).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    rows, key = _keyed(docs)
    found = contamination(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), key)
    return rows_with(rows, key, found.where("contaminated").select("id"), keep=False).select(*docs.columns)


def hide_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data, and their new lengths if the table has them."""
    hidden = replace_entities(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.char_length("text").cast("long"))
    return hidden.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token sequences of up to 2,048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written, and read by the next."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
