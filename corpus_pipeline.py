"""A corpus prepared for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept; its result is stored and read again as the next one's input.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.llm import decontaminate, near_duplicates, packing, quality, surrogates
from userloom.llm.batches import written
from userloom.llm.queries import SURROGATE_KEY, tokenizer_file
from userloom.session import table_path

# Share of known good documents that the quality threshold may lose.
GOOD_LOST = 0.002


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that rank with the known good ones; labels of other documents are unused."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality.keep_quality(docs, quality.fit_quality(docs, labels), GOOD_LOST)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least ``doc_id`` of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def keep_without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced and ``n_chars`` brought up to date."""
    out = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", keep_without_benchmark),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
