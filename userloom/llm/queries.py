"""Each corpus operator applied to a folder of Parquet tables.

Every function takes (spark, folder) and works on the whole table it names.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.llm import (
    alignment,
    decontaminate,
    fingerprints,
    licenses,
    main_text,
    near_duplicates,
    packing,
    quality,
    repeats,
    surrogates,
    token_store,
    tokens,
    url_filter,
)
from userloom.session import scratch_path, table_path


# A fixed key makes runs over test tables repeatable; production runs pass a secret.
SURROGATE_KEY = "repeatable"


# Sections of sites to take or leave; other addresses are judged by their templates.
URL_RULES = ["allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to an ORC token store, with counts and checksums read from it."""
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return tokens.with_checksum(token_store.read_token_store(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 token ids."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), digest=True)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the place and the edits."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"),
                                           _table(spark, folder, "benchmark"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def edited_text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how close they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each license text or notice in the documents, with coverage and place."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    return alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"), digest=True)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take or leave each web page, by its address."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), [url_filter.rule(r) for r in URL_RULES])
