"""The corpus operators applied to whole tables: functions of (spark, folder) that return a DataFrame.

``folder`` holds one Parquet table per name.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm import licenses, lines, mixing, packing, pages, quality, setjoin, simhash, token_files, topk
from vaultflow.llm.common import stored
from vaultflow.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_matches(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return pages.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", _hex(F.col("bits")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    return quality.judged_documents(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and list them as the files hold them."""
    target = scratch_location(spark, "token-files")
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), target)
    return token_files.read_documents(files, target)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, its source's size and target, and its positions in training.

    Documents come in the order in which training first meets them, and those that it leaves out at the end.
    """
    rows = stored(mixing.repeats(mixing.stored_sizes(_table(spark, folder, "documents"))), "mix")
    met = mixing.training_order(rows).where("copy = 0").drop("copy", "position")
    every = met.union(mixing.with_positions(rows.where("copies = 0")))
    return every.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents")).select("doc.doc_id", "text", "cut_lines")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one of each is kept."""
    return setjoin.similar_documents(_table(spark, folder, "documents"))
