"""Cleaning a text corpus for training, from raw documents to token ids.

``STAGES`` are applied in order to the ``documents`` table; each stage's result is written
and read again before the next. All but the last keep the table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import byte_bpe, decontamination, privacy, quality, simhash
from vigil.llm.common import stored, tokenizer_file
from vigil.sources.tables import read_table


def keep_fit(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.fit_documents(docs, read_table(spark, root, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced in their texts and ``n_chars`` counted anew."""
    clean = privacy.sanitised_documents(docs)
    return clean.selectExpr(*("cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in clean.columns))


def add_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the token ids of their texts (``token_ids``, little-endian unsigned 32-bit integers)."""
    return byte_bpe.Tokenizer(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")).encode(docs)


STAGES = [
    ("quality", keep_fit),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal data", replace_personal_data),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
