"""What several operators of this subpackage share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigil.session import new_work_dir

#: Upper-case ASCII letters to lower case; every other byte stays.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared work folder and read it back.

    This cuts the lineage and computes the rows once, whatever reads them later.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches bounded in bytes, as some texts are very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    while name.lower() in (c.lower() for c in df.columns):
        name = "_" + name
    return name
