"""From raw documents to token files: the stages of preparing a training corpus.

Each stage is a function of the session, the documents that the stage before it kept,
and the folder with the other tables. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.contamination import without_contained
from kestrel.llm.mixing import repeated_documents
from kestrel.llm.near_duplicates import one_of_each_group
from kestrel.llm.quality import good_documents
from kestrel.llm.queries import MAX_EPOCHS, MIN_QUALITY, MIX_SHARE, SOURCE_WEIGHTS, tokenizer_file
from kestrel.llm.token_files import token_index, write_token_files
from kestrel.session import work_dir
from kestrel.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"), MIN_QUALITY)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_contained(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target sizes."""
    mixed = repeated_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files and return their index."""
    path = work_dir(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_file(), keep_encoder=False)
    return token_index(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet and read again by the next."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
