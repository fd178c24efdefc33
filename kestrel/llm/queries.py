"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.contamination import find_contained
from kestrel.llm.main_text import extract_main_text
from kestrel.llm.mixing import mix_sources
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.quality import score_quality
from kestrel.llm.rank_encoding import decode_ids, digests, encode_texts
from kestrel.llm.ranked_search import rank_documents
from kestrel.llm.secret_scan import KNOWN, find_secrets
from kestrel.llm.seen_lines import drop_repeated_lines
from kestrel.llm.token_files import token_index, write_token_files
from kestrel.llm.url_filter import judge_urls
from kestrel.llm.vector_search import top_by_inner_product
from kestrel.session import work_dir
from kestrel.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
MIN_QUALITY = 0.3
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ranks_file() -> str:
    """The multilingual table of byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, by source weight and at most two epochs."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(documents, SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% similar."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and return the index read back from them."""
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_index(spark, path)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document are dropped as repeated elsewhere, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def _joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(name) for name, *_ in KNOWN], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of_kind(kind: int) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in each document that look like credentials, counted by kind of known pattern."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [_count_of_kind(i).alias(f"n_{name}") for i, (name, *_) in enumerate(KNOWN)]
    known = F.filter("secrets", lambda s: s["kind"] < len(KNOWN))
    return found.select("doc_id", *counts, F.sha2(_joined_spans(known), 256).alias("base_sha256"), _joined_spans(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, and whether it is good enough to keep."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_by_inner_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rank_encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids by the multilingual ranks, and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(decode_ids(encode_texts(documents, ranks_file()), ranks_file()))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
