"""The operators of this package over a folder of tables (documents, labels, embeddings, pages).

Each function takes (spark, tables_dir) and returns one row for each document,
vector or page, or one for each answer of a search. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.byte_bpe import encode_documents
from logweave.llm.centroid_clusters import cluster_vectors
from logweave.llm.language_id import identify_languages, train_language_model
from logweave.llm.main_text import main_texts
from logweave.llm.mixing import mix_sources
from logweave.llm.ngram_join import ngram_groups
from logweave.llm.quality import quality_rules, train_quality_model
from logweave.llm.secret_scan import KINDS, scan_secrets
from logweave.llm.token_counts import count_tokens
from logweave.llm.token_files import through_token_files
from logweave.llm.toxicity import score_toxicity, train_toxicity_model
from logweave.llm.vector_search import nearest_vectors
from logweave.sources.tables import read_table

END_OF_DOCUMENT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a unigram model."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, as kind:start:end."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(name))).cast("bigint")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"), "base_sha256",
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",").alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four of five folds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity_model(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is worth keeping."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "confident")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, from token files written for all documents."""
    ids = through_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word 4-grams."""
    return ngram_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_texts(read_table(spark, tables_dir, "pages"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the vectors with 64 components."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=40, size=64, rounds=5, seed=2)
