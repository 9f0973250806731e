"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns the documents for the
next one, which reads them from storage. All but the last keep the columns of
``documents``, whatever further ones there are.

Decisions hold for rows, so ids may be null or repeated. Documents without text
fail the quality rules. Should a later stage meet some, they are near duplicates
of nothing, hold no secret, add nothing to the mix, and have no tokens. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.byte_bpe import encode_documents
from logweave.llm.mixing import mix_sources
from logweave.llm.ngram_join import ngram_groups
from logweave.llm.quality import keep_good, train_quality_model
from logweave.llm.queries import tokenizer_file
from logweave.llm.secret_scan import redact, scan_secrets
from logweave.llm.storage import stored, unused_name
from logweave.sources.tables import read_table

def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, written with a number for each row, and that column's name: a doc_id may be null or stand in several rows."""
    row = unused_name(docs, "row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group whose sets of five-word shingles are alike to 80 % or more."""
    rows, row = numbered(docs)
    groups = ngram_groups(rows.select(F.col(row).alias("doc_id"), "text"), size=5, percent=80).withColumnRenamed("doc_id", row)
    named = stored(groups.select(row, "component_id").join(rows.select(row, "doc_id"), row), "groups")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row))
    others = stored(named.join(first, row, "left_anti").select(row), "others")
    return rows.join(others, row, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    rows, row = numbered(docs)
    return redact(rows, scan_secrets(rows.select(F.col(row).alias("doc_id"), "text")), key=row).select(*docs.columns)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows, row = numbered(docs)
    times = unused_name(rows, "copies")
    copies = mix_sources(rows, key=row).filter("copies > 0").select(row, F.col("copies").cast("int").alias(times))
    return rows.join(copies, row).withColumn(unused_name(rows, "copy"), F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", repeat_to_weights),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
