"""Corpus jobs over a dataset root: each takes ``(spark, root)`` and returns one compact row per input row.

The operators behind them return the texts, spans, records and token ids
themselves; the jobs replace these by digests, so that results of two runs
can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    decontamination,
    divergence,
    languages,
    minhash,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    substrings,
    url_filter,
    warc,
)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document without passages of 50 words that an earlier document has."""
    kept = substrings.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document, learnt from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    model = languages.train(documents.where("not held_out"))
    return languages.identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back, payloads that repeat stored once."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards with equally many documents (law ``rows``), equal texts kept together."""
    sharded = sharding.shard_documents(read_table(spark, root, "documents"), shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _places(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data; counts and digest cover the fixed patterns."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_places(fixed), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, ten or more in a row."""
    found = decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept, given its host."""
    judged = quality_rules.apply_quality_rules(read_table(spark, root, "documents"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "host_rate")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for each page's URL."""
    return url_filter.filter_urls(read_table(spark, root, "pages"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document's pieces in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def near_duplicate_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their word shingles, and the one to keep of each."""
    return minhash.near_duplicate_sets(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distance between the sources of each language, and the terms typical of each source."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
