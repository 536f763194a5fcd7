"""From raw documents to packed training sequences.

``run(spark, root)`` passes the ``documents`` table through ``STAGES``. Each
stage takes ``(spark, docs, root)``; its result is written to the session's
shared folder and read back, so a stage never runs twice and a lost executor
costs a re-read. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import decontamination, languages, packing, personal_data, simhash
from matchlens.llm.frames import landed
from matchlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without letters.

    The languages are learnt from the documents that have one; a missing
    ``lang`` is filled in. Without any labelled document all pass.
    """
    model = languages.train(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = languages.identify(rows, model).where(F.col("lang_pred") != languages.UNDETERMINED)
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return known.select(filled.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share ten or more words in a row with a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and update ``n_chars``."""
    redacted = personal_data.redact(docs, personal_data.find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    return packing.training_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, root), f"corpus-{name}")
    return docs
