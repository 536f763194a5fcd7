"""How the word use of sources differs within a language, in exact whole numbers."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import landed, numbered
from .runs import letter_runs
from .transducer import Transducer, build_transducer
from .words import by_size

SCALE_STEPS = 3  # shares are counted in parts of 1,000 to the power of this
SMOOTHING = 5
#: Terms in one transducer, which takes some 20 MB at most.
PART_TERMS = 500_000
#: Terms that one task compares between all sources of a language.
BLOCK_TERMS = 1_024


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of some texts, and for each occurrence the number of its term and of its text."""
    runs = letter_runs(texts)
    coded = runs.strings.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), runs.text_of


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language a term occurs."""
    for batch in by_size(batches, "text", 16 << 20):
        terms, term, text = _terms(batch["text"])
        langs = batch["lang"].dictionary_encode()
        width = np.int64(max(len(terms), 1))
        text, term = np.divmod(np.unique(text * width + term), width)
        pair, n = np.unique(langs.indices.to_numpy()[text] * width + term, return_counts=True)
        lang, term = np.divmod(pair, width)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), terms.take(pa.array(term)), pa.array(n)], names=["lang", "term", "n"]
        )


def kept_terms(texts: DataFrame, least_documents: int = 30) -> DataFrame:
    """``lang`` and ``term`` for the terms in at least so many documents of a language."""
    ship_package(texts.sparkSession)
    counted = texts.select("lang", "text").mapInArrow(_count_documents, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term")


def _build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, terms in zip(batch["part"].to_pylist(), batch["terms"]):
            listed = terms.values.field("term").cast(pa.binary()).to_pylist()
            built = build_transducer(listed, terms.values.field("ordinal")[0].as_py())
            yield pa.RecordBatch.from_pydict({"part": [part], "transducer": [pickle.dumps(built)]})


def build_vocabulary(ordered: DataFrame) -> DataFrame:
    """Transducers of at most ``PART_TERMS`` terms each; ``ordered`` has ``term`` and its ``ordinal`` from 0."""
    ship_package(ordered.sparkSession)
    parts = ordered.groupBy(F.floor(F.col("ordinal") / PART_TERMS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "term"))).alias("terms")  # PART_TERMS at most
    )
    return parts.mapInArrow(_build_parts, "part long, transducer binary")


def recount(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of each listed term by language and source: ``lang``, ``source``, ``ordinal``, ``n``.

    The texts stream through one transducer at a time, so a task never holds
    more than one of them; most vocabularies have only one.
    """
    spark = texts.sparkSession
    counted = None
    for part in sorted(r["part"] for r in vocabulary.select("part").collect()):
        built = spark.sparkContext.broadcast(vocabulary.where(F.col("part") == part).first()["transducer"])

        def count(batches: Iterator[pa.RecordBatch], built=built) -> Iterator[pa.RecordBatch]:
            known: Transducer = pickle.loads(built.value)
            for batch in by_size(batches, "text", 16 << 20):
                terms, term, text = _terms(batch["text"])
                data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
                ordinal = known.ordinals(data, np.frombuffer(terms.buffers()[1], np.int32)[: len(terms) + 1].astype(np.int64))
                langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
                group = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
                place = ordinal[term]
                listed = place >= 0
                span = np.int64(place.max(initial=0) + 1)
                pair, n = np.unique(group[text[listed]] * span + place[listed], return_counts=True)
                lang, source = np.divmod(pair // span, len(sources.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), pa.array(pair % span), pa.array(n)],
                    names=["lang", "source", "ordinal", "n"],
                )

        found = texts.mapInArrow(count, "lang string, source string, ordinal long, n long")
        counted = found if counted is None else counted.unionByName(found)
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 5) / total)``, exact for totals up to 9 * 10^15."""
    rest, share = count + SMOOTHING, np.zeros(np.broadcast_shapes(count.shape, np.shape(total)), np.int64)
    for _ in range(SCALE_STEPS):
        rest = rest * 1_000
        share, rest = share * 1_000 + rest // total, rest % total
    return share + 1


def _compare(top: int):
    """Compare the sources of one language over one block of terms."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("source").combine_chunks()  # a pair then comes the same way round from every block
        column = {name: block[name].combine_chunks() for name in ("source", "total", "n_terms", "counts")}
        sources, own, counts = column["source"], column["total"].to_numpy(), column["counts"]
        listed = counts.flatten()
        ordinals, at = np.unique(listed.field("ordinal").to_numpy(), return_inverse=True)
        found = np.zeros((len(sources), len(ordinals)), np.int64)
        found[np.repeat(np.arange(len(sources)), counts.value_lengths().fill_null(0).to_numpy()), at] = listed.field("n").to_numpy()
        smoothing = SMOOTHING * column["n_terms"][0].as_py()
        share = _share(found, (own + smoothing)[:, None])
        whole = _share(found.sum(0), own.sum() + smoothing)
        rows: list[tuple[np.ndarray, ...]] = []
        for i in range(len(sources)):
            rest = np.arange(i + 1, len(sources))
            rows.append((np.full(len(rest), i), rest, np.full(len(rest), -1), np.abs(share[i + 1 :] - share[i]).sum(1)))
            gain = np.where(found[i] > 0, share[i] - whole, 0)
            best = np.argsort(-gain, kind="stable")[:top]
            best = best[gain[best] > 0]
            rows.append((np.full(len(best), i), np.full(len(best), -1), ordinals[best], gain[best]))
        source, other, ordinal, value = map(np.concatenate, zip(*rows))
        return pa.Table.from_pydict(
            {
                "lang": pa.array([block["lang"][0].as_py()] * len(source), pa.string()),
                "source": sources.take(pa.array(source)),
                "other": sources.take(pa.array(other, mask=other < 0)),
                "ordinal": pa.array(ordinal, mask=ordinal < 0),
                "value": value,
            }
        )

    return compare


def source_divergence(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = 30,
    top: int = 50,
) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart.

    Terms are runs of ASCII letters and characters beyond ASCII, with only
    A-Z lower-cased. A language keeps those in at least ``least_documents`` of
    its documents. A term's share in a group of documents is counted in parts
    of 10^9, with 5 added to each count. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    - ``pair``: one row for each other source of the language (``item``), with
      the sum of all differences in share.
    - ``term``: the ``top`` terms that the source has more often than its
      language, with the difference in share.

    Ranks go by value, largest first, then by item in the order of its bytes.
    The ordinals of the vocabulary keep that order, so terms are compared as
    numbers.

    Null texts, languages and sources count as ''. Repeated rows count each
    time. A source without terms has a share in each term all the same. Where
    a language keeps no term, its sources differ by 0. Very long texts are
    read in blocks.
    """
    spark = documents.sparkSession
    texts = documents.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    )
    ship_package(spark)
    kept = landed(kept_terms(texts, least_documents), "kept-terms")
    ordered = landed(
        numbered(kept.select("term").distinct().withColumn("all", F.lit(0)), "all", [F.col("term")], "ordinal").select("term", "ordinal"),
        "ordered-terms",
    )
    places = landed(kept.join(ordered, "term").select("lang", "ordinal"), "kept-ordinals")
    vocabulary = landed(build_vocabulary(ordered), "vocabulary")
    counts = landed(recount(texts, vocabulary).join(places, ["lang", "ordinal"]), "term-counts") if not places.isEmpty() else None
    groups = landed(texts.select("lang", "source").distinct(), "sources")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source != item")
    if counts is None:
        found = spark.createDataFrame([], "lang string, source string, other string, ordinal long, value long")
    else:
        totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
            places.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang"
        )
        block = F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")
        lists = counts.groupBy("lang", "source", block).agg(F.collect_list(F.struct("ordinal", "n")).alias("counts"))
        blocks = places.select("lang", block).distinct().join(totals.na.fill(0, ["total"]), "lang")
        found = landed(
            blocks.join(lists, ["lang", "source", "block"], "left")
            .groupBy("lang", "block")
            .applyInArrow(_compare(top), "lang string, source string, other string, ordinal long, value long"),
            "term-differences",
        )
    apart = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    apart = apart.withColumnRenamed("other", "item").unionByName(
        apart.select("lang", F.col("other").alias("source"), F.col("source").alias("item"), "value")
    )
    group = Window.partitionBy("lang", "source")
    by_pair = pairs.join(apart, ["lang", "source", "item"], "left").na.fill(0, ["value"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value",
        F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank"),
    )
    ranked = found.where("ordinal is not null").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "ordinal")))
    by_term = ranked.where(F.col("rank") <= top).join(ordered, "ordinal").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"
    )
    return by_pair.unionByName(by_term)
