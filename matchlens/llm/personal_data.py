"""Personal data in texts: fixed patterns, and boosted trees over looser candidates.

Everything runs as column expressions. A text is split at the matches of each
pattern, which gives one short row for each match: how much text lies before
it, the match, and a little context. The texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from .boosted import bounded_sample, fit_trees
from .frames import landed

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and look-behinds only save time: they keep long runs
#: of digits or letters from being tried again from every character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms: written-out at signs, phone numbers without a plus, and numbers that run into others.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
#: What every match of a kind contains. Few texts have such a sign, and it is found far faster than the match.
SIGNS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"[0-9]{2}"}
CONTEXT_WORDS = {
    "email": r"(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|address|server|host",
    "card": r"(?i)card|visa|payment|credit",
    "phone": r"(?i)phone|call|tel|fax|mobile",
}
FEATURES = [
    "kind_no", "length", "digits", "letters", "separators", "checksum", "octets", "at_sign", "plus", "bracket",
    "joined_before", "joined_after", "context",
]


def _digits(text: str | Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _octets(text: str) -> Column:
    """Whether all numbers in the text are at most 255."""
    return F.forall(F.split(text, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _checksum(text: str) -> Column:
    digits = _digits(text)
    return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)


def _valid() -> Column:
    """Whether a match of a fixed pattern in ``hit`` counts."""
    return (
        F.when(F.col("kind") == "ip", _octets("hit"))
        .when(F.col("kind") == "card", _checksum("hit"))
        .when(F.col("kind") == "phone", F.length(_digits("hit")).between(8, 15))
        .otherwise(True)
    )


def _matches(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All matches with their place, and for each document one row of the first kind with a null ``hit``.

    Patterns are tried only on texts that hold the sign of their kind.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))

    def search(kind: str, fixed: bool, pattern: str) -> Column:
        found = F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        )
        nothing = F.array(F.struct(F.lit("").alias("gap"), F.lit(None).cast("string").alias("hit")))
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(fixed).alias("fixed"),
            F.when(F.col(f"_{kind}"), found).when(F.lit(fixed and kind == KINDS[0]), nothing).alias("found"),
        )

    searches = [
        search(kind, fixed, pattern)
        for fixed, patterns in ((True, PATTERNS), (False, CANDIDATES))
        for kind, pattern in patterns.items()
    ]
    rows = (
        documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumns({f"_{kind}": text.rlike(sign) for kind, sign in SIGNS.items()})
        .select("_row", "_id", F.xxhash64("_text").alias("_copy"), F.explode(F.array(*searches)).alias("search"))
        .select("_row", "_id", "_copy", "search.kind", "search.fixed", F.posexplode("search.found").alias("at", "part"))
        .select(
            "_row", "_id", "_copy", "kind", "fixed", "at", F.col("part.hit").alias("hit"),
            F.length("part.gap").alias("gap"),
            F.right("part.gap", F.lit(24)).alias("before"),
            F.left("part.gap", F.lit(1)).alias("_next"),
        )
        .repartition("_row")
    )
    order = Window.partitionBy("_row", "kind", "fixed").orderBy("at")
    so_far = F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(
        "_row", "_id", "_copy", "kind", "fixed", "hit", "before",
        F.lead("_next").over(order).alias("after"),
        (so_far - F.length("hit")).alias("start"),
        so_far.alias("end"),
    )


def _described(candidates: DataFrame) -> DataFrame:
    """Features of the form and the surroundings of each candidate."""
    flags = {
        "checksum": _checksum("hit"),
        "octets": (F.col("kind") == "ip") & _octets("hit"),
        "at_sign": F.col("hit").contains("@"),
        "plus": F.col("hit").startswith("+"),
        "bracket": F.col("hit").contains("("),
        "joined_before": F.col("before").rlike(r"[A-Za-z0-9_]$"),
        "joined_after": F.coalesce(F.col("after"), F.lit("")).rlike(r"^[A-Za-z0-9_]"),
        "context": F.coalesce(
            *[F.when(F.col("kind") == k, F.col("before").rlike(words)) for k, words in CONTEXT_WORDS.items()]
        ),
    }
    letters = F.length(F.regexp_replace("hit", "[^A-Za-z]", ""))
    return candidates.withColumns(
        {
            "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"),
            "length": F.length("hit").cast("double"),
            "digits": F.length(_digits("hit")).cast("double"),
            "letters": letters.cast("double"),
            "separators": (F.length("hit") - letters - F.length(_digits("hit"))).cast("double"),
            **{name: flag.cast("double") for name, flag in flags.items()},
        }
    )


def _examples(candidates: DataFrame) -> DataFrame:
    """Candidates whose form or surroundings tell what they are, with ``label`` 1 for personal data and 0 for others.

    Personal data are candidates that also pass a fixed pattern, the same ones
    rewritten in looser forms ("(at)" for the at sign, no plus, no country
    code), and those that follow a word such as "phone". Others are surely
    wrong: a failed checksum, an IP number over 255, a domain that ends in a
    number, or letters that run into the candidate. A plausible form without
    such a sign may be either, so it is no example.
    """
    whole = F.coalesce(*[F.when(F.col("kind") == k, F.col("hit").rlike(f"^(?:{p})$")) for k, p in PATTERNS.items()])
    wrong = (
        F.col("kind").isin("ip", "card")
        | ((F.col("kind") == "email") & F.col("hit").rlike(r"\.[0-9]+$"))
        | (F.col("joined_before") + F.col("joined_after") > 0)
    )
    label = F.when(whole & _valid(), 1).when(wrong, 0).when(F.col("context") == 1, 1)
    known = _described(candidates).withColumn("label", label).where("label is not null")
    country = r"^\+[0-9]{1,3}[\x20.-]?(?=\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}$)"
    spelt = F.regexp_replace("hit", "@", " (at) ")
    forms = F.array_distinct(F.array("hit", F.regexp_replace(spelt, r"^\+", ""), F.regexp_replace(spelt, country, "")))
    rewritten = F.when(F.col("label") == 1, forms).otherwise(F.array("hit"))
    return _described(known.withColumn("hit", F.explode(rewritten)))


def _selected(candidates: DataFrame, training_rows: int, recall: float) -> DataFrame:
    """Candidates that the trees take for personal data.

    They learn from about ``training_rows`` candidates at most. A quarter of
    all texts is held out, and for each kind the threshold is the score that
    ``recall`` of all personal data known there reach, at least 0.5.
    """
    held_out = F.pmod(F.xxhash64("_row"), F.lit(4)) == 0
    sample = bounded_sample(candidates, "_row", training_rows).where(~held_out)
    score = fit_trees(landed(_examples(sample), "labelled-candidates"), FEATURES)
    reached = {
        r["kind"]: max(0.5, r["low"])
        for r in score(_examples(candidates.where(held_out)).where("label = 1"))
        .groupBy("kind").agg(F.percentile("score", F.lit(1 - recall)).alias("low")).collect()
    }
    limit = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in reached.items()], F.lit(0.5))
    return score(_described(candidates)).where(F.col("score") >= limit)


def find_personal_data(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = 20_000,
    recall: float = 0.95,
) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers in every text.

    Returns one row for each input row: the id, ``text_hash`` (XXH64 of the
    text, to join the spans back) and ``spans``, sorted by kind and start.
    ``start`` and ``end`` count code points, ``end`` is exclusive. ``fixed``
    spans match a fixed pattern, without overlaps within a kind: IP numbers are at most
    255, cards have 16 to 19 digits and a valid checksum, phones 8 to 15
    digits. Other spans are looser candidates that boosted trees accept and
    that overlap no earlier span and no fixed one.

    A null or empty text has no spans. Equal rows each get a row.
    """
    found = landed(_matches(documents, id_col, text_col), "pattern-matches")
    hits = found.where(F.col("hit").isNotNull())
    fixed = hits.where(F.col("fixed") & _valid()).select("_row", "kind", "fixed", "start", "end")
    looser = _selected(hits.where(~F.col("fixed")), training_rows, recall).select("_row", "kind", "fixed", "start", "end")
    in_text = Window.partitionBy("_row").orderBy("start", F.desc("fixed"), F.desc("end"), "kind")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    behind = in_text.rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("fixed"), F.col("start"))).over(behind), F.col("end")) >= F.col("end")
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    spans = (
        fixed.unionByName(looser)
        .withColumn("_free", free)
        .where("fixed or _free")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct(order, "start", "end", "kind", "fixed"))).alias("spans"))
    )
    # Every document has one row without a hit for the first pattern.
    texts = found.where(F.col("hit").isNull() & F.col("fixed") & (F.col("kind") == KINDS[0]))
    return texts.join(spans, "_row", "left").select(
        F.col("_id").alias(id_col),
        F.col("_copy").alias("text_hash"),
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
    )


def redact(documents: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every span of ``find_personal_data`` by its kind in brackets, such as ``[email]``.

    Spans that overlap are replaced together, under the kind of the first.
    Other columns stay as they are; null texts stay null.
    """
    listed = (
        found.where(F.size("spans") > 0)
        .select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_copy"), "spans")
        .dropDuplicates(["_id", "_copy"])
    )
    place = F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("done"))

    def add(built: Column, span: Column) -> Column:
        gap = F.substring("_text", (built["done"] + 1).cast("int"), (span["start"] - built["done"]).cast("int"))
        fresh = F.concat(built["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] >= built["done"], fresh).otherwise(built["text"]).alias("text"),
            F.greatest(built["done"], span["end"]).alias("done"),
        )

    rows = documents.select(
        F.struct(*documents.columns).alias("_row"),
        F.col(id_col).alias("_id"),
        F.col(text_col).alias("_text"),
        F.xxhash64(text_col).alias("_copy"),
    )
    rest = F.substring("_text", (F.col("_built.done") + 1).cast("int"), F.length("_text"))
    redacted = F.when(F.col("spans").isNull(), F.col("_text")).otherwise(F.concat("_built.text", rest))
    return (
        join_per_key(rows, listed, ["_id", "_copy"], "left")
        .withColumn("_built", F.aggregate(F.array_sort(place), nothing, add))
        .select(F.col("_row").withField(text_col, redacted).alias("_row"))
        .select("_row.*")
    )
