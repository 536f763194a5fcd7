"""Parsing landed match documents and flattening them into participant rows.

Each document is parsed once with ``from_json``. Participant elements are
parsed as maps of raw JSON values, which keeps a key that is present with a
JSON null apart from a key that is absent: the flattening stops at the
first element lacking a required key, while a null value becomes NULL.
All of it is array and map expressions evaluated inside the row, so a
document never leaves its task and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import HISTORY_DOCUMENT, MATCH_DOCUMENT, PARTICIPANT_FIELDS

REQUIRED_KEYS = [key for key, _, _ in PARTICIPANT_FIELDS]

JSON_SPACE = " \t\r\n"


def whole_object(body: Column | str = "body") -> Column:
    """The text if it is one JSON object with nothing but white space around it, else NULL.

    Spark's JSON functions ignore what follows the first value. Inside
    brackets, anything else makes the text invalid or a longer array.
    """
    c = F.col(body) if isinstance(body, str) else body
    bare = F.trim(c, F.lit(JSON_SPACE))
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.when(bare.startswith("{") & bare.endswith("}") & alone, c)


def string_array(body: Column | str = "body") -> Column:
    """The strings of a text that is one JSON array of strings, else NULL."""
    c = F.col(body) if isinstance(body, str) else body
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), c, F.lit("}")))) == 1
    kind = F.schema_of_variant(F.try_parse_json(c))
    found = F.from_json(c, HISTORY_DOCUMENT)
    return F.when(alone & kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(found, lambda x: x.isNull()), found)


def parse_match(body: Column | str = "body") -> Column:
    """The parsed document, or NULL if the text is not one JSON object."""
    return F.from_json(whole_object(body), MATCH_DOCUMENT)


def is_object(body: str = "body") -> Column:
    """Whether the text is one JSON object."""
    return whole_object(body).isNotNull()


def _elements_one_by_one(body: str) -> Column:
    """Participant elements read each on its own; what is no object becomes NULL."""
    elements = F.try_variant_get(F.try_parse_json(body), "$.info.participants", "array<variant>")
    return F.transform(
        elements,
        lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.try_variant_get(e, "$", "map<string,string>")),
    )


def with_document(pages: DataFrame, body: str = "body", doc: str = "doc") -> DataFrame:
    """Add the parsed document as a struct column.

    A participant that is no JSON object leaves the whole array NULL in the
    typed parse. Only such documents are read a second time, element by
    element, so that the participants before it are kept.
    """
    parsed = pages.withColumn(doc, parse_match(body))
    lost = F.col(f"{doc}.info").isNotNull() & F.col(f"{doc}.info.participants").isNull()
    mended = F.col(doc).withField("info.participants", _elements_one_by_one(body))
    return parsed.withColumn(doc, F.when(lost, mended).otherwise(F.col(doc)))


def is_usable(doc: str = "doc") -> Column:
    """The document parsed, and has ``info`` and ``metadata.matchId``."""
    return F.col(f"{doc}.info").isNotNull() & F.col(f"{doc}.metadata.matchId").isNotNull()


def _missing_keys(element: Column) -> Column:
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    return F.coalesce(F.array_except(required, F.map_keys(element)), required)


def complete_prefix_length(parts: Column) -> Column:
    """Number of leading elements that carry every required key."""
    bad = F.transform(parts, lambda e: F.size(_missing_keys(e)) > 0)
    first_bad = F.array_position(bad, True)
    return F.when(first_bad == 0, F.size(parts)).otherwise(first_bad - 1).cast("int")


def first_missing_key(parts: Column) -> Column:
    """First absent required key of the first incomplete element, or NULL."""
    missing = F.filter(F.transform(parts, _missing_keys), lambda m: F.size(m) > 0)
    return F.try_element_at(F.try_element_at(missing, F.lit(1)), F.lit(1))


def participant_value(element: Column, key: str, dtype) -> Column:
    raw = element.getItem(key)
    if dtype.typeName() == "string":
        return raw
    return raw.try_cast(dtype)


PARTICIPANT_COLUMNS = [
    (key, name, dtype) for key, name, dtype in PARTICIPANT_FIELDS
]

# Extra element fields some reports read, with their column names and types.
EXTRA_FIELDS = {
    "team_id": ("teamId", "bigint"),
    "team_position": ("teamPosition", "string"),
}


def flatten(
    docs: DataFrame,
    doc: str = "doc",
    keep: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
    with_position: bool = False,
) -> DataFrame:
    """One row per participant element of each usable document.

    ``docs`` carries a parsed document column. Elements are taken in order
    up to the first one lacking a required key. ``keep`` names input columns
    carried to each row, ``extra`` names fields of ``EXTRA_FIELDS`` and
    ``with_position`` adds the 0-based element position ``pos``.
    """
    parts = F.col(f"{doc}.info.participants")
    # Unusable documents explode a NULL array and so give no rows; a filter
    # here would be pushed below the parse and parse every body twice.
    prefix = F.when(is_usable(doc), F.slice(parts, 1, complete_prefix_length(parts)))
    exploded = docs.select(
        *keep,
        F.col(f"{doc}.metadata.matchId").alias("match_id"),
        F.posexplode(prefix).alias("pos", "_e"),
    )
    e = F.col("_e")
    cols = [F.col(k) for k in keep] + [F.col("match_id")]
    cols += [
        participant_value(e, key, dtype).alias(name)
        for key, name, dtype in PARTICIPANT_COLUMNS
        if name != "match_id"
    ]
    for name in extra:
        key, dtype = EXTRA_FIELDS[name]
        value = e.getItem(key)
        cols.append((value if dtype == "string" else value.try_cast(dtype)).alias(name))
    if with_position:
        cols.append(F.col("pos"))
    return exploded.select(*cols)


def header(doc: str = "doc") -> list[Column]:
    """The five match header columns of a parsed document."""
    return [
        F.col(f"{doc}.metadata.matchId").alias("match_id"),
        F.col(f"{doc}.info.gameMode").alias("game_mode"),
        F.col(f"{doc}.info.gameVersion").alias("game_version"),
        F.col(f"{doc}.info.gameDuration").alias("game_duration"),
        F.col(f"{doc}.info.gameStartTimestamp").alias("game_start_ts"),
    ]


def reject_reason(doc: str = "doc", body: str = "body") -> Column:
    """Why a document gives fewer rows than it has participants, or NULL.

    ``unparsable`` when the body is not a JSON object, then ``missing info``,
    ``missing matchId``, else ``missing <key>`` naming the first absent
    participant key.
    """
    parsed = is_object(body)
    parts = F.col(f"{doc}.info.participants")
    missing = first_missing_key(parts)
    return (
        F.when(~parsed, F.lit("unparsable"))
        .when(F.col(f"{doc}.info").isNull(), F.lit("missing info"))
        .when(F.col(f"{doc}.metadata.matchId").isNull(), F.lit("missing matchId"))
        .when(missing.isNotNull(), F.concat(F.lit("missing "), missing))
    )
