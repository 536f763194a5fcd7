"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from .frames import landed, numbered


def _chance(round_: int) -> Column:
    """A repeatable number from 0 to 1 for each row and round."""
    return F.pmod(F.xxhash64("_row", F.lit(round_)), F.lit(1_000_003)) / 1_000_003


def _quotas(wishes: dict[tuple[int, int], int], held: list[int], limit: float) -> dict[tuple[int, int], float]:
    """Share of the rows that may move, for each pair of shards.

    As many rows may go from one shard to another as want to come back, and
    the room that a shard has below ``limit`` is open to the rest.
    """
    swaps = {(i, j): min(n, wishes.get((j, i), 0)) for (i, j), n in wishes.items()}
    waiting: dict[int, int] = {}
    for (i, j), n in wishes.items():
        waiting[j] = waiting.get(j, 0) + n - swaps[i, j]
    shares = {}
    for (i, j), n in wishes.items():
        room = max(0.0, limit - held[j])
        shares[i, j] = (swaps[i, j] + (n - swaps[i, j]) * min(1.0, room / max(1, waiting[j]))) / n
    return shares


def _lookup(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _first_shards(links: DataFrame, total: int, shards: int) -> DataFrame:
    """Where linked rows start: ``shard``, and ``settled`` for rows of a value too large for one shard.

    Each such value gets as many neighbouring shards as its rows fill, and
    all other linked rows start in the room that is left. A row with several
    such values goes by the largest. There are fewer than ``shards`` of them
    for each link column, so the driver can deal out the room.
    """
    size = max(1, total) / shards
    largest = links.groupBy("_row").agg(F.max(F.struct("_n", "link")).alias("_most"))
    large = F.col("_most._n") > size
    counts = largest.where(large).groupBy("_most.link").count().orderBy(F.desc("count"), "link").collect()
    begin, width, taken = [], [], 0
    for link, n in counts:
        own = large & (F.col("_most.link.of") == link["of"]) & (F.col("_most.link.value") == link["value"])
        begin.append(F.when(own, taken))
        width.append(F.when(own, n))
        taken += n
    place = F.coalesce(*begin, F.lit(taken)) + _chance(-1) * F.coalesce(*width, F.lit(total - taken))
    shard = F.least(F.floor(place / size), F.lit(shards - 1)).cast("int")
    return largest.select("_row", shard.alias("shard"), large.alias("settled"))


def shard_by_links(
    documents: DataFrame, link_cols: list[str], shards: int = 40, rounds: int = 8
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps) to every row.

    Rows with an equal value in one of ``link_cols`` are linked; null links
    nothing. A value with more rows than a shard holds gets as many shards as
    it needs, and its rows stay there. Other rows start in a shard drawn at
    random. In each round every value names the shard that has most of its
    rows, and a linked row wants to go where the value with most rows there is. Quotas decide how many rows may
    go from one shard to another, so that the linked rows of a shard stay within
    an even share of all rows. Rounds work on counts for each value and shard, never
    on pairs of rows.

    At the end shard sizes are made even: they differ by one row at most. Rows
    without links fill the gaps first. Values of the input in columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    rows = landed(
        documents.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "rows-to-shard"
    )
    start = F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int")
    values = [F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("of"), F.xxhash64(c).alias("value"))) for i, c in enumerate(link_cols)]
    links = rows.select("_row", F.explode(F.array_compact(F.array(*values))).alias("link"))
    several = links.groupBy("link").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = landed(join_per_key(links, several, ["link"]), "links")
    total = rows.count()
    placed = landed(_first_shards(links, total, shards), "placed")
    for round_ in range(rounds):
        here = links.join(placed, "_row")
        leading = (
            here.groupBy("link", "shard")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("link")
            .agg(F.max(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("lead"))
        )
        wanted = (
            join_per_key(here, leading, ["link"])
            .groupBy("_row", "shard", "settled")
            .agg(F.max("lead").getField("shard").alias("wish"))
            .withColumn("wish", F.when(F.col("settled"), F.col("shard")).otherwise(F.col("wish")))
        )
        wanted = landed(wanted, "wishes")
        counts = {(r["shard"], r["wish"]): r["count"] for r in wanted.groupBy("shard", "wish").count().collect()}
        held = [0] * shards
        for (shard, _), n in counts.items():
            held[shard] += n
        wishes = {pair: n for pair, n in counts.items() if pair[0] != pair[1]}
        if not wishes:
            break
        shares = _quotas(wishes, held, total / shards)
        table = _lookup([float(shares.get((i, j), 0)) for i in range(shards) for j in range(shards)], F.col("shard") * shards + F.col("wish"))
        placed = landed(
            wanted.select(
                "_row", F.when(_chance(round_) < table, F.col("wish")).otherwise(F.col("shard")).alias("shard"), "settled"
            ),
            "placed",
        )
    group = links.groupBy("_row").agg(F.min("link").alias("_group"))
    return _evened(
        rows.join(placed.drop("settled").join(group, "_row"), "_row", "left").withColumn("shard", F.coalesce("shard", start)), shards
    )


def _evened(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard, and move the last ones of full shards into the gaps of others."""
    numbered_rows = numbered(placed, "shard", [F.col("_group").asc_nulls_last(), F.col("_row")], "slot")
    held = [0] * shards
    for shard, n in numbered_rows.groupBy("shard").agg(F.max("slot") + 1).collect():
        held[shard] = n
    even = [sum(held) // shards + (s < sum(held) % shards) for s in range(shards)]
    over, gaps, given, taken = [], [], 0, 0
    for s in range(shards):
        over.append(given)
        gaps.append(taken)
        given += max(0, held[s] - even[s])
        taken += max(0, even[s] - held[s])
    surplus = F.col("slot") - _lookup(even, F.col("shard"))
    place = _lookup(over, F.col("shard")) + surplus
    # The gap that a surplus row fills is in the last shard whose gaps start at or before it.
    open_shards = [s for s in range(shards) if even[s] > held[s]] or [0]
    starts = F.array(*[F.lit(gaps[s]) for s in open_shards])
    to = _lookup(open_shards, F.size(F.filter(starts, lambda x: x <= F.col("_place"))) - 1)
    moved = F.col("_place").isNotNull()
    return (
        numbered_rows.withColumn("_place", F.when(surplus >= 0, place))
        .withColumn("_to", F.when(moved, to))
        .withColumn("slot", F.when(moved, _lookup(held, F.col("_to")) + F.col("_place") - _lookup(gaps, F.col("_to"))).otherwise(F.col("slot")))
        .withColumn("shard", F.when(moved, F.col("_to")).otherwise(F.col("shard")).cast("int"))
        .drop("_place", "_to", "_row", "_group")
    )


def shard_documents(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard a text table so that documents with equal texts stay together.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``
    (0 for a null text), ``shard`` and ``slot``; shard sizes differ by one row
    at most. A null text counts as empty. Texts are read once and never shuffled.
    """
    text = F.col(text_col)
    narrow = documents.select(
        F.col(id_col),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_hash"),
    ).withColumn("_same", F.struct("_hash", "text_crc32", "size"))
    return shard_by_links(narrow, ["_same"], shards).drop("_same", "_hash")
