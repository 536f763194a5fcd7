"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values strictly above this are milliseconds, the rest are seconds.
EPOCH_MS_THRESHOLD = 10**12

# Platform prefix of a match id -> display region; anything else is "Other".
REGION_LABELS: dict[str, str] = {
    "EUW1": "Europe",
    "NA1": "North America",
    "JP1": "Japan",
}
OTHER_REGION = "Other"

# Display order of the regions in regional reports.
REGION_ORDER = ["Europe", "North America", "Japan"]

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round to two places, half away from zero, on the scaled double.

    ``F.round(x, 2)`` rounds the decimal expansion of the double, which
    differs from rounding ``x * 100`` for values such as 0.145; the scaled
    form matches the usual SQL-engine behaviour.
    """
    return F.round(_col(c).cast("double") * 100, 0) / 100


def ratio2(num: Column | str, den: Column | str) -> Column:
    """``num / den`` of whole numbers, rounded to two places, exact halves away from zero.

    Works on integers throughout, so 23 / 40 gives 0.58. NULL when ``den`` is
    0 or NULL.
    """
    n, d = _col(num).cast("decimal(28,0)"), _col(den).cast("decimal(24,0)")
    hundredths = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    return F.signum(n) * F.signum(d) * hundredths / 100


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def duration_minutes(seconds: Column | str) -> Column:
    """Seconds to minutes, rounded to two places."""
    return ratio2(seconds, F.lit(60))


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch value in seconds as a double; milliseconds when above 10^12."""
    c = _col(ts)
    return F.when(c > EPOCH_MS_THRESHOLD, c / 1000.0).otherwise(c.cast("double"))


def epoch_to_timestamp(ts: Column | str) -> Column:
    """Decode an epoch value that may be in milliseconds or seconds.

    Values strictly above 10^12 are milliseconds, all others seconds.
    The result is an instant, independent of the session time zone.
    """
    c = _col(ts)
    return F.when(c > EPOCH_MS_THRESHOLD, F.timestamp_millis(c)).otherwise(
        F.timestamp_seconds(c)
    )


def epoch_to_date(ts: Column | str) -> Column:
    """UTC calendar date of an epoch value in milliseconds or seconds.

    Computed from the epoch arithmetic, so the result does not depend on
    the session time zone.
    """
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def platform_prefix(match_id: Column | str) -> Column:
    """Upper-cased text before the first ``_``; the whole id if there is none."""
    return F.upper(F.split_part(_col(match_id), F.lit("_"), F.lit(1)))


def region_label(
    match_id: Column | str, labels: Mapping[str, str] | None = None
) -> Column:
    """Region of a match id from its platform prefix; unknown or NULL is Other."""
    labels = REGION_LABELS if labels is None else labels
    prefix = platform_prefix(match_id)
    expr = None
    for platform, name in labels.items():
        expr = (F.when if expr is None else expr.when)(prefix == platform, name)
    return F.lit(OTHER_REGION) if expr is None else expr.otherwise(OTHER_REGION)


def region_order(region: Column | str) -> Column:
    """Sort position of a region label: Europe, North America, Japan, rest."""
    c = _col(region)
    expr = None
    for i, name in enumerate(REGION_ORDER, start=1):
        expr = (F.when if expr is None else expr.when)(c == name, i)
    return expr.otherwise(len(REGION_ORDER) + 1)


def composite_key(a: Column | str, b: Column | str, sep: str = "|") -> Column:
    """``a || sep || b``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def short_id(c: Column | str, length: int = 12) -> Column:
    """First ``length`` characters plus ``...``; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), F.concat(F.substring(col, 1, length), F.lit("...")))


def bool_to_text(c: Column | str) -> Column:
    """``'true'``, ``'false'`` or NULL."""
    return _col(c).cast("string")


def patch_of(version: Column | str) -> Column:
    """First two dot-separated parts of a game version: 16.7.649.7432 -> 16.7."""
    v = _col(version)
    parts = F.split(v, r"\.", 3)
    return F.when(
        v.isNotNull(),
        F.when(F.size(parts) >= 2, F.concat_ws(".", parts[0], parts[1])).otherwise(v),
    )
