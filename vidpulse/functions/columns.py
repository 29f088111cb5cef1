"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time

def epoch_seconds(ts: ColumnOrName, tz: str | None = None) -> Column:
    """Seconds since the epoch of ``ts`` as wall time in zone ``tz`` (UTC if None).

    Computed from the instant, so the result does not depend on the session zone.
    """
    t = _col(ts)
    if tz is not None and tz.upper() != "UTC":
        t = F.from_utc_timestamp(t, tz)
    return F.unix_seconds(t)


def hour_of_day(ts: ColumnOrName, tz: str | None = None) -> Column:
    """Hour 0-23 of ``ts`` in zone ``tz`` (UTC if None)."""
    return F.pmod(F.floor(epoch_seconds(ts, tz) / F.lit(3600)), F.lit(24)).cast("int")


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def hour_label(hour: ColumnOrName) -> Column:
    """``'HH:00 - HH:00'`` for an hour and the next one; 23 gives ``'23:00 - 00:00'``."""
    h = _col(hour)
    return F.format_string("%02d:00 - %02d:00", h, F.pmod(h + F.lit(1), F.lit(24)))


def format_utc(ts: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """``ts`` rendered in UTC with ``pattern`` (session zone must be UTC; see session.prepare)."""
    return F.date_format(_col(ts), pattern)


# ---------------------------------------------------------------- payload values

# Decimal integer text: optional sign, ASCII digits only (no spaces, no fraction).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def coerce_counter(text: ColumnOrName) -> Column:
    """A counter as sent by the API (text, or a JSON number as its digits) to BIGINT.

    Missing, malformed or out-of-range values give 0, never null.
    """
    t = _col(text)
    return F.coalesce(F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")), F.lit(0).cast("bigint"))


# ISO-8601 duration, first match anywhere in the text: days, optional T, hours,
# minutes, seconds; each part is ASCII digits followed by its letter.
DURATION_PATTERN = r"P(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"


def duration_seconds(text: ColumnOrName) -> Column:
    """Whole seconds of an ISO-8601 duration; no match gives 0 (``P1W``, ``PT1.5S`` give 0).

    A duration beyond the INT range gives 0 as well.
    """
    t = F.coalesce(_col(text), F.lit(""))

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(t, DURATION_PATTERN, i).try_cast("bigint"), F.lit(0))

    total = part(4)
    for i, seconds in ((1, 86400), (2, 3600), (3, 60)):
        total = F.try_add(total, F.try_multiply(part(i), F.lit(seconds)))
    return F.coalesce(total.try_cast("int"), F.lit(0))


# RFC 3339 date-time: date, 'T', time, optional fraction, then Z or a numeric offset.
RFC3339_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|([+-])([0-9]{2}):([0-5][0-9]))\z"
)


def rfc3339_timestamp(text: ColumnOrName) -> Column:
    """RFC 3339 text to a timestamp instant; date-only, invalid or other text gives null.

    The offset is subtracted here, as Spark's own cast knows only those in use on Earth.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, RFC3339_PATTERN, i)

    local = F.concat(part(1), F.lit("Z")).try_cast("timestamp")
    minutes = F.coalesce(part(3).try_cast("bigint") * 60 + part(4).try_cast("bigint"), F.lit(0))
    ahead = F.when(part(2) == "-", -minutes).otherwise(minutes)
    return F.when(t.rlike(RFC3339_PATTERN), F.timestamp_micros(F.unix_micros(local) - ahead * 60_000_000))


def pick_thumbnail(high: ColumnOrName, default: ColumnOrName) -> Column:
    """The high URL if non-empty, else the default URL if non-empty, else ``''``."""
    return F.coalesce(F.nullif(_col(high), F.lit("")), F.nullif(_col(default), F.lit("")), F.lit(""))


def tags_to_json(tags: ColumnOrName) -> Column:
    """Tag list to compact JSON text (``["a","b"]``); a null list gives the text ``null``."""
    return F.coalesce(F.to_json(_col(tags)), F.lit("null"))


def json_to_tags(text: ColumnOrName) -> Column:
    """JSON text back to a tag list; the text ``null`` gives a null list."""
    return F.from_json(_col(text), "array<string>")


# ---------------------------------------------------------------- display labels

# Units of the compact count labels, by power of ten.
COUNT_UNITS = [(3, "K"), (6, "M"), (9, "B"), (12, "T")]


def compact_count(n: ColumnOrName) -> Column:
    """Compact count: below 1000 the integer, else K/M/B/T to one decimal.

    Rounding is half away from zero on the exact decimal value, a trailing
    ``.0`` is dropped and a value that rounds to 1000 moves to the next unit,
    so 999 -> 999, 1000 -> 1K, 1250 -> 1.3K, 999999 -> 1M. Null reads as 0.
    """
    v = F.coalesce(_col(n), F.lit(0)).cast("bigint")
    exact = v.cast("decimal(38,0)")

    def scaled(power: int) -> Column:
        # rounded while still an integer: the quotient alone would be rounded twice
        return (F.round(exact, 1 - power) / F.lit(10**power).cast("decimal(38,0)")).cast("decimal(20,1)")

    def text(d: Column, unit: str) -> Column:
        whole = d == F.floor(d)
        num = F.when(whole, F.floor(d).cast("bigint").cast("string")).otherwise(d.cast("string"))
        return F.concat(num, F.lit(unit))

    label = v.cast("string")
    # Wrap from the smallest unit up, so the largest unit's test is checked first.
    for i in range(len(COUNT_UNITS)):
        power, unit = COUNT_UNITS[i]
        here = scaled(power)
        if i + 1 < len(COUNT_UNITS):
            nxt_power, nxt_unit = COUNT_UNITS[i + 1]
            chosen = F.when(F.abs(here) >= 1000, text(scaled(nxt_power), nxt_unit)).otherwise(text(here, unit))
        else:
            chosen = text(here, unit)
        label = F.when(F.abs(v) >= F.lit(10**power), chosen).otherwise(label)
    return label


def duration_label(seconds: ColumnOrName) -> Column:
    """``MM:SS`` with at least two minute digits and no upper bound; null gives ``00:00``."""
    s = F.coalesce(_col(seconds), F.lit(0)).cast("bigint")
    return F.format_string("%02d:%02d", F.floor(s / F.lit(60)).cast("bigint"), F.pmod(s, F.lit(60)))


def fixed_decimals(x: ColumnOrName, places: int) -> Column:
    """``x`` rounded half up to ``places`` decimals, always showing them."""
    return F.format_string(f"%.{places}f", F.round(_col(x).cast("double"), places))


# ---------------------------------------------------------------- search patterns

def like_pattern(q: ColumnOrName) -> Column:
    """A search text as a LIKE pattern matching any text that contains it.

    ``%`` and ``_`` stay wildcards and ``\\%``, ``\\_``, ``\\\\`` stay escaped. A
    backslash before any other character only makes that character literal, so
    it is dropped (Spark rejects it); a lone trailing backslash becomes a
    literal backslash. The result is wrapped in ``%`` on both sides.
    """
    t = F.regexp_replace(_col(q), r"(\\[\\%_])|\\(.)", "$1$2")
    lone_tail = t.rlike(r"(?s)^(?:[^\\]|\\.)*\\$")
    body = F.when(lone_tail, F.concat(t, F.lit("\\"))).otherwise(t)
    return F.concat(F.lit("%"), body, F.lit("%"))


# An unescaped % or _ (preceded by an even number of backslashes).
WILDCARD = r"(?s)(^|[^\\])(\\\\)*[%_]"


def like_literal(q: ColumnOrName) -> Column:
    """The literal text a search means when it has no wildcard, else null.

    Escapes are resolved (a backslash makes the next character literal), so
    the match can be a plain substring test instead of a pattern match.
    """
    t = _col(q)
    return F.when(~t.rlike(WILDCARD), F.regexp_replace(t, r"(?s)\\(.)", "$1"))


def ilike_column(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Case-insensitive LIKE of ``text`` against a per-row ``pattern`` column."""
    return F.ilike(_col(text), _col(pattern))


# ---------------------------------------------------------------- references

def classify_ref(raw: ColumnOrName) -> tuple[Column, Column]:
    """Normalize a channel reference: returns (ref, ref_type).

    Trimmed of spaces; a leading ``@`` is a handle; a leading ``UC`` with at
    least 20 bytes is a channel id; anything else is a handle with ``@`` added.
    """
    s = F.btrim(_col(raw), F.lit(" "))
    is_handle = s.startswith("@")
    is_id = (~is_handle) & s.startswith("UC") & (F.octet_length(s) >= 20)
    ref = F.when(is_handle | is_id, s).otherwise(F.concat(F.lit("@"), s))
    ref_type = F.when(is_id, F.lit("id")).otherwise(F.lit("handle"))
    return ref, ref_type


def concat_text(value: ColumnOrName, suffix: str) -> Column:
    """``value`` followed by the literal ``suffix``."""
    return F.concat(_col(value), F.lit(suffix))


def clean_tags(tags: str) -> Column:
    """The different tags of a video, without regard to case and outer spaces."""
    return F.array_distinct(F.transform(tags, lambda x: F.lower(F.btrim(x, F.lit(" ")))))
