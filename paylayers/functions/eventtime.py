"""Event-time reading: a strict ISO-8601 reader, then an ordered list of fallback patterns.

Every reading is independent of the session time zone: text without a zone is UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylayers.config import DEFAULT_FALLBACK_PATTERNS

# date, then T or one space, hh:mm:ss, optional fraction, optional Z or +hh:mm / +hhmm.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?)?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})\z"
# Spark's patterns read a lower-case z as UTC, which ISO-8601 text doesn't have.
_LOWER_ZONE = r"[\d ]z\z"

# Letters that make a datetime pattern carry its own zone.
_ZONE_LETTERS = set("XxZzOV")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; NULL for any other layout or an impossible date.

    A fraction longer than six digits is truncated, an offset is applied, no zone means UTC and
    a date alone is midnight UTC. The strict pattern guards Spark's own timestamp reading, which
    alone would also accept looser forms (a bare year, a bare time, an hour-only offset); an
    explicit ``Z`` is added where the text has no zone, so the session time zone never applies.
    """
    s = _col(text)
    zoned = (
        F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(_ZONE_SUFFIX), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(_ISO), F.try_to_timestamp(zoned))


def _has_zone(pattern: str) -> bool:
    in_quote = False
    for ch in pattern:
        if ch == "'":
            in_quote = not in_quote
        elif not in_quote and ch in _ZONE_LETTERS:
            return True
    return False


def parse_with_pattern(text: Column | str, pattern: str) -> Column:
    """Read the whole text with a datetime pattern; zone-less patterns read the text as UTC."""
    s = _col(text)
    if _has_zone(pattern):
        return F.when(~s.rlike(_LOWER_ZONE), F.try_to_timestamp(s, F.lit(pattern)))
    return F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit(pattern + " XXX"))


def event_time(
    text: Column | str,
    fallback_patterns: Sequence[str] = DEFAULT_FALLBACK_PATTERNS,
) -> Column:
    """The ISO reading if it succeeds, else the first fallback pattern that reads the text.

    Fallbacks see the text with ``T`` replaced by a space. With the default patterns the result
    equals the ISO reading on every input.
    """
    s = _col(text)
    spaced = F.regexp_replace(s, "T", " ")
    readings = [parse_iso_instant(s)] + [parse_with_pattern(spaced, p) for p in fallback_patterns]
    return F.coalesce(*readings) if len(readings) > 1 else readings[0]
