"""Text cleaning and tolerant parsing of all-text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadplan.config import NULL_MARKERS

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(\+00(00)?|Z)?$"

# Day-first text form that some exports use, e.g. "04 Feb 2024 08:56".
DAY_FIRST_FORMAT = "dd MMM yyyy HH:mm"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Stripped text, with the usual null markers turned into real nulls."""
    s = strip(c)
    return F.when(s.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(s)


def parse_double(c: Column) -> Column:
    """Finite decimal number, or null; the cast alone would also take `12.5d`,
    `Infinity` and `NaN`."""
    s = strip(c)
    d = F.when(s.rlike(NUMBER), s.try_cast("double"))
    return F.when(F.abs(d) < float("inf"), d)


def parse_timestamp(c: Column, cleaned: bool = False) -> Column:
    """UTC timestamp from ISO date-times (optional fraction; +00, +0000, Z or no
    offset) or the day-first "04 Feb 2024 08:56" form; anything else is null.
    `cleaned` says the text already went through clean_text."""
    s = c if cleaned else clean_text(c)
    # "+0000" offsets become "+00:00" and minute-only times get ":00" seconds,
    # the shapes the timestamp cast accepts.
    iso_text = F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")
    iso_text = F.regexp_replace(iso_text, r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2})([+-]|Z|$)", "$1:00$2")
    iso = F.when(s.rlike(ISO_DATE_TIME), iso_text.try_cast("timestamp"))
    day_first = F.when(
        s.rlike(r"^\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}$"),
        F.try_to_timestamp(s, F.lit(DAY_FIRST_FORMAT)),
    )
    return F.coalesce(iso, day_first)
