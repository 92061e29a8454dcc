"""Column expressions that clean the text cells of campaign and correction files.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", the default missing-value markers of the
# pandas CSV reader: the empty string and these exact tokens.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The values the sex column of the contact table accepts.
SEX_VALUES = ("Masculino", "Femenino", "Default")

# Accepted date layouts, with the groups that hold year, month, day and time:
# yyyy-MM-dd, alone or with HH:mm:ss after a space or T, and M/d/yyyy.
_ISO_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"
_US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

_WHOLE_RE = r"\A([+-]?[0-9]+)(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the cell is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def null_if_in(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The cell, or null when it is a missing-value token (compared exactly)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_blank(c: Column | str) -> Column:
    """True for a null or empty contact key."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def strip_literal(c: Column | str, text: str = ",") -> Column:
    """Removes every occurrence of ``text`` without adding anything; null stays null."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def text_or_default(c: Column | str, default: str = "") -> Column:
    """The value as text, or ``default`` when it is null."""
    return F.coalesce(_col(c).cast("string"), F.lit(default))


def is_whole_number(c: Column | str) -> Column:
    """True when the text is an integer that a bigint holds, optionally with a zero fraction ('30.0')."""
    return to_nullable_long(c).isNotNull()


def to_nullable_long(c: Column | str) -> Column:
    """Lossless integer cast: '30' and '30.0' give 30; null and anything else give null."""
    c = _col(c)
    return F.regexp_extract(c, _WHOLE_RE, 1).try_cast("bigint")


def parse_timestamp(c: Column | str) -> Column:
    """The date or time in one of the accepted layouts, as ``timestamp_ntz``; otherwise null.

    Impossible dates such as 2024-02-30 give null. The value is built from its
    parts, so the session's time zone plays no role.
    """
    c = _col(c)

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(c, pattern, group).try_cast("int")

    clock = [F.coalesce(part(_ISO_DATE, i), F.lit(0)) for i in (4, 5, 6)]
    midnight = [F.lit(0)] * 3
    return F.coalesce(
        F.try_make_timestamp_ntz(*(part(_ISO_DATE, i) for i in (1, 2, 3)), *clock),
        F.try_make_timestamp_ntz(*(part(_US_DATE, i) for i in (3, 1, 2)), *midnight))


def is_bad_date(c: Column | str) -> Column:
    """True when the cell holds a value that is not a real date in the accepted layouts."""
    return ~is_missing(c) & parse_timestamp(c).isNull()


def clamp_enum(c: Column | str, allowed: Sequence[str] = SEX_VALUES,
               default: str = "Default") -> Column:
    """The value when it is exactly one of ``allowed``, else ``default`` (null included)."""
    c = _col(c)
    return F.when(c.isin(*allowed), c).otherwise(F.lit(default))


def ascii_digits(c: Column | str) -> Column:
    """Only the ASCII digits 0-9 of the text, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


_USER_ID = r"\A([0-9]+)(\.0+)?\z"


def is_user_id(c: Column | str) -> Column:
    """True for a user id typed by hand: spaces aside, ASCII digits with an optional zero
    fraction ('12.0'), of any length."""
    return F.coalesce(F.trim(_col(c)).rlike(_USER_ID), F.lit(False))


def parse_user_id(c: Column | str) -> Column:
    """The typed user id as a number ('12.0' is 12); null if it is none or larger than any bigint."""
    return F.regexp_extract(F.trim(_col(c)), _USER_ID, 1).try_cast("bigint")


# Characters Unicode treats as white space (what Python's str.strip removes):
# ASCII white space, the information separators 0x1C-0x1F, NEL, no-break
# space, Ogham space mark, the en/em spaces 0x2000-0x200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def strip_space(c: Column | str) -> Column:
    """The text without leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_space(c: Column | str) -> Column:
    """The text with every run of Unicode white space made one space."""
    return F.regexp_replace(_col(c), f"{WHITESPACE}+", " ")
