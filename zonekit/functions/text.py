"""String expressions: blank test, white-space stripping and CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a required field may consist of and still count as missing:
# exactly those for which Python's str.isspace() is true (tab to carriage return,
# the file/group/record/unit separators, space, NEL, no-break space, Ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space). Spark's trim() only strips
# ASCII spaces and \s misses the no-break ones, so the class is spelled out.
WHITESPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = rf"\A{WHITESPACE_CLASS}*\z"
# The same characters as a string, for trimming.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def is_blank(c: Column) -> Column:
    """True when the value is NULL, empty or only white space; never NULL."""
    return F.coalesce(c, F.lit("")).rlike(BLANK_PATTERN)


def is_present(c: Column) -> Column:
    """True when the value is neither NULL nor the empty string; never NULL.

    White-space-only values are present: format rules judge them as written.
    """
    return c.isNotNull() & (c != F.lit(""))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (the class above)."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalised_term(c: Column) -> Column:
    """Event term compared without surrounding space or case; inner spacing kept."""
    return F.lower(strip_space(c))


def canonical_code(c: Column) -> Column:
    """Study code without surrounding space, upper-cased."""
    return F.upper(strip_space(c))


def csv_field(c: Column) -> Column:
    """One CSV field: NULL and '' as an empty field, anything else quoted with
    inner quotes doubled, so commas, quotes and line breaks survive."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    )
