"""Text, code and array expressions used across the rate jobs.

All are plain Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, after surrounding spaces are trimmed.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A decimal number such as 41.5, -87, .5 or 1e3.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null or exactly '' (no trimming: ' ' is not blank)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad with '0' to ``width``; a longer code is cut to its first ``width``
    characters (the code list's load rule)."""
    return F.lpad(_col(c), width, "0")


def normalize_code(c: Column | str, width: int = 5) -> Column:
    """Trim, then left-pad with '0' when shorter than ``width``; never cut."""
    t = F.trim(_col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def priced_code(c: Column | str, width: int = 5) -> Column:
    """Billing code of a priced row for code-level reports: null for null or ''
    codes, otherwise :func:`normalize_code`."""
    c = _col(c)
    return F.when(~is_blank(c), normalize_code(c, width))


def strip_hyphens(c: Column | str) -> Column:
    """Remove every '-' (TINs arrive as NN-NNNNNNN or plain digits)."""
    return F.regexp_replace(_col(c), "-", "")


def digits_to_long(c: Column | str) -> Column:
    """Text of digits only (leading zeros allowed) as a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def whole_number(c: Column | str, type_: str = "int") -> Column:
    """Text read as a whole number after trimming spaces, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_))


def decimal_number(c: Column | str) -> Column:
    """Text read as a double when it is a decimal number, else null
    ('N/A', '' and null give null)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def encode_enum(c: Column | str, mapping: dict[str, int], type_: str = "smallint") -> Column:
    """Case-sensitive text to a small integer code; unmapped values give null."""
    c = _col(c)
    out = None
    for text, code in mapping.items():
        out = (F.when(c == F.lit(text), F.lit(code)) if out is None
               else out.when(c == F.lit(text), F.lit(code)))
    return out.cast(type_)


def concat_lenient(*cols: Column | str, sep: str = "") -> Column:
    """SQL CONCAT semantics: a null part counts as ''."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("")) for c in _interleave(cols, sep)])


def _interleave(cols, sep):
    out: list[Column | str] = []
    for i, c in enumerate(cols):
        if i and sep:
            out.append(F.lit(sep))
        out.append(c)
    return out


def person_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space and last name, a null part counting as ''."""
    return concat_lenient(first, last, sep=" ")


def join_words(*cols: Column | str) -> Column:
    """Join with single spaces, skipping nulls but not '' ('' when all null)."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def compact_array(*cols: Column | str) -> Column:
    """Pack columns into an array in order, dropping null and '' elements."""
    return F.filter(F.array(*[_col(c) for c in cols]), lambda x: x.isNotNull() & (x != F.lit("")))


def unwrap_braces(c: Column | str) -> Column:
    """Remove one leading '{' and one trailing '}'."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\{", ""), r"\}$", "")


def split_braced_list(c: Column | str) -> Column:
    """'{A, B}' to ['A', 'B']: unwrap, split at commas, trim, drop empty pieces.
    Null stays null."""
    parts = F.split(unwrap_braces(c), ",")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def fixed6(c: Column | str) -> Column:
    """A double written with exactly six decimals, rounded half away from zero."""
    return _col(c).cast("decimal(38,10)").cast("decimal(24,6)").cast("string")


def geo_point(lon: Column | str, lat: Column | str) -> Column:
    """WGS 84 point as EWKT text, longitude first; null if either is null."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("SRID=4326;POINT("), fixed6(lon), F.lit(" "), fixed6(lat), F.lit(")")))
