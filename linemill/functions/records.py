"""Functions over comma-separated person records ``name,age,sex,score``.

Records are split on every comma with no quoting and no trimming; fields
after the fourth are ignored.  Integers are parsed strictly: an optional
sign and ASCII digits only, within the 32-bit signed range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ","

# An optional sign followed by ASCII digits; \A and \z anchor the whole value
# (a plain $ would also accept a trailing line feed).
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Default age band edges: band 0 below 20, band 1 from 20 to 50 inclusive,
# band 2 above 50.
BAND_STARTS = (20, 51)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on every separator, keeping empty and trailing fields.

    An empty line gives one empty field, so joining the fields with the
    separator always gives back the line.
    """
    pattern = "\\Q" + sep + "\\E"
    return F.split(_col(line), pattern, -1)


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position`` of a split array; null when the record is shorter."""
    return F.get(fields, position - 1)


def separator_count(line: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """Number of separators in the line (fields minus one), without splitting."""
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))


def field_of(line: Column | str, position: int, sep: str = FIELD_SEPARATOR) -> Column:
    """Field at 1-based ``position`` read in place, null when the line is shorter.

    Two ``substring_index`` calls cut the field out of the line without
    building an array of all fields, which keeps per-row parsing cheap.
    """
    c = _col(line)
    value = F.substring_index(F.substring_index(c, sep, position), sep, -1)
    return F.when(separator_count(c, sep) >= position - 1, value)


def strict_int(text: Column | str, kind: str = "int") -> Column:
    """Parse a 32-bit integer strictly, null for anything else; 64-bit if ``kind`` is ``bigint``.

    ``'+5'`` gives 5 and ``'007'`` gives 7; ``' 5'``, ``'1.5'``, ``''``,
    non-ASCII digits and values out of range give null.  The pattern is
    checked before ``try_cast`` because Spark's cast would trim blanks.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast(kind))


def age_band(age: Column | str, starts: tuple[int, ...] = BAND_STARTS) -> Column:
    """Band number of an age: 0 below ``starts[0]``, k below ``starts[k]``, ...

    With the default edges: under 20 -> 0, 20..50 -> 1, over 50 -> 2;
    negative ages fall in band 0 and a null age has a null band.
    """
    a = _col(age)
    expr = None
    for i, start in enumerate(starts):
        expr = F.when(a < start, F.lit(i)) if expr is None else expr.when(a < start, F.lit(i))
    expr = expr.when(a.isNotNull(), F.lit(len(starts)))
    return expr.cast("int")


def format_report(name: Column | str, age: Column | str, sex: Column | str,
                  score: Column | str) -> Column:
    """``<name>,age-<age>,sex-<sex>,score-<score>`` with plain decimal integers.

    Name and sex are copied exactly; a null field raises instead of
    printing ``null`` or silently dropping the field.
    """
    parts = [_col(name), _col(age), _col(sex), _col(score)]
    any_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull() | parts[3].isNull()
    text = F.concat(
        parts[0], F.lit(",age-"), parts[1].cast("string"),
        F.lit(",sex-"), parts[2], F.lit(",score-"), parts[3].cast("string"),
    )
    return F.when(any_null, F.raise_error(F.lit("report field is null"))).otherwise(text)
