"""Text cleaning for landed files: missing tokens, number parsing, id padding, year labels.

All functions return Spark Columns built from native expressions, so they stay inside
whole-stage code generation. None of them raises on bad input: unparsable text becomes NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens the state files use for "not reported" (suppressed or absent cells).
MISSING_TOKENS = ("*", "-", "--", "")

# WA report cards add two more spelled-out markers for cells that are not reported.
WA_MISSING_TOKENS = MISSING_TOKENS + ("N<10", "No Students")

# First number in a string: optional minus, digits with thousands commas, optional decimals.
_NUMBER_PATTERN = r"-?[0-9][0-9,]*\.?[0-9]*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """First number in the text as a double; thousands commas are ignored; NULL when none.

    '1,234.5%' -> 1234.5, '<5%' -> 5.0, 'Grade 03' -> 3.0, 'All Grades' -> NULL.
    """
    raw = F.regexp_extract(_col(c), _NUMBER_PATTERN, 0)
    # Text without a number leaves '', which casts to NULL. Naming `raw` once has it searched once a row.
    return F.replace(raw, F.lit(","), F.lit("")).try_cast("double")


def parse_int(c: str | Column) -> Column:
    """First number in the text as an int (e.g. grade labels)."""
    return parse_number(c).cast("int")


def pad_id(c: str | Column, width: int | Column) -> Column:
    """Left zero-pad an id to `width` characters; longer ids are never cut."""
    c = _col(c)
    w = width if isinstance(width, Column) else F.lit(width)
    return F.when(F.length(c) >= w, c).otherwise(F.lpad(c, w, "0"))


# Zero-padded width of a school id per state, as used by the national directory.
STATE_ID_WIDTH = {"CA": 7, "OR": 20, "WA": 4}


def state_id_width(state: str | Column) -> Column:
    """Padding width of a school id for its state (NULL for other states)."""
    state = _col(state)
    expr = None
    for st, w in STATE_ID_WIDTH.items():
        expr = (F.when(state == st, F.lit(w)) if expr is None else expr.when(state == st, F.lit(w)))
    return expr


def pad_school_id(school_id: str | Column, state: str | Column) -> Column:
    """Pad a school id to its state's width (ids of other states pass unchanged)."""
    school_id = _col(school_id)
    w = state_id_width(state)
    return F.when(w.isNull(), school_id).otherwise(pad_id(school_id, w))


def year_label_from_spring(spring_year: str | Column) -> Column:
    """School-year label from the spring year: 2016 -> '1516'. NULL when not a number."""
    y = _col(spring_year).try_cast("int")
    prev = F.lpad(F.pmod(y - 1, F.lit(100)).cast("string"), 2, "0")
    cur = F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0")
    return F.when(y.isNull(), F.lit(None).cast("string")).otherwise(F.concat(prev, cur))


def ca_file_year(source_file: str | Column) -> Column:
    """The four digits after 'results_ca' in a CA file path ('' when absent -> NULL)."""
    y = F.regexp_extract(_col(source_file), r"results_ca(\d{4})", 1)
    return F.when(y == "", F.lit(None).cast("string")).otherwise(y)


def ca_year_label(source_file: str | Column) -> Column:
    """School-year label of a CA file: results_ca2016_... -> '1516'."""
    return year_label_from_spring(ca_file_year(source_file))


def span_year_label(text: str | Column) -> Column:
    """School-year label from a 'YYYY-YY' span anywhere in the text: '2016-17' -> '1617'."""
    m = r"(\d{4})-(\d{2})"
    first = F.regexp_extract(_col(text), m, 1)
    second = F.regexp_extract(_col(text), m, 2)
    return F.when(first == "", F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(first, 3, 2), second)
    )


def or_file_year(source_file: str | Column) -> Column:
    """The four digits before '.xlsx' in an OR workbook name (already a school-year label)."""
    y = F.regexp_extract(_col(source_file), r"(\d{4})\.xlsx", 1)
    return F.when(y == "", F.lit(None).cast("string")).otherwise(y)


def or_file_content(source_file: str | Column) -> Column:
    """Subject of an OR workbook from its name: '_ela_' -> 'ELA', otherwise 'Math'."""
    return F.when(_col(source_file).contains("_ela_"), F.lit("ELA")).otherwise(F.lit("Math"))


def directory_year_label(survey_year: str | Column) -> Column:
    """Directory survey year with every '20' and '-' removed: '2014-2015' -> '1415'."""
    return F.regexp_replace(_col(survey_year), "20|-", "")


def split_part_or_null(c: str | Column, sep: str, part: int) -> Column:
    """1-based part of a split; NULL (not an error, not '') when the part is missing."""
    return F.get(F.split(_col(c), re.escape(sep)), part - 1)


def snake_name(name: str) -> str:
    """Normalise a column name to snake case: 'Percent Level 1' -> 'percent_level_1'."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"
