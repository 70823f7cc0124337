"""Column-level text transforms used across the study jobs.

Every function takes and returns a ``Column`` built only from native Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that the lab exports use for "no value".
NULL_TOKENS = ("N/A", "", "unavailable")

# The three answers that mean a patient never smoked.
NEVER_SMOKER_ANSWERS = (
    "Never (less than 100 in lifetime)",
    "Never Smoker",
    "Never Smoked",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or null when it is one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def clean_tokens(df: DataFrame, cols: Iterable[str] | None = None,
                 tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turns null tokens into SQL nulls in the given (default: all string) columns."""
    tokens = list(tokens)
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_if_token(c, tokens) for c in cols})


def trim_spaces(c: Column | str) -> Column:
    """Removes leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-cases the first letter of each run of letters and lower-cases the rest.

    ``'non-hodgkin lymphoma (nos)'`` becomes ``'Non-Hodgkin Lymphoma (Nos)'``.
    """
    chars = F.split(F.lower(_col(c)), "")
    out = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, F.greatest(i, F.lit(1))).rlike(r"^\p{L}$"),
            F.upper(ch),
        ).otherwise(ch),
    )
    return F.when(_col(c).isNotNull(), F.array_join(out, ""))


def dose(dosage: Column | str) -> Column:
    """Text before the first comma-space of a dosage, null when there is none."""
    d = _col(dosage)
    return F.when(d.contains(", "), F.substring_index(d, ", ", 1))


def fusion_label(g1: Column | str, g2: Column | str) -> Column:
    """``'A B Fusion'``; a missing gene prints as ``NA``."""
    return F.concat_ws(" ", F.coalesce(_col(g1), F.lit("NA")),
                       F.coalesce(_col(g2), F.lit("NA")), F.lit("Fusion"))


def fusion_frame(in_frame: Column | str) -> Column:
    """``in-frame`` for ``yes``, empty for other values, null for null."""
    c = _col(in_frame)
    return F.when(c == "yes", F.lit("in-frame")).when(c.isNotNull(), F.lit(""))


def strip_chr(c: Column | str, anchored: bool = True) -> Column:
    """Removes a leading ``chr`` (or every ``chr`` when not anchored)."""
    return F.regexp_replace(_col(c), "^chr" if anchored else "chr", "")


def map_number(c: Column | str, key: str) -> Column:
    """A numeric entry of a key/value map written as JSON with single or double quotes.

    A number or a quoted number becomes a double; a missing key, ``None``, a
    non-number or a document that is not a well-formed map gives null.
    """
    entry = r"""("[^"]*"|'[^']*')\s*:\s*("[^"]*"|'[^']*'|[^\s,{}"']+)"""
    well_formed = _col(c).rlike(rf"^\s*\{{\s*({entry}(\s*,\s*{entry})*)?\s*\}}\s*$")
    number = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    value = rf"""["']{key}["']\s*:\s*(?:({number})|"\s*({number})\s*"|'\s*({number})\s*')\s*[,}}]"""
    found = F.concat(*[F.regexp_extract(_col(c), value, k) for k in (1, 2, 3)])
    return F.when(well_formed, found.try_cast("double"))


def is_never_answer(result: Column | str) -> Column:
    """True when an answer is one of the never-smoker answers; null counts as not never."""
    return F.coalesce(_col(result).isin(list(NEVER_SMOKER_ANSWERS)), F.lit(False))
