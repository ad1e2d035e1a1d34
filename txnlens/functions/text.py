"""Text helpers: header normalisation and readable feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Normalise a delivered column header: trim, lower case, spaces to ``_``, drop ``(`` and ``)``.

    ``' Amount (INR) '`` becomes ``amount_inr``.  Literal replacements, no regular expression.
    """
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalize_name_col(name: Column) -> Column:
    """Column form of :func:`normalize_name`, for headers held in data."""
    return F.replace(
        F.replace(F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_")), F.lit("("), F.lit("")),
        F.lit(")"),
        F.lit(""),
    )


def short_label(name: Column, length: int) -> Column:
    """The first letters of a name, for narrow chart axes: three for months, four for states."""
    return F.substring(name, 1, length)


def normalize_columns(df):
    """Rename every column of a DataFrame with :func:`normalize_name`; colliding names are an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)
