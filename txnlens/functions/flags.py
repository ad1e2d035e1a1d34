"""Derived flag, code and label columns of a transaction.

Null handling follows one rule throughout: a comparison with a missing value is false,
so ``is_success`` and ``is_same_bank`` are 0 (never null) when an input is null, and
lookups of unknown labels give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.schema import AGE_GROUPS, AMOUNT_BUCKETS, HIGH_VALUE_THRESHOLD


def is_success(status: Column) -> Column:
    """1 when the status is exactly ``SUCCESS`` (case and spaces significant), else 0."""
    return F.coalesce(status == "SUCCESS", F.lit(False)).cast("int")


def is_failed(status: Column) -> Column:
    """1 when the status is exactly ``FAILED``, else 0 (other spellings, PENDING and null are not failures)."""
    return F.coalesce(status == "FAILED", F.lit(False)).cast("int")


def not_success(status: Column) -> Column:
    """1 unless the status is exactly ``SUCCESS`` (chart semantics: anything else counts as failed)."""
    return 1 - is_success(status)


def is_same_bank(sender: Column, receiver: Column) -> Column:
    """1 when both banks are present and exactly equal, else 0."""
    return F.coalesce(sender == receiver, F.lit(False)).cast("int")


def age_order(age_group: Column) -> Column:
    """Ordinal code 1..5 of an age group label; other labels and null give null."""
    lookup = F.create_map(*[x for i, a in enumerate(AGE_GROUPS) for x in (F.lit(a), F.lit(i + 1))])
    return lookup[age_group]


def amount_bucket(amount: Column) -> Column:
    """Right-closed amount bucket label; amounts outside (0, 100000] and null give null."""
    expr = None
    for label, low, high in AMOUNT_BUCKETS:
        cond = (amount > low) & (amount <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def amount_bucket_order(bucket: Column) -> Column:
    """Position 1..5 of an amount bucket label."""
    lookup = F.create_map(*[x for i, b in enumerate(AMOUNT_BUCKETS) for x in (F.lit(b[0]), F.lit(i + 1))])
    return lookup[bucket]


def value_segment(amount: Column) -> Column:
    """``High Value (>10K)`` above the threshold, else ``Normal (<=10K)`` (null amount is normal)."""
    return F.when(amount > HIGH_VALUE_THRESHOLD, F.lit("High Value (>10K)")).otherwise(F.lit("Normal (<=10K)"))


def corridor_label(sender: Column, receiver: Column) -> Column:
    """``sender to receiver``; a missing side is written as empty text."""
    return F.concat(F.coalesce(sender, F.lit("")), F.lit(" to "), F.coalesce(receiver, F.lit("")))


def clip(value: Column, low, high) -> Column:
    """Clamp a value into [low, high]; null stays null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def safe_ratio_pct(num: Column, den: Column) -> Column:
    """``100 * num / max(den, 1)``: a percentage that is 0, not an error, on empty input."""
    return F.lit(100.0) * num / F.greatest(den, F.lit(1))


def rate_pct(num: Column, den: Column) -> Column:
    """Unrounded ``100 * num / den`` as double, null when den is 0 or null."""
    return F.when(den != 0, F.lit(100.0) * num / den)


def ordinal_position(value: Column, options: list[str], default: int = 0) -> Column:
    """Position (0-based) of ``value`` in ``options``; values not listed (and null) give ``default``."""
    lookup = F.create_map(*[x for i, o in enumerate(options) for x in (F.lit(o), F.lit(i))])
    return F.coalesce(lookup[value], F.lit(default))
