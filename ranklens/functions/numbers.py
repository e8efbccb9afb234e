"""Numeric cleansing of exported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else; \A and \z anchor the whole text,
# so a trailing newline does not pass.
DIGITS_ONLY = r"\A[0-9]+\z"

# Reciprocal ranks are summed in units of 1e-12, rounded half away from zero,
# so that sums are exact integers.
RECIPROCAL_SCALE = 10**12


def valid_playcount(c: Column | str) -> Column:
    """The play count as a bigint when the text is only ASCII digits and fits a
    signed 64-bit integer ('007' gives 7); NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint")).cast("bigint")


def reciprocal_rank_units(rank: str) -> Column:
    """round_half_up(1 / rank, 12) times 1e12 as an exact bigint, for the rank
    column named ``rank``.

    NULL for a NULL or zero rank.  For |r| >= 1 the rounded value of
    1e12 / |r| is (2e12 + |r|) div (2|r|) in integer arithmetic; the sign
    follows the rank."""
    mag = f"abs(CAST(`{rank}` AS BIGINT))"
    return F.expr(
        f"CASE WHEN `{rank}` IS NULL OR `{rank}` = 0 THEN CAST(NULL AS BIGINT) "
        f"ELSE CAST(signum(`{rank}`) AS BIGINT) * (({2 * RECIPROCAL_SCALE} + {mag}) div (2 * {mag})) END"
    )
