"""Frequencies, summary statistics, cumulative heads and percentile tails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, key: str, name: str = "count", where=None) -> DataFrame:
    """Rows per non-NULL key (map-side combined, so hot keys are cheap)."""
    rows = df.where(F.col(key).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def summary_stats(df: DataFrame, value: str, median: str = "exact") -> DataFrame:
    """One row: average, median and sample standard deviation of ``value``.

    ``median='exact'`` is the middle value, or the mean of the two middle
    values; ``'discrete'`` is the smallest observed value with at least half
    of the values at or below it.  Both aggregate a value->count map, which
    is merged across partitions and holds one entry per distinct value."""
    if median == "exact":
        med = F.median(value)
    elif median == "discrete":
        med = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    else:
        raise ValueError(median)
    return df.agg(
        F.avg(value).cast("double").alias("average"),
        med.cast("double").alias("median"),
        F.stddev_samp(value).cast("double").alias("standard_deviation"),
    )


def cumulative_head(freq: DataFrame, key: str, measure: str, cutoff: float = 0.8, out: str = "mentions_percentage") -> DataFrame:
    """Keys whose cumulative share of the measure stays within ``cutoff``.

    A key's cumulative share counts every key whose measure is greater than
    or equal to its own, so tied keys share it and a tie group is wholly in
    or out.  The running sum runs over the histogram of measure values (at
    most sqrt(2N) rows for a total N), not over the keys, and the head of the
    histogram is broadcast back to the keys."""
    hist = freq.groupBy(measure).agg(F.count(F.lit(1)).alias("_keys"))
    running = Window.orderBy(F.desc(measure)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        measure,
        F.sum(F.col(measure) * F.col("_keys")).over(running).alias("_cum"),
        F.sum(F.col(measure) * F.col("_keys")).over(Window.partitionBy()).alias("_total"),
    )
    head = cum.where(F.col("_cum") / F.col("_total") <= cutoff).select(
        measure, (F.col("_cum") / F.col("_total") * 100).cast("double").alias(out)
    )
    return freq.join(F.broadcast(head), measure, "inner").select(key, out)


def discrete_percentiles(df: DataFrame, value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row with, per name, the smallest observed value v such that at least
    a fraction q of the values are <= v (NULL when there are no values)."""
    return df.agg(
        *[
            F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{value}`)").alias(name)
            for name, q in quantiles.items()
        ]
    )


def tail_count(df: DataFrame, value: str, low: float = 0.01, high: float = 0.99, name: str = "outlier_count") -> DataFrame:
    """Rows whose value is at or below the ``low`` discrete percentile or at or
    above the ``high`` one; bounds inclusive, 0 for no rows."""
    bounds = discrete_percentiles(df, value, {"_lo": low, "_hi": high})
    flagged = df.crossJoin(F.broadcast(bounds)).where(
        (F.col(value) <= F.col("_lo")) | (F.col(value) >= F.col("_hi"))
    )
    return flagged.agg(F.count(F.lit(1)).alias(name))
