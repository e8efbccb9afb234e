"""Artists that stand in the lists under several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ranklens.plans.warehouse import Warehouse


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Full Unicode case folding, then canonical composition."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.casefold()), na_action="ignore")


def plain_form(name: str) -> F.Column:
    """The name without differences of letter case, composition and white space."""
    return F.trim(F.regexp_replace(folded(name), r"(?U)\s+", " "))


def artist_alias_map(w: Warehouse) -> DataFrame:
    """Maps every artist id to one id for all spellings of its name.

    Ids whose names have the same plain form are aliases; the one with the
    most listeners stands for all, ties to the smallest id. ``listeners``
    counts the users who list any of them, each once. Names are folded once
    per artist, not per list row."""
    names = w.dim_artist.where(F.col("artist_id").isNotNull()).select("artist_id", plain_form("artist_name").alias("_form"))
    listened = w.fact_artists.where(F.col("artist_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "artist_id", "user_id").distinct()
    own = listened.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_own"))
    counted = names.join(own, "artist_id", "left").withColumn("_own", F.coalesce("_own", F.lit(0)))
    canonical = counted.groupBy("_form").agg(
        F.min(F.struct((-F.col("_own")).alias("most"), F.col("artist_id"))).alias("_best"),
        F.count(F.lit(1)).alias("_spellings"), F.sum("_own").alias("_sum"))
    # Only names with several ids can count a user twice.
    several = names.join(canonical.where("_spellings > 1").select("_form"), "_form")
    joint = listened.join(several, "artist_id").groupBy("_form").agg(F.count_distinct("user_id").alias("_joint"))
    found = canonical.join(joint, "_form", "left").select(
        "_form", F.col("_best.artist_id").alias("canonical_id"), F.coalesce("_joint", "_sum").alias("listeners"))
    return names.join(found, "_form").select("artist_id", "canonical_id", "listeners")
