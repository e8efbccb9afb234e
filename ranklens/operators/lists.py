"""Operators over list prefixes and over the sets of items users list.

Per-user work is a grouped aggregate (``max(when(rank == i, item))`` per
slot), so a user with very many rows is combined map-side.  Pairs and trios
come from self-joins of the distinct (user, item) rows on the user: each
user contributes the combinations of its own items, the join output streams
straight into a partial aggregate on the combination, and a hot user's
partition is split by AQE's skew handling rather than built as one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.operators.ranking import ranked_top_k
from ranklens.session import ensure_checkpoint_dir


def prefix_slots(facts: DataFrame, item: str, depth: int, user: str = "user_id", rank: str = "rank",
                 prefix: str = "slot_") -> DataFrame:
    """Per user (NULL users forming one user), slot i = the largest item at
    rank i, NULL when none; only rows with rank <= depth take part."""
    rows = facts.where(F.col(rank) <= depth)
    return rows.groupBy(user).agg(
        *[F.max(F.when(F.col(rank) == i, F.col(item))).alias(f"{prefix}{i}") for i in range(1, depth + 1)]
    )


def shared_prefixes(
    facts: DataFrame,
    item: str,
    depth: int = 3,
    k: int = 10,
    min_users: int = 2,
    drop_null_items: bool = False,
    user: str = "user_id",
    rank: str = "rank",
) -> DataFrame:
    """The most common ordered top-``depth`` lists shared by ``min_users`` or
    more users, with ``ranking_triple`` = 1 + kept lists with more users.

    Slots are named ``{item}_1`` .. ``{item}_{depth}``; NULL slots group
    together.  ``drop_null_items`` removes rows without an item first, so a
    user with no identified item in the prefix is not counted."""
    rows = facts.where(F.col(item).isNotNull()) if drop_null_items else facts
    slots = [f"{item}_{i}" for i in range(1, depth + 1)]
    per_user = prefix_slots(rows, item, depth, user, rank, prefix=f"{item}_")
    groups = per_user.groupBy(*slots).agg(F.count(F.lit(1)).alias("total_users"))
    kept = groups.where(F.col("total_users") >= min_users)
    order = [F.desc("total_users")] + [F.asc_nulls_last(s) for s in slots]
    top = ranked_top_k(kept, order, [F.desc("total_users")], k, rank_col="ranking_triple")
    return top.select(*slots, "total_users", "ranking_triple")


def uniform_prefix_users(facts: DataFrame, item: str, depth: int = 5, user: str = "user_id",
                         rank: str = "rank") -> DataFrame:
    """Per item, users whose rows at rank <= depth (items non-NULL) are exactly
    ``depth`` rows, all of that one item.  Repeated rows count."""
    rows = facts.where(F.col(item).isNotNull() & (F.col(rank) <= depth))
    per_user = rows.groupBy(user).agg(
        F.count(F.lit(1)).alias("_n"), F.min(item).alias("_lo"), F.max(item).alias("_hi")
    )
    loyal = per_user.where((F.col("_n") == depth) & (F.col("_lo") == F.col("_hi")))
    return loyal.groupBy(F.col("_lo").alias(item)).agg(F.count(F.lit(1)).alias("loyal_user_count"))


def same_item_at_top_two(facts: DataFrame, item: str, user: str = "user_id", rank: str = "rank",
                         equal: bool = True) -> DataFrame:
    """Users per (slot 1, slot 2) item pair; slots as in :func:`prefix_slots`
    with NULL items filling no slot.  ``equal=True`` keeps only users whose two
    slots hold the same item."""
    slots = prefix_slots(facts.where(F.col(item).isNotNull()), item, 2, user, rank)
    both = slots.where(F.col("slot_1").isNotNull() & F.col("slot_2").isNotNull())
    if equal:
        both = both.where(F.col("slot_1") == F.col("slot_2"))
    return both.groupBy(
        F.col("slot_1").alias("id_artist_position_1"), F.col("slot_2").alias("id_artist_position_2")
    ).agg(F.count(F.lit(1)).alias("users"))


def baskets(facts: DataFrame, item: str, user: str = "user_id") -> DataFrame:
    """Distinct (user, item) rows with both non-NULL: each user's item set."""
    return (
        facts.where(F.col(user).isNotNull() & F.col(item).isNotNull())
        .select(F.col(user).alias("_u"), F.col(item).alias("_i"))
        .distinct()
    )


def combination_counts(basket_rows: DataFrame, size: int) -> DataFrame:
    """Users per unordered combination of ``size`` distinct items, items in
    ascending code-point order as ``item_1`` .. ``item_size``.

    ``basket_rows`` holds distinct (_u, _i) rows, so each user counts once per
    combination and the count of rows is the number of distinct users."""
    parts = [basket_rows.select("_u", F.col("_i").alias("item_1"))]
    joined = parts[0]
    for n in range(2, size + 1):
        nxt = basket_rows.select(F.col("_u").alias("_v"), F.col("_i").alias(f"item_{n}"))
        joined = joined.join(nxt, (joined["_u"] == nxt["_v"]) & (joined[f"item_{n - 1}"] < nxt[f"item_{n}"])).drop("_v")
    cols = [f"item_{n}" for n in range(1, size + 1)]
    return joined.groupBy(*cols).agg(F.count(F.lit(1)).alias("total_users"))


def top_combinations(basket_rows: DataFrame, size: int, k: int, names: list[str]) -> DataFrame:
    """The first ``k`` combinations by users (descending), then items
    ascending, with ranking = 1 + combinations with more users."""
    counts = combination_counts(basket_rows, size)
    cols = [f"item_{n}" for n in range(1, size + 1)]
    order = [F.desc("total_users")] + [F.asc(c) for c in cols]
    top = ranked_top_k(counts, order, [F.desc("total_users")], k)
    return top.select("ranking", *[F.col(c).alias(n) for c, n in zip(cols, names)], "total_users")


def top_pairs(basket_rows: DataFrame, k: int = 50, names: tuple[str, str] = ("artist_1", "artist_2"),
              candidates: int | None = 200) -> DataFrame:
    """The ``k`` unordered item pairs shared by the most users, exactly."""
    return top_combinations_exact(basket_rows, 2, k, list(names), candidates)


def top_combinations_exact(basket_rows: DataFrame, size: int, k: int, names: list[str],
                           candidates: int | None = 200) -> DataFrame:
    """The ``k`` unordered combinations shared by the most users, exactly,
    counting as few combinations as the data allows.

    A combination's users never exceed any of its items' users.  The
    combinations among the ``candidates`` items with the most users are
    counted first, on small integer codes that keep the items' order (a
    table of at most C(candidates, size) rows, checkpointed to the shared
    folder); the k-th largest of those counts, L, is a lower bound of the
    true k-th count, so only items with at least L users can be in the
    answer.  When all such items are among the candidates the first count
    already is the answer; otherwise the count is repeated over exactly those
    items.  Either way the result equals counting every combination."""
    if candidates is None:
        return top_combinations(basket_rows, size, k, names)
    item_users = basket_rows.groupBy("_i").agg(F.count(F.lit(1)).alias("_users"))
    leaders = item_users.orderBy(F.desc("_users"), F.asc("_i")).limit(candidates)
    codes = order_codes(leaders.select("_i"))
    coded_rows = basket_rows.join(F.broadcast(codes), "_i").select("_u", F.col("_code").alias("_i"))
    ensure_checkpoint_dir(basket_rows.sparkSession)
    probe = combination_counts(coded_rows, size).checkpoint()
    kth = probe.orderBy(F.desc("total_users")).limit(k).agg(
        F.count(F.lit(1)).alias("n"), F.min("total_users").alias("m")).first()
    bound = kth["m"] if kth["n"] >= k else 1
    # Users of the best item left out of the candidates (0 when none is).
    outside = item_users.join(F.broadcast(leaders.select("_i")), "_i", "left_anti").agg(F.max("_users")).first()[0] or 0
    if outside >= bound:
        eligible = item_users.where(F.col("_users") >= bound).select("_i")
        return top_combinations(basket_rows.join(eligible, "_i", "left_semi"), size, k, names)
    cols = [f"item_{n}" for n in range(1, size + 1)]
    order = [F.desc("total_users")] + [F.asc(c) for c in cols]
    top = ranked_top_k(probe, order, [F.desc("total_users")], k)
    for c in cols:
        decode = F.broadcast(codes.select(F.col("_code").alias(c), F.col("_i").alias(f"_{c}")))
        top = top.join(decode, c)
    return top.select("ranking", *[F.col(f"_{c}").alias(n) for c, n in zip(cols, names)], "total_users")


def order_codes(items: DataFrame, item: str = "_i", code: str = "_code") -> DataFrame:
    """Integer codes 1..n for a small table of distinct items, in the items'
    own order, so comparing codes compares the items.  Only for tables with a
    known small bound (a top-n cut): the numbering window has no partition."""
    return items.select(item, F.row_number().over(Window.orderBy(item)).alias(code))


def restrict_to_top_items(basket_rows: DataFrame, item_rows: DataFrame, item: str, n: int) -> DataFrame:
    """Keep basket rows whose item is among the ``n`` items with the most rows
    in ``item_rows`` (ties at the cut by item ascending).  The candidate list
    has at most n rows and is broadcast."""
    counts = item_rows.groupBy(item).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.orderBy(F.desc("_rows"), F.asc(item)).limit(n).select(F.col(item).alias("_i"))
    return basket_rows.join(F.broadcast(top), "_i", "left_semi")

