"""Conversations as training windows with a loss mask.

Every turn is written as ``<turn role>``, a line end, its text, ``</turn>`` and
a line end. Control strings inside a text get a backslash after their ``<``,
so that reading back is exact. Running sums of turn tokens cut a conversation
into windows of whole turns within a token budget. Every window begins with
the system turn, later ones repeat the last turns before them as history, and
the loss covers assistant texts that no earlier window has covered.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: What counts as a token for the budget: a word or a single other character.
TOKEN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"
END = "</turn>\n"
SPANS = "array<struct<start:bigint,end:bigint>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """``conv_id, window, text, fresh_from, loss`` from rows of (conv_id, turn, role, text).

    ``loss`` holds the spans of ``text``, in code points, that are trained on;
    what comes before ``fresh_from`` repeats earlier windows. Nothing is cut: a
    turn beyond the budget fills a window alone. Null roles and texts count as
    empty, turns of equal number are ordered by role and text, and repeated
    rows are turns like others. Only a first turn by ``system`` is retained."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + 4)
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn(
        "before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    rows = rows.select("conv_id", F.struct("at", "before", "tokens", "role", escaped(F.col("text")).alias("body")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    first = F.col("turns")[0]
    system = F.when(first["role"] == "system", 1).otherwise(0)
    chats = chats.withColumn("system", system).withColumn("kept", F.when(F.col("system") == 1, first["tokens"]).otherwise(0))

    # Window starts: a turn opens a window when the sum since the last start would exceed the room.
    begin = F.struct(F.array(F.lit(1)).alias("starts"), F.lit(0).cast("bigint").alias("since"), F.lit(window_tokens).cast("bigint").alias("room"))
    later = F.greatest(F.lit(window_tokens - history_tokens) - F.col("kept"), F.lit(1)).cast("bigint")

    def grow(state: Column, t: Column) -> Column:
        full = (t["before"] + t["tokens"] - state["since"] > state["room"]) & (t["at"] > F.element_at(state["starts"], -1)) & (t["at"] > F.col("system") + 1)
        opened = F.struct(F.concat(state["starts"], F.array(t["at"])).alias("starts"), t["before"].alias("since"), later.alias("room"))
        return F.when(full, opened).otherwise(state)

    chats = chats.withColumn("starts", F.aggregate("turns", begin, grow)["starts"])
    windows = chats.select("conv_id", "turns", "system", "starts", F.posexplode("starts").alias("window", "start"))
    stop = F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1)
    since = F.element_at("turns", F.col("start"))["before"]
    past = F.filter(F.slice("turns", F.lit(1), F.col("start") - 1),
                    lambda t: (t["at"] > F.col("system")) & (since - t["before"] <= history_tokens))
    retained = F.slice("turns", F.lit(1), F.when(F.col("start") > 1, F.col("system")).otherwise(0))
    windows = windows.select("conv_id", "window", F.concat(retained, past).alias("old"),
                             F.slice("turns", F.col("start"), stop - F.col("start")).alias("new"))
    head = lambda t: F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n"))
    text = lambda ts: F.array_join(F.transform(ts, lambda t: F.concat(head(t), t["body"], F.lit(END))), "")

    def mask(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(head(t))
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        loss = F.when(t["role"] == "assistant", F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((end + len(END)).alias("at"), loss.alias("loss"))

    windows = windows.withColumn("repeated", text("old"))
    start = F.struct(F.length("repeated").cast("bigint").alias("at"), F.array().cast(SPANS).alias("loss"))
    return windows.select("conv_id", "window", F.concat("repeated", text("new")).alias("text"),
                          F.length("repeated").cast("long").alias("fresh_from"), F.aggregate("new", start, mask)["loss"].alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars``: what formatted windows say, without repeats and escapes.

    ``turns`` holds (role, text) in order, ``loss_text`` everything under the
    loss mask."""
    part = lambda text, start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    loss = F.array_join(F.transform("loss", lambda s: unescaped(part(F.col("text"), s["start"], s["end"]))), "")
    fresh = part(F.col("text"), F.col("fresh_from"), F.length("text"))
    rows = windows.select("conv_id", F.struct("window", fresh.alias("fresh"), loss.alias("loss"), F.length("text").alias("n")).alias("w"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    marked = F.split(F.array_join(F.col("w.fresh"), ""), END, -1)

    def turn(text: Column) -> Column:
        role = F.url_decode(F.regexp_extract(text, r"^<turn ([^>]*)>\n", 1))
        return F.struct(role.alias("role"), unescaped(F.regexp_replace(text, r"^<turn [^>]*>\n", "")).alias("text"))

    total = F.aggregate("w", F.lit(0).cast("bigint"), lambda n, w: n + w["n"])
    return chats.select("conv_id", F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn).alias("turns"),
                        F.array_join(F.col("w.loss"), "").alias("loss_text"), total.alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and returns counts and digests of what reads back."""
    back = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
