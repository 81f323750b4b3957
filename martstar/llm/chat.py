"""Format conversations as training windows of bounded length, and read them back.

Every turn becomes ``### role: text</turn>`` and a line break. Control strings
inside roles and texts are broken up by backslashes, which reading takes out
again, so any text survives the round trip.

Running sums of the turns' lengths (in words) cut a conversation into windows
at turn borders. Every turn is new in exactly one window. A window also repeats
the opening system turn and the last turns before it, up to ``history`` words.
Repeated turns are context: the loss covers new assistant turns only. As long
as no turn is longer than a third of the budget, no window exceeds it; a longer
turn stays whole.

Null roles and texts count as empty. Turns of equal number are ordered by role
and text. A conversation without rows has no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Break up control strings so that neither ``##`` nor ``</turn>`` is left."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    marks = F.regexp_replace(plain, "#(?=#)", r"#\\")
    return F.replace(marks, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, ``text``, ``n_context`` (repeated turns at its start)
    and ``loss`` (first character, from 0, and length of each stretch to be learned)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    rows = turns.select(
        "conv_id", F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text")).alias("at"),
        (role == "system").alias("system"), (role == "assistant").alias("target"), head.alias("head"),
        escape(text).alias("body"), (F.regexp_count(text, F.lit(r"\S+")) + 3).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy("at")
    whole = Window.partitionBy("conv_id")
    opening = F.col("system") & (F.col("place") == 1)
    placed = (rows.withColumn("place", F.row_number().over(in_order))
              .withColumn("before", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
              .withColumn("fixed", F.max(F.when(opening, F.col("words")).otherwise(0)).over(whole))
              .withColumn("longest", F.max("words").over(whole)))
    room = F.greatest(F.lit(budget - history) - F.col("fixed") - F.least("longest", F.lit(budget // 3)), F.lit(budget // 8))
    own = F.floor(F.col("before") / F.col("room"))
    last = F.max("own").over(whole)
    # A turn is context of the windows that begin at most ``history`` words after its start.
    until = F.when(opening, F.col("last")).otherwise(
        F.least("last", F.floor((F.col("before") + F.least(F.lit(history), F.col("room") - 1)) / F.col("room"))))
    shown = (placed.withColumn("room", room).withColumn("own", own).withColumn("last", last)
             .select("*", F.explode(F.sequence("own", until)).alias("window")))
    turn = F.struct("place", (F.col("window") != F.col("own")).alias("context"), "target", "head", "body")
    grouped = (shown.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .where(F.exists("turns", lambda turn: ~turn["context"])))
    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(TURN_END))
    starts = F.transform("turns", lambda t, at: F.aggregate(
        F.slice(F.col("lengths"), F.lit(1), at), F.lit(0), lambda total, value: total + value))
    loss = F.transform(
        F.filter(F.arrays_zip(F.col("turns").alias("turn"), F.col("starts").alias("start")),
                 lambda x: x["turn"]["target"] & ~x["turn"]["context"]),
        lambda x: F.struct((x["start"] + F.length(x["turn"]["head"])).alias("start"),
                           F.length(x["turn"]["body"]).alias("length")))
    return grouped.withColumn("lengths", lengths).withColumn("starts", starts).select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
        .alias("text"), F.size(F.filter("turns", lambda t: t["context"])).alias("n_context"), loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Rebuild each conversation from its windows alone: ``turns`` (role and text, in order),
    ``learned`` (all text under the loss mask) and ``formatted_chars``."""
    pieces = F.slice(F.split(F.col("text"), TURN_END), F.col("n_context") + 1, F.size(F.split(F.col("text"), TURN_END)))
    header = r"(?s)^### ((?:[^:\\]|\\.)*): (.*)$"
    turns = F.transform(F.filter(pieces, lambda piece: piece != ""), lambda piece: F.struct(
        unescape(F.regexp_extract(piece, header, 1)).alias("role"),
        unescape(F.regexp_extract(piece, header, 2)).alias("text")))
    learned = F.array_join(F.transform("loss", lambda part: unescape(
        F.substring(F.col("text"), part["start"] + 1, part["length"]))), "")
    parts = windows.select("conv_id", F.struct(
        "window", turns.alias("turns"), learned.alias("learned"), F.length("text").cast("long").alias("chars")).alias("part"))
    return parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.learned", "").alias("learned"),
        F.aggregate("parts.chars", F.lit(0).cast("long"), lambda total, value: total + value).alias("formatted_chars"))


def round_trip_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and digest what they hold."""
    back = read_windows(format_windows(turns))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
