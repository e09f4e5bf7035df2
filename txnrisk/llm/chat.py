"""Conversations as training windows: marked turns, a token budget and a loss mask.

A turn reads `### role`, a line break, its text and `</turn>`. Control strings inside roles and
texts are escaped with a backslash code, so the marks alone tell where turns begin and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
# What is escaped and the code for it; the backslash itself comes first and is read back last.
ESCAPES = (("\\", "\\b"), ("### ", "\\h"), ("</turn>", "\\t"))
NEW_TOKENS, HISTORY_TOKENS = 1024, 256
TURNS_PER_BLOCK = 512


def escape(text: Column, codes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: tuple[tuple[str, str], ...] = (*ESCAPES, ("\n", "\\n"))) -> Column:
    for plain, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _tokens_before(turns: DataFrame) -> DataFrame:
    """Adds `before`, the tokens of the conversation's earlier turns, and `total`, those of all.

    Sums run inside blocks of turns first and then over blocks, so a conversation with very many
    turns does not have to pass through one task.
    """
    turns = turns.withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "body")
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("held"))
    past = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("conv_id").alias("c"),
        F.col("block").alias("b"),
        F.coalesce(F.sum("held").over(past), F.lit(0)).alias("earlier"),
        F.sum("held").over(Window.partitionBy("conv_id")).alias("total"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))
    within = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    place = F.row_number().over(order)
    return (
        turns.withColumns({"within": within, "place": place})
        .join(blocks, same)
        .withColumn("before", F.col("within") + F.col("earlier"))
        .drop("c", "b", "within", "earlier")
    )


def format_windows(turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """(conv_id, window, text, new_start, loss) from rows (conv_id, turn, role, text, ...).

    Turns are put in windows by the tokens (words and marks) before them, `new_tokens` a window,
    and never cut; a turn longer than that stands in a window of its own. Each later window begins
    with the conversation's first system turn and the turns that start in the last
    `history_tokens` tokens before it. `new_start` is the character at which new turns begin.
    `loss` lists start and length of the assistant texts among the new turns, so each is learned
    once. Characters are counted from 0.

    Null roles and texts are empty and a null turn counts as turn -1. Turns with equal numbers are
    put in the order of role and text, and repeated rows stay. Rows with a null conv_id form one
    conversation. Other columns are ignored. An empty table gives an empty result.
    """
    if not 0 <= history_tokens <= new_tokens:
        raise ValueError("history_tokens must lie between 0 and new_tokens")
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        escape(role, (*ESCAPES, ("\n", "\\n"))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    rows = _tokens_before(rows.withColumn("tokens", F.regexp_count("body", F.lit(r"\S+")) + 3))
    key = F.struct("turn", "place")
    first = (
        rows.where("role = 'system'").groupBy("conv_id").agg(F.min(key).alias("first"))
        .select(F.col("conv_id").alias("c"), "first")
    )
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    own, last = F.floor(F.col("before") / new_tokens), F.floor((F.col("total") - 1) / new_tokens)
    repeats = F.when(F.coalesce(key == F.col("first"), F.lit(False)), last).otherwise(
        F.least(own + F.when(F.col("before") >= (own + 1) * new_tokens - history_tokens, 1).otherwise(0), last)
    )
    piece = F.concat(F.lit(OPEN), "role", F.lit("\n"), "body", F.lit(CLOSE))
    placed = rows.select("conv_id", "turn", "place", "role", "body", own.alias("own"), piece.alias("piece"),
                         F.explode(F.sequence(own, F.greatest(own, repeats))).alias("window"))
    order = Window.partitionBy("conv_id", "window").orderBy("turn", "place")
    placed = placed.withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    new = F.col("window") == F.col("own")
    start, body = F.col("end") - F.length("piece"), F.length("body")
    span = F.struct((F.col("end") - len(CLOSE) - body).alias("start"), body.alias("length"))
    return (
        placed.groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("turn", "place", "piece"))).alias("pieces"),
            F.min(F.when(new, start)).alias("new_start"),
            F.array_sort(F.collect_list(F.when(new & (F.col("role") == "assistant"), span))).alias("loss"),
        )
        .where("new_start is not null")
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "new_start", "loss")
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation a digest of the turns and of the learned text, as the windows hold them.

    turns_sha256 is over role, line break, text, line break of each turn, loss_sha256 over the
    assistant texts alone, both unescaped.
    """
    new = F.substring("text", F.col("new_start") + 1, F.length("text"))
    marks = F.replace(F.replace(new, F.lit(CLOSE), F.lit("\n")), F.lit(OPEN), F.lit(""))
    n_turns = (F.length(new) - F.length(F.replace(new, F.lit(CLOSE), F.lit("")))) / len(CLOSE)
    learned = F.transform("loss", lambda s: F.substring(F.col("text"), s["start"] + 1, s["length"]))
    parts = windows.select(
        "conv_id",
        F.struct("window", unescape(marks).alias("turns"), unescape(F.array_join(learned, "")).alias("loss")).alias("part"),
        n_turns.cast("long").alias("n_turns"),
        F.length("text").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("chars")
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
