"""Format conversations as training windows of bounded length, with a loss mask.

Everything here is DataFrame expressions.  Running sums of turn tokens cut each
conversation into spans of whole turns.  A window is the system turn, a limited
history repeated from the spans before, and the span's own turns.  The loss mask
covers each assistant text once: where it is new, never where it is repeated.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Strings in a
role or text that could be taken for control tokens get a backslash after their
first character, and one that has backslashes there gets one more, so that
``unescape`` restores every text exactly and other texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# The rest of a control string after its first character: this template's and other common ones.
_REST = r"(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """Tokens of a turn by a rough count: words and punctuation marks, and four control tokens."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long") + 4


def _written(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(BEGIN), escape(t.role), F.lit(MIDDLE), escape(t.text), F.lit(END)))


def chat_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Write each conversation as windows of about ``budget`` tokens.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts
    as empty.  Turns go by ``turn``; equal numbers by role and text, repeated rows
    stay turns of their own.  A first turn of role ``system`` opens every window.
    A turn longer than the budget gets a window of its own and isn't cut.  Returns
    ``conv_id``, ``window`` (from 0 in order, with gaps), ``formatted``,
    ``n_repeated`` (leading turns that an earlier window has too) and ``loss``
    (start and length of each learned text in ``formatted``, in characters).
    An empty table gives an empty result.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    system = (F.col("n") == 1) & (F.col("role") == "system")
    turns = (
        conversations.select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumn("tokens", turn_tokens(F.col("text")))
        .withColumn("n", F.row_number().over(ordered))
        .withColumn("end", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("is_system", system)
        .withColumn("opening", F.max(F.when(system, F.struct("role", "text", "tokens"))).over(conversation))
    )
    # Turns inside one slot of the running sum form a span.  A turn across the slot's end joins it if both fit.
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce("opening.tokens", F.lit(0)))
    turns = (
        turns.withColumn("room", room)
        .withColumn("start", F.when(~F.col("is_system"), F.col("end") - F.col("tokens")))
        .withColumn("slot", F.floor(F.col("start") / F.col("room")))
        .withColumn("inside", F.floor((F.col("end") - 1) / F.col("room")) == F.col("slot"))
        .withColumn("slot_start", F.min(F.when(F.col("inside"), F.col("start"))).over(Window.partitionBy("conv_id", "slot")))
        .withColumn("joins", F.col("inside") | F.coalesce(F.col("end") - F.col("slot_start") <= F.col("room"), F.lit(False)))
        .withColumn("span", 2 * F.col("slot") + F.when(F.col("joins"), 0).otherwise(1))
        .withColumn("first_span", F.coalesce(F.min("span").over(conversation), F.lit(0)))
        .withColumn("span", F.coalesce("span", "first_span"))
    )
    turn = F.struct("n", "role", "text")
    earlier = conversation.orderBy("start").rangeBetween(-history, -1)
    turns = turns.withColumn("earlier", F.when(~F.col("is_system"), F.collect_list(turn).over(earlier)))
    windows = turns.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(turn)).alias("own"),
        F.min_by("earlier", F.when(~F.col("is_system"), F.col("n"))).alias("earlier"),
        F.first("opening").alias("opening"),
        F.first("first_span").alias("first_span"),
    )
    none = F.array().cast("array<struct<n:int,role:string,text:string>>")
    again = F.when(
        F.col("opening").isNotNull() & (F.col("span") > F.col("first_span")),
        F.array(F.struct(F.lit(1).alias("n"), F.col("opening.role").alias("role"), F.col("opening.text").alias("text"))),
    ).otherwise(none)
    repeated = F.concat(again, F.array_sort(F.coalesce("earlier", none)))
    written = (
        windows.withColumn("repeated", repeated)
        .withColumn("turns", F.concat("repeated", "own"))
        .withColumn("written", _written(F.col("turns")))
        .withColumn("n_repeated", F.size("repeated"))
    )
    before = lambda i: F.aggregate(F.slice("written", 1, i), F.lit(0), lambda total, t: total + F.length(t))
    learned = F.transform(
        "turns",
        lambda t, i: F.when(
            (i >= F.col("n_repeated")) & (t.role == "assistant"),
            F.struct(
                (before(i) + len(BEGIN) + F.length(escape(t.role)) + len(MIDDLE)).alias("start"),
                F.length(escape(t.text)).alias("length"),
            ),
        ),
    )
    return written.select(
        "conv_id",
        F.col("span").alias("window"),
        F.array_join("written", "").alias("formatted"),
        "n_repeated",
        F.filter(learned, lambda x: x.isNotNull()).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Add what a window's own text says: ``turns`` (role and text, without repeats) and ``learned`` texts."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.length("formatted") + 1)
    text = lambda p: F.substring_index(F.substring_index(p, MIDDLE, -1), END, 1)
    turns = F.transform(
        parts, lambda p: F.struct(unescape(F.substring_index(p, MIDDLE, 1)).alias("role"), unescape(text(p)).alias("text"))
    )
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length)))
    return windows.withColumns({"turns": turns, "learned": learned})


def conversation_digest(windows: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its windows hold when read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    parts = read_turns(windows).select(
        "conv_id",
        F.size("turns").alias("n"),
        F.length("formatted").alias("chars"),
        F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
