"""Render logged conversations as training text, once each.

Chat logs often hold a conversation again after every turn.  Hashes of all beginnings of all
conversations show which are the beginning of a longer one; only those that no other continues are
rendered, and of equal ones the first.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.llm.shared import stored
from blockframe.operators.scan import running

TURNS_PER_PART = 256


def _hashed_beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with its ``position`` from 1 and, as ``low`` and ``high``, the hash of all turns up to it."""
    order = ["turn", "role", "text"]
    segment = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 60))).cast("long")
    counted = running(turns.withColumn("segment", segment), ["conversation"], order, [("position", "count", "turn")])
    own = F.xxhash64("position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    # halves, so that their sums fit a long
    halves = counted.withColumn("own_low", own.bitwiseAND(F.lit(0xFFFFFFFF))).withColumn("own_high", F.shiftrightunsigned(own, 32))
    return running(stored(halves, "chat_turns"), ["conversation"], order, [("low", "sum", "own_low"), ("high", "sum", "own_high")])


def render(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The longest version of each conversation: its id, ``part``, ``n_turns`` (of the part) and ``rendered``.

    A part holds the turns of 256 positions; a conversation's text is that of its parts in order.  A turn
    is ``<|im_start|>role``, its text and ``<|im_end|>``; these marks lose their bar where a text has them.
    Repeated rows count once; turns of equal number are ordered by role and text; null ids make one
    conversation; a null role is ``unknown`` and a null text empty.
    """
    frame = turns.select(F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id")).alias("conversation"),
                         F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).distinct()
    hashed = stored(_hashed_beginnings(frame), "chat_beginnings")
    continued = hashed.filter("position > 1").select(
        (F.col("position") - 1).alias("position"), (F.col("low") - F.col("own_low")).alias("low"),
        (F.col("high") - F.col("own_high")).alias("high")).distinct()
    whole = hashed.groupBy("conversation").agg(F.max(F.struct("position", "low", "high")).alias("end")).select("conversation", "end.*")
    longest = whole.join(continued, ["position", "low", "high"], "left_anti").groupBy("position", "low", "high").agg(
        F.min("conversation").alias("conversation")).select("conversation")
    shown = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                     F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>"), F.lit("<|im_end|>\n"))
    part = F.floor((F.col("position") - 1) / TURNS_PER_PART).alias("part")
    parts = hashed.join(longest, "conversation", "left_semi").groupBy("conversation", part).agg(
        F.sort_array(F.collect_list(F.struct("position", shown.alias("shown")))).alias("turns"))
    return parts.select(F.col("conversation.id").alias(id), "part", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join("turns.shown", "").alias("rendered"))
