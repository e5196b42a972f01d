"""Chat transcripts for training from logs that save a conversation again after every turn.

A snapshot that is the beginning of a longer conversation adds nothing.  Rolling hashes
over the turns find such snapshots without comparing conversations with each other.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Turns whose hashes one window rolls over; longer conversations roll over blocks first.
BLOCK = 1000


def _rolled(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``rows`` with ``a`` and ``b`` combined over all earlier rows of the keys and their own."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({c: F.bit_xor(c).over(window) for c in ("a", "b")})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, last_turn)`` of the conversations that no longer one begins with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Of equal conversations
    the one with the least id stays.  Repeated rows count once, a null role or text is
    an empty one, and rows without ``conv_id`` or ``turn`` are passed over.
    """
    checkpoint_root(turns.sparkSession)
    content = [F.col("turn"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    steps = turns.where("conv_id is not null and turn is not null").select(
        "conv_id", "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")).distinct()
    # A hash covers its turn's number, so the order of turns counts although the combination has none.
    steps = steps.groupBy("conv_id", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).withColumn(
        "block", F.floor(F.col("turn") / BLOCK)).checkpoint()
    blocks = steps.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = _rolled(blocks, ["conv_id"], "block").join(blocks.withColumnsRenamed({"a": "x", "b": "y"}), ["conv_id", "block"]).select(
        "conv_id", "block", F.col("a").bitwiseXOR(F.col("x")).alias("x"), F.col("b").bitwiseXOR(F.col("y")).alias("y"))
    prefixes = _rolled(steps, ["conv_id", "block"], "turn").join(before, ["conv_id", "block"]).select(
        "conv_id", "turn", F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))

    whole = steps.groupBy("conv_id").agg(
        F.max("turn").alias("last_turn"), F.count("*").alias("n_turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    proper = prefixes.join(whole.select("conv_id", "last_turn"), "conv_id").where("turn < last_turn").select(
        F.col("turn").alias("last_turn"), "a", "b").distinct()
    return whole.groupBy("last_turn", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("n_turns")).join(
        proper, ["last_turn", "a", "b"], "left_anti").select("conv_id", "n_turns", "last_turn")


def _turn(start: str, end: str) -> Column:
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    return lambda t: F.concat(F.lit(start), role(t), F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit(end))


def render_conversations(turns: DataFrame, *, start: str = "<|im_start|>", end: str = "<|im_end|>\n") -> DataFrame:
    """``(conv_id, n_turns, text)``: every maximal conversation as one training text, its turns in order.

    Each turn is ``start``, the role, a line break, the text and ``end``.
    """
    kept = maximal_conversations(turns)
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("said")).where("said.turn is not null")
    return rows.join(kept, "conv_id").groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.sort_array(F.collect_set("said")).alias("said")).select(
        "conv_id", "n_turns", F.array_join(F.transform("said", _turn(start, end)), "").alias("text"))
