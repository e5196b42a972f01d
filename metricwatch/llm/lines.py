"""Dropping lines that recur across documents, found by a log-template tree.

As in log parsing, a line first walks a tree of fixed depth: by its number of tokens,
then by its leading tokens, with tokens that hold digits taken as variable fields.
In the leaf, lines that agree in most of their tokens have the same template.
All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_folder
from .skew import join_groups

#: Leading tokens on the way to a leaf.
DEPTH = 2
#: Lines of a leaf are compared in so many stretches, all but one of which must agree.
STRETCHES = 5
#: Twice so many bits stand for a stretch; those of all stretches fit two numbers.
BITS = 12
#: In the second number, the bits that tell which stretches hold a word, and whether the leading tokens do.
WORDED = sum(1 << BITS * k for k in range(STRETCHES + 1))
#: A template whose lines differ in a word recurs only if so many documents each add a line of it.
VARIED = 10
#: Letters of scripts that set no spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def _masked(line: Column) -> Column:
    """The line with ``<*>`` for every token that holds a digit, or as it is if no word would be left.

    Between letters of a script without spaces, a field ends at the next letter.
    """
    fields = F.regexp_replace(line, rf"(?<![^\s{UNSPACED}])[^\s\d{UNSPACED}]*+\d[^\s{UNSPACED}]*+", "<*>")
    return F.when(line.rlike("[0-9]"), F.when(fields.rlike(r"\p{L}"), fields).otherwise(line)).otherwise(line)


def _packed(numbers: list[Column]) -> Column:
    """The lowest ``BITS`` bits of each number, side by side."""
    return reduce(Column.bitwiseOR, (F.shiftleft(x.bitwiseAND(2**BITS - 1), BITS * k) for k, x in enumerate(numbers)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def drop_recurring_lines(docs: DataFrame, *, least_tokens: int = 1, varied: int = VARIED, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The documents without the lines whose template already stands in a document with a smaller id.

    All columns and rows stay, only the text changes; a document that holds nothing
    new is left with an empty text.  Lines that are equal but for their figures recur from the
    second document on.  Lines that differ in a word are a template only if ``varied`` documents
    each bring a new one: two people's names do not make one.  Lines of figures, without a word,
    recur only if they are repeated exactly.  Blank lines, lines of fewer than ``least_tokens`` tokens,
    repeats within one document, null texts and documents without an id are left alone.
    """
    checkpoint_root(docs.sparkSession)
    folder = work_folder(docs.sparkSession, "recurring-lines")
    line = F.explode(F.transform(_lines(docs[text_column]), _masked)).alias("line")
    tokens = docs.where(docs[id_column].isNotNull()).select(docs[id_column].alias("id"), line).where(
        F.col("line").rlike(r"[^\s\p{Z}]")).select(
        "id", F.xxhash64("line").alias("form"), F.col("line").rlike("[0-9]").alias("figures"),
        F.split(F.trim("line", F.lit(" \t\r")), r"\s+").alias("tokens")).where(F.size("tokens") >= least_tokens)
    size = F.size("tokens")
    ends = [F.floor(size * k / STRETCHES).cast("int") for k in range(STRETCHES + 1)]
    parts = [F.array_join(F.slice("tokens", start + 1, stop - start), " ") for start, stop in zip(ends, ends[1:])]
    leading = F.array_join(F.slice("tokens", 1, DEPTH), " ")
    # In a short line one other word makes another line, in a line of figures one other figure (only there
    # are digits left): they walk the tree to their last token.
    depth = F.when((size < STRETCHES) | F.col("figures"), size).otherwise(DEPTH)
    found = tokens.select(
        "id", "form", F.xxhash64(size, F.slice("tokens", 1, depth)).alias("leaf"),
        _packed([F.xxhash64(x) for x in parts]).alias("some"),
        _packed([F.shiftright(F.xxhash64(x), BITS).bitwiseAND(-2) + x.rlike(r"\p{L}").cast("long")
                 for x in (*parts, leading)]).alias("more"),
    ).checkpoint()

    forms = found.groupBy("form").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("leaf", "some", "more")))
    shared = forms.groupBy("leaf").agg(F.count("*").alias("forms")).where("forms > 1").select("leaf")
    # Lines that differ in one stretch have the same key where it is left out; what is left must hold a word.
    rests = [~((2**BITS - 1) << BITS * k) for k in range(STRETCHES)]
    keys = F.array(*(F.when(F.col("more").bitwiseAND(rest & WORDED) != 0, F.xxhash64(
        F.lit(k), "leaf", F.col("some").bitwiseAND(rest), F.col("more").bitwiseAND(rest))) for k, rest in enumerate(rests)))
    keyed = forms.join(shared, "leaf").select("form", "first", "last", "n", F.explode(keys).alias("key")).where("key IS NOT NULL")
    owners = keyed.groupBy("key", "first").agg(F.max("last").alias("last")).groupBy("key").agg(
        F.min("first").alias("owner"), F.max("last").alias("end"), F.count("*").alias("documents")).where(
        (F.col("owner") < F.col("end")) & (F.col("documents") >= varied))
    alike = keyed.join(owners, "key").where("owner < last").select("form", "owner", "n")
    forms.where("first < last").select("form", F.col("first").alias("owner"), "n").union(alike).groupBy("form").agg(
        F.min("owner").alias("owner"), F.max("n").alias("n")).write.parquet(f"{folder}/recurring")
    recurring = docs.sparkSession.read.parquet(f"{folder}/recurring")
    drops = join_groups(found.select("id", "form"), recurring, "form", "n", found.count()).where("id != owner").groupBy("id").agg(
        F.collect_set("form").alias("drops"))

    whole = docs.select(F.struct("*").alias("doc"), docs[id_column].alias("id")).join(drops, "id", "left")
    text = F.col("doc")[text_column]
    rest = F.array_join(F.filter(_lines(text), lambda x: ~F.array_contains("drops", F.xxhash64(_masked(x)))), "\n")
    text = F.when(F.col("drops").isNull(), text).otherwise(rest)
    return whole.select(*(text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))
