"""Rearrange texts so that a model learns to fill in a missing middle.

``regexp_count`` tells how many units a text has, and two draws from its id say where to cut. A pattern made
for each row, with possessive groups of exactly that many units, then takes prefix, middle and suffix in
one match. Possessive groups never give anything back, so a match takes one pass over the text and no
stack, however long the text is.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any one character, line ends included. A single range is tested much faster than ``[\s\S]``, which joins two classes.
CHARACTER = r"[\x{0}-\x{10FFFF}]"
# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
# Units are counted in blocks, as counting keeps a copy of every match in memory.
BLOCK = 1000


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many times ``unit`` follows on itself from the start of ``text``."""
    blocks = F.regexp_count(text, F.lit(rf"\G(?:{unit}){{{BLOCK}}}+"))
    rest = F.regexp_replace(text, rf"\A(?:(?:{unit}){{{BLOCK}}}+)*+", "")
    return blocks.cast("long") * BLOCK + F.regexp_count(rest, F.lit(rf"\G(?:{unit})"))


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but ``seed`` and ``doc_id`` (NULL: as if empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _check_marks(marks: Sequence[str]) -> None:
    """Marks must be found again where they were put: none may hold another or begin with the end of one."""
    for i, one in enumerate(marks):
        for j, other in enumerate(marks):
            overlaps = any(one.startswith(other[at:]) for at in range(1, len(other)))
            if not one or overlaps or (i != j and one in other):
                raise ValueError(f"marks {one!r} and {other!r} cannot be told apart")


def fill_in_middle(
    docs: DataFrame,
    unit: str = CHARACTER,
    marks: Sequence[str] = MARKS,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, n, form, prefix_units, middle_units, output: one row per row of ``docs`` (doc_id, text).

    ``unit`` is a regular expression of what is never cut in two, such as a character or ``\\s*\\S+``; what
    follows a text's last unit goes to the suffix. ``n`` counts the units. Both cuts fall anywhere between units,
    ends included, so any part may be empty. ``form`` is

    * ``plain``: the text as it is. Texts that are empty or hold a mark always are, and ``plain_percent`` of the rest.
    * ``psm``: prefix, suffix, middle, each after its mark.
    * ``spm``: suffix, prefix, middle; ``suffix_first_percent`` of the texts that are not plain.

    NULL texts count as empty. ``prefix_units`` and ``middle_units`` are NULL for plain texts. Equal rows give equal
    results; other columns are ignored. An empty table gives no rows.
    """
    _check_marks(marks)
    before, after, between = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    first, second, plain, order = draws(F.col("doc_id"), seed)
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", count_units(F.col("text"), unit))
    holds_mark = reduce(or_, [F.col("text").contains(mark) for mark in marks])
    drawn = counted.select(
        "*",
        F.when((F.col("text") == "") | holds_mark | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
        .alias("form"),
        (first % (F.col("n") + 1)).alias("one"),
        (second % (F.col("n") + 1)).alias("other"),
    )
    cut = F.col("form") != "plain"
    placed = drawn.select(
        "doc_id",
        "text",
        "n",
        "form",
        F.when(cut, F.least("one", "other")).alias("prefix_units"),
        F.when(cut, F.abs(F.col("one") - F.col("other"))).alias("middle_units"),
    )
    group = f"((?:{unit}){{"
    pattern = F.concat(
        F.lit(rf"\A{group}"), F.col("prefix_units"), F.lit(f"}}+){group}"), F.col("middle_units"), F.lit(r"}+)((?s:.*+))\z")
    )
    arranged = F.when(F.col("form") == "psm", f"{before}$1{after}$3{between}$2").otherwise(f"{after}$3{before}$1{between}$2")
    output = F.when(cut, F.regexp_replace("text", pattern, arranged)).otherwise(F.col("text"))
    return placed.select("doc_id", "n", "form", "prefix_units", "middle_units", output.alias("output"))


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    before, after, between = (re.escape(mark) for mark in marks)
    any_text, rest = r"((?s:.*?))", r"((?s:.*+))"
    psm = F.regexp_replace(output, rf"\A{before}{any_text}{after}{any_text}{between}{rest}\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"\A{after}{any_text}{before}{any_text}{between}{rest}\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
