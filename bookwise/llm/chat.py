"""Chat formatting by prefix-target expansion.

Every assistant turn of a conversation becomes a training example of its own: all turns
before it as context, and only its text trainable. A turn is written as

    ### role: text</turn>

and whatever looks like template inside a role or text is escaped, so that no
message can open or close a turn, and the original can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED = "assistant"
OPEN, CLOSE = "### ", "</turn>\n"
# Control strings and how they are written inside messages. The backslash comes first: afterwards every backslash
# begins an escape, and undoing them in reverse order is exact.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e")]


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def format_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: ``conv_id``, ``turn_no``, ``example``, ``loss_start``, ``loss_end``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count
    as empty, null turns come first, ties are ordered by role and text, repeated rows stay.
    ``turn_no`` counts the turns in the example; ``loss_start`` and ``loss_end`` enclose the
    characters to train on. A conversation that doesn't end with an assistant turn gets
    one more example of all its turns with nothing to train on, so no turn is lost.

    A conversation is brought together, since its last example holds it whole.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit(": "), F.lit("\\c")), F.lit(": "))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    each = talks.select("conv_id", "turns", F.posexplode("turns").alias("at", "last"))
    trained = F.col("last.role") == TRAINED
    each = each.where(trained | (F.col("at") == F.size("turns") - 1))
    before = F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE)))
    context = F.concat(F.array_join(before, ""), "last.head")
    each = each.select("conv_id", "at", context.alias("context"), F.col("last.body").alias("body"), trained.alias("trained"))
    start = F.length("context")
    return each.select(
        "conv_id", (F.col("at") + 1).alias("turn_no"), F.concat("context", "body", F.lit(CLOSE)).alias("example"),
        start.alias("loss_start"), F.when(F.col("trained"), start + F.length("body")).otherwise(start).alias("loss_end"),
    )


def read_turns(example: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(example, CLOSE), lambda p: p != "")

    def read(part: Column) -> Column:
        colon = F.instr(part, ": ")
        role = F.replace(F.substring(part, F.lit(len(OPEN) + 1), colon - len(OPEN) - 1), F.lit("\\c"), F.lit(": "))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, colon + 2, F.length(part))).alias("text"))

    return F.transform(parts, read)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trained text and size.

    Digests are SHA-256 in lowercase hexadecimal digits: ``turns_sha256`` of role, line
    break, text, line break for every turn, ``loss_sha256`` of the trained texts in order.
    """
    loss = unescape(F.substring(F.col("example"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("example", "turn_no").alias("whole"), F.sum(F.length("example")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("turn_no", loss.alias("text")))).alias("losses"),
    )
    talks = talks.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"), F.array_join("losses.text", "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
