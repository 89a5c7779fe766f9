"""Training examples from chat conversations: one for each assistant turn.

An example holds all preceding turns as context and ends with the assistant's reply, which alone
is trainable. Turns are written in a template of control strings. The same strings inside a text
are escaped, so a reader can always tell turns apart and get every text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_examples(turns: DataFrame) -> DataFrame:
    """The examples of all conversations; ``turns`` has conv_id, turn, role and text.

    Columns: conv_id, place (of the example's last turn, from 1), n_turns (of the conversation),
    text, loss_start (where the trainable reply begins, from 1) and loss_chars, which count
    characters of ``text``. A conversation that doesn't end with an assistant turn also gets one
    row with all its turns and no trainable part, so that no turn is lost. Missing roles and texts
    are empty. Turns with equal or missing numbers are ordered by role and text, missing first.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", row.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    parts = ordered.select("conv_id", F.size("turns").alias("n_turns"), F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("parts"))
    last = F.posexplode("parts").alias("at", "last")
    examples = parts.select("conv_id", "n_turns", "parts", last).where((F.col("last.role") == "assistant") | (F.col("at") + 1 == F.col("n_turns")))
    before = F.array_join(F.transform(F.slice("parts", 1, F.col("at")), lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    opened = F.concat(before, F.col("last.head"))
    trained = F.col("last.role") == "assistant"
    return examples.select("conv_id", "n_turns", "at", "last", trained.alias("trained"), opened.alias("opened")).select(
        "conv_id", (F.col("at") + 1).alias("place"), "n_turns",
        F.concat("opened", "last.body", F.lit(END + "\n")).alias("text"),
        F.when(F.col("trained"), F.length("opened") + 1).alias("loss_start"),
        F.when(F.col("trained"), F.length("last.body")).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of role and text, unescaped."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _unescape_role(F.substr(F.substring_index(p, "\n", 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up, for each, what a reader gets back from the examples.

    turns_sha256 covers role and text of every turn, loss_chars and loss_sha256 all trainable text
    in order, and formatted_chars is the length of all examples.
    """
    examples = format_examples(turns)
    whole = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    reply = F.coalesce(unescape(F.substr(F.col("text"), F.col("loss_start"), F.col("loss_chars"))), F.lit(""))
    read = examples.select(
        "conv_id", "place", F.length("text").alias("chars"), reply.alias("reply"), F.col("loss_start").isNotNull().cast("long").alias("trained"),
        F.when(F.col("place") == F.col("n_turns"), whole).alias("turns"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "reply"))), lambda r: r["reply"]), "")
    summed = read.groupBy("conv_id").agg(
        F.max(F.size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join("turns", ""), 256)).alias("turns_sha256"),
        replies.alias("replies"), F.sum("chars").alias("formatted_chars"), F.sum("trained").alias("n_examples"))
    return summed.select(
        "conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars", "n_examples")
