"""Chat formatting with one training example for each assistant turn.

A turn is written as `<s>role`, a line end, its text and `</s>`. Control
strings that occur inside a text or role are escaped by a backslash after
their first character (one more, if they hold some already), which
`unescape` takes out again, so any text survives the round trip.

Every assistant turn becomes an example of its own: all turns before it as
context, and only its text under the loss mask. What follows the last
assistant turn is kept in an example without a mask, so no turn is lost. An
example holds its whole context, as the model will read it; the output
therefore grows with the square of a conversation's number of replies.

Rows are ordered by turn, ties by role and text. Null roles and texts count as
empty. Rows with a null conversation id belong to one conversation without id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?s>|/?INST\]|/?SYS>|\|[A-Za-z_]+\|>)"
OPEN, CLOSE = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def training_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", target: str = "assistant") -> DataFrame:
    """`conversation, turns, text, loss_start, loss_end` for every turn of the
    `target` role, and for what follows the last of them. `turns` is the number
    of turns in the example; the mask is in code points, end exclusive, and
    null where nothing is trained."""
    rows = turns.select(
        F.col(conversation), F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_row"))
    whole = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    parts = whole.select(
        conversation, F.transform("_rows", lambda r: r["role"] == target).alias("_trained"),
        F.transform("_rows", lambda r: F.concat(F.lit(OPEN), _role(r["role"]), F.lit("\n"), escape(r["text"]),
                                                F.lit(CLOSE))).alias("_parts"),
        F.transform("_rows", lambda r: F.length(escape(r["text"]))).alias("_lengths"))
    ends = F.filter(F.sequence(F.lit(1), F.size("_parts")),
                    lambda i: F.element_at("_trained", i) | (i == F.size("_parts")))
    each = parts.select("*", F.explode(ends).alias("turns"))
    trained = F.element_at("_trained", F.col("turns"))
    end = (F.length("text") - len(CLOSE)).cast("long")
    return each.withColumn("text", F.array_join(F.slice("_parts", 1, F.col("turns")), "")).select(
        conversation, "turns", "text",
        F.when(trained, end - F.element_at("_lengths", F.col("turns"))).alias("loss_start"),
        F.when(trained, end).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of `role, text`."""
    parts = F.split(text, CLOSE, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        _role_back(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from
    them: number and digest of the turns, length and digest of the text under
    the loss mask, and the characters written."""
    examples = training_examples(turns)
    masked = unescape(F.substr("text", (F.col("loss_start") + 1).cast("int"),
                               (F.col("loss_end") - F.col("loss_start")).cast("int")))
    back = examples.select("conv_id", "turns", "text", F.coalesce(masked, F.lit("")).alias("_loss")) \
        .groupBy("conv_id").agg(
            F.max_by("text", "turns").alias("_last"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turns", "_loss"))),
                                     lambda x: x["_loss"]), "").alias("_loss"),
            F.sum(F.length("text").cast("long")).alias("formatted_chars")) \
        .withColumn("_turns", read_turns(F.col("_last")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       "formatted_chars")
