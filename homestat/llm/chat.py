r"""Conversations as training text, checked by reading the text back.

A turn is rendered as <|im_start|>role, a line feed, the text and <|im_end|> with a line feed. The
parser takes every control string, <|name|> of any name, for a mark wherever it stands, as a tokenizer does,
and takes one backslash out of every <\| that it finds. A turn whose plain rendering is read back
unchanged is written plainly. In any other, a backslash is put between < and |, so that no control string is
left in it. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What a tokenizer may take for a control token.
CONTROL = r"<\|[^|<>\s]*\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role(role: Column) -> Column:
    """A role on one line: backslashes, bars and line feeds are written as \\b, \\p and \\n."""
    for plain, written in (("\\", "\\b"), ("|", "\\p"), ("\n", "\\n")):
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def _plain_role(role: Column) -> Column:
    for plain, written in (("\n", "\\n"), ("|", "\\p"), ("\\", "\\b")):
        role = F.replace(role, F.lit(written), F.lit(plain))
    return role


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text).

    Control strings come in pairs, around a turn; what stands between an end and the next start is no text.
    """
    turns = F.filter(F.split(formatted, CONTROL), lambda _, k: k % 2 == 1)
    return F.transform(
        turns,
        lambda turn: F.struct(
            _plain_role(F.substring_index(turn, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(turn, r"^[^\n]*\n", "")).alias("text"),
        ),
    )


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), _role(role), F.lit("\n"), text, F.lit(END))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, `formatted`, `turns` and `loss_spans`.

    `formatted` is the text to train on. `turns` are the (role, text) read back from it, which are
    those given, and `loss_spans` the (start, length) in characters of the texts of
    `learned_role` in it, as written. Turns come in the order of `turn_col`, nulls first; ties
    are ordered by role and text. A null role or text counts as empty, rows that repeat are turns
    of their own, and rows with a null id form one conversation. Other columns are ignored.
    An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    read_back = parse(_render(F.col("role"), F.col("text")))
    plain = (F.size(read_back) == 1) & (read_back[0]["role"] == F.col("role")) & (read_back[0]["text"] == F.col("text"))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("written", F.when(F.coalesce(plain, F.lit(False)), F.col("text")).otherwise(escape(F.col("text"))))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written")))
    whole = rows.groupBy("id").agg(ordered.alias("given"))
    formatted = F.array_join(F.transform("given", lambda t: _render(t["role"], t["written"])), "")
    # Each turn's text ends before its end mark; lengths so far give its place in the whole.
    spans = F.aggregate(
        "given",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(_render(t["role"], t["written"]))).alias("at"),
            F.when(
                t["role"] == learned_role,
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + F.length(_render(t["role"], F.lit(""))) - len(END)).alias("start"),
                    F.length(t["written"]).alias("length"),
                ))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return whole.select(F.col("id").alias(id_col), formatted.alias("formatted"), spans.alias("loss_spans")).withColumn(
        "turns", parse(F.col("formatted"))
    )


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, figures that tell whether two formatted sets hold the same turns.

    n_turns and turns_sha256 cover all turns read back (role, line feed, text, line feed), and
    loss_chars and loss_sha256 the unescaped text under the loss mask.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    return formatted.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
