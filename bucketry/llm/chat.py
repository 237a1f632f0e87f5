"""Chat conversations as training text that parses back to its turns.

A turn is written as ``<|im_start|>role``, a line end, its text and
``<|im_end|>`` with a line end.  A turn ends at its first ``<|im_end|>``, for
this parser as for any other reader.  Each turn is rendered as it is and parsed
again with the grammar's fixed splits; where the parser does not give back the
source, the turn's control strings are escaped.  The escape adds one backslash
inside ``<|`` (``<\\|``, ``<\\\\|`` and so on), so removing one backslash from
every such string undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """One backslash more between ``<`` and ``|``; no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """One backslash less between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role may not end its own line: line ends become ``\\n`` and backslashes ``\\b``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: array of (role, text).

    Whatever stands between the end of a turn and the next start belongs to no
    turn, so a text with an end mark of its own does not come back whole.
    """
    pieces = F.split(formatted, r"<\|im_start\|>")
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(piece: Column) -> Column:
        said = F.substring_index(piece, "<|im_end|>", 1)
        role = F.substring_index(said, "\n", 1)
        text = F.substr(said, F.length(role) + 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, segments).

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    ``segments`` is the formatted text in pieces, each with ``loss`` true where
    the model learns: the texts of turns by ``learn_from``.  Joined, the pieces
    are ``formatted``.  A null role or text counts as empty, a null ``turn``
    comes first; turns with equal numbers are ordered by role and text, and
    repeated rows stay.  Rows with a null ``conv_id`` form one conversation.  A
    conversation has to fit in one value.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        (parse(_render(role, text)) == source).alias("same"))
    rows = rows.select("conv_id", F.struct(
        "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(_escape_role(F.col("role"))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
    ).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def pieces(row: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(START), row["safe_role"], F.lit("\n")), F.lit(False)),
            piece(row["safe_text"], row["role"] == learn_from),
            piece(F.lit(END), F.lit(False)),
        )

    segments = F.flatten(F.transform("rows", pieces))
    return ordered.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns, digests and lengths read from ``format_conversations``' output alone."""
    turns, loss = F.col("turns"), F.col("loss_text")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return formatted.select("conv_id", parse(F.col("formatted")).alias("turns"), masked.alias("loss_text"),
                            F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
