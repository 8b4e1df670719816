r"""Format conversations for training: typed content parts, control marks, and a loss mask.

A conversation becomes

    <|turn|>ROLE<|text|>CONTENT<|end|>

for each turn.  Control strings inside texts, those of other common templates too, get a backslash
after their first character, which :func:`unescape` takes out again.  So no text can fake a turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_TAILS = r"\||/?s>|/?INST\]|</?SYS>>"
_PARTS = "array<struct<type:string,text:string,uri:string,units:int>>"

#: Tokens that a unit of an attachment stands for: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escape(text: Column) -> Column:
    """Break up control strings; one more backslash each time, so it can always be undone."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text before :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def _state(done: Column, open_: Column, number: Column) -> Column:
    """Content so far, the text after it that isn't escaped yet, and the number of attachments."""
    return F.struct(done.alias("done"), open_.alias("open"), number.alias("number"))


def _visit_text(state: Column, part: Column) -> Column:
    return _state(state["done"], F.concat(state["open"], F.coalesce(part["text"], F.lit(""))), state["number"])


def _visit_attachment(state: Column, part: Column) -> Column:
    number = state["number"] + 1
    mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), number.cast("string"), F.lit("|>"))
    return _state(F.concat(state["done"], escape(state["open"]), mark), F.lit(""), number)


#: What each type of part adds to the content.
VISITORS: dict[str, Callable[[Column, Column], Column]] = {"text": _visit_text} | dict.fromkeys(TOKENS_PER_UNIT, _visit_attachment)


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a content."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("units"))
    return F.array(part).cast(_PARTS)


def attachments(parts: Column) -> Column:
    """Attachments in order: ``number`` as in the placeholders, ``type``, ``uri`` and expanded ``tokens``."""
    kept = F.filter(parts, lambda part: part["type"].isin(list(TOKENS_PER_UNIT)))
    each = F.create_map(*(F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item))
    return F.transform(kept, lambda part, at: F.struct(
        (at + 1).alias("number"), part["type"].alias("type"), part["uri"].alias("uri"),
        (F.coalesce(part["units"], F.lit(1)) * each[part["type"]]).alias("tokens"),
    ))


def flatten_parts(parts: Column) -> Column:
    """The content as one string: texts escaped, attachments as placeholders, unknown types left out.

    Neighbouring texts are escaped together, so they can't form a control string between them.
    """

    def visit(state: Column, part: Column) -> Column:
        found = F.when(F.lit(False), state)
        for visitor in dict.fromkeys(VISITORS.values()):
            found = found.when(part["type"].isin([kind for kind, own in VISITORS.items() if own is visitor]), visitor(state, part))
        return found.otherwise(state)

    return F.aggregate(parts, _state(F.lit(""), F.lit(""), F.lit(0)), visit, lambda end: F.concat(end["done"], escape(end["open"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows with ``conv_id``, ``turn``, ``role`` and ``parts``, one output row for each conversation.

    Returns ``conv_id``, ``formatted``, ``loss`` (spans of the assistant's contents in it, in code
    points, end exclusive), ``attachments`` (per turn) and ``attached_tokens``.

    Turns go by ``turn``, then role and content; repeated rows all stay.  A null role or content counts
    as empty, and rows without ``conv_id`` make one conversation.  Other columns are ignored, and an empty
    table gives no rows.
    """
    content = F.coalesce(flatten_parts(F.col("parts")), F.lit(""))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), F.coalesce(attachments(F.col("parts")), F.array()).alias("attached"))
    rows = rows.withColumn("head", F.concat(F.lit("<|turn|>"), escape("role"), F.lit("<|text|>")))
    size = F.length("head") + F.length("content") + len("<|end|>")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    rows = rows.withColumns({"place": F.row_number().over(order), "ends": F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    end = F.col("ends") - len("<|end|>")
    span = F.when(F.col("role") == "assistant", F.struct((end - F.length("content")).alias("start"), end.alias("end")))
    turn = F.struct("place", F.concat("head", "content", F.lit("<|end|>")).alias("text"), span.alias("loss"), "attached")
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    tokens = F.aggregate(F.flatten("turns.attached"), F.lit(0), lambda total, x: total + x["tokens"])
    return grouped.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"),
        F.col("turns.attached").alias("attachments"),
        tokens.alias("attached_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Read ``role`` and ``text`` of every turn back from a formatted conversation without attachments."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")
    mark = "<|text|>"
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring(F.substring_index(turn, mark, 1), F.lit(len("<|turn|>") + 1), F.length(turn))).alias("role"),
        unescape(F.substring(turn, F.instr(turn, mark) + len(mark), F.length(turn))).alias("text"),
    ))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "")
