r"""Rendering turns as training text with a loss mask, and reading both back, as expressions.

A turn is `### role: text</turn>` and a line feed. Inside roles and texts, `\`, `###` and `</turn>`
become `\s`, `\h` and `\e`, and inside roles `:` becomes `\c`. So no text can open or close a turn,
and every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.columns import let

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = (("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", "\\c"))
_SUMS_PER_BLOCK = 256


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    for plain, code in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _running_sums(numbers: Column) -> Column:
    """Appending to an array copies it, so long lists are summed in blocks."""

    def scan(some: Column, start: Column) -> Column:
        sums = F.aggregate(
            some,
            F.array(start),
            lambda done, n: F.array_append(done, F.element_at(done, -1) + n),
        )
        return F.slice(sums, 2, F.size(some))

    def blocks(every: Column) -> Column:
        firsts = F.sequence(
            F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_SUMS_PER_BLOCK)
        )
        return F.transform(
            firsts, lambda at: scan(F.slice(every, at, _SUMS_PER_BLOCK), F.lit(0))
        )

    def joined(scanned: Column) -> Column:
        ends = scan(
            F.transform(scanned, lambda sums: F.try_element_at(sums, F.lit(-1))),
            F.lit(0),
        )
        return F.zip_with(
            scanned,
            ends,
            lambda sums, end: F.transform(
                sums, lambda n: n + end - F.element_at(sums, -1)
            ),
        )

    return F.flatten(let(let(numbers, blocks), joined))


def group_turns(rows: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """(conv_id, part, turns) from a table of one row per turn (conv_id, turn, role, text).

    A part covers `turns_per_part` turn numbers, so a very long conversation is spread over tasks.
    Its rendered parts, in order, add up to the rendering of the whole.

    Turns go by number and ties by role and text; those without a number form a last, null part.
    Repeated rows all stay, null roles and texts become empty, and the rows without an id form one
    conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    entry = F.struct(F.isnull("turn"), "turn", F.struct(role, text).alias("content"))
    turns = F.sort_array(F.collect_list(entry))["content"]
    part = F.floor(F.col("turn") / turns_per_part)
    return rows.groupBy("conv_id", part.alias("part")).agg(turns.alias("turns"))


def render(turns: Column | str, trained_role: str = "assistant") -> Column:
    """A struct of `text` and `loss_spans`: the (start, length) of each text of `trained_role`.

    Spans count code points, from 0. No turns give an empty text, and null turns give null.
    """

    def escape(turn: Column) -> Column:
        head = F.concat(
            F.lit(_OPEN), _escape(turn.role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE)
        )
        body = _escape(turn.text, _TEXT_ESCAPES)
        trained = turn.role == trained_role
        return F.struct(
            head.alias("head"), body.alias("body"), trained.alias("trained")
        )

    def span(piece: Column, end: Column) -> Column:
        length = F.length(piece.body)
        start = end - len(_CLOSE) - length
        return F.when(
            piece.trained, F.struct(start.alias("start"), length.alias("length"))
        )

    def assemble(every: Column) -> Column:
        texts = F.transform(
            every, lambda piece: F.concat(piece.head, piece.body, F.lit(_CLOSE))
        )
        ends = _running_sums(F.transform(texts, lambda text: F.length(text)))
        spans = F.array_compact(F.zip_with(every, ends, span))
        example = F.struct(
            F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
        )
        return F.when(every.isNotNull(), example)

    return let(F.transform(turns, escape), assemble)


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add `example`, the rendering of each row's `turns`, replacing any column of that name."""
    return chats.withColumn("example", prevent_inlining(render("turns", trained_role)))


def parse_turns(example: Column) -> Column:
    """The turns that a rendered example spells out."""

    def parse(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(_OPEN) + 1)), _AFTER_ROLE, 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(example.text, _CLOSE), ""), parse)


def extract_loss_text(example: Column) -> Column:
    """All the text under a rendered example's loss mask, unescaped, with nothing in between."""

    # At four bytes per code point, a span is cut out without a scan from the start of the text.
    def cut(wide: Column) -> Column:
        return F.transform(
            example.loss_spans,
            lambda span: F.substr(wide, span["start"] * 4 + 1, span["length"] * 4),
        )

    def restore(part: Column) -> Column:
        # A decoder drops a leading byte order mark, so it gets one to drop.
        return _unescape(F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), part), "UTF-32"))

    return F.array_join(
        F.transform(let(F.encode(example.text, "UTF-32"), cut), restore), ""
    )
