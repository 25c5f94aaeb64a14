"""Normalize JSON chat records of different layouts into canonical turns using Spark expressions.

A record's fingerprint is a hash of its nested field paths. It selects a `Layout`, which only
declares where the roles and texts are, so a new record format needs a declaration but no new logic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.columns import let, row_struct

TURNS_SCHEMA = "array<struct<role string, text string>>"

Paths = tuple[str, ...]


def _combine_paths(choices: Iterable[Sequence[Paths]]) -> list[Paths]:
    """Return the Cartesian product of `choices`, flattening each combination of paths."""
    return [tuple(chain(*combination)) for combination in product(*choices)]


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role: the `text` field, plus any non-empty `context` after a blank line.

    An `optional` turn is omitted when its field is missing or null.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def shapes(self) -> list[Paths]:
        """Return the supported combinations of field paths."""
        text_paths = [(self.text,), ()] if self.optional else [(self.text,)]
        return _combine_paths(
            [text_paths, [(), (self.context,)] if self.context else [()]]
        )

    def read(self, record: Column) -> Column:
        text = _get_variant_field(record, self.text)
        context = (
            [F.nullif(_get_variant_field(record, self.context), F.lit(""))]
            if self.context
            else []
        )
        turns = F.array(
            _make_turn(F.lit(self.role), F.concat_ws("\n\n", text, *context))
        )
        return F.when(
            text.isNull() & F.lit(self.optional), F.array().cast(TURNS_SCHEMA)
        ).otherwise(turns)


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at `path`.

    The text is a string or, if `part_text` is set, an array of strings and objects with that field.
    A message missing the `text` field, or with a part that has no text, makes the array unparseable.
    """

    path: str
    role: str
    text: str
    part_text: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[Paths]:
        """Return the supported combinations of field paths: a role and at least one text path."""
        role = f"{self.path}[].{self.role}"
        text = f"{self.path}[].{self.text}"
        text_paths = (
            [text, f"{text}[]", f"{text}[].{self.part_text}"]
            if self.part_text
            else [text]
        )
        return [
            (role, *subset)
            for subset in _combine_paths([(), (path,)] for path in text_paths)
            if subset
        ]

    def _text(self, message: Column) -> Column:
        """Extract a message's text: empty for an explicit null, and null if it cannot be parsed."""
        text = F.coalesce(_get_variant_field(message, self.text), F.lit(""))
        text = F.when(
            _get_variant_field(message, self.text, "variant").isNotNull(), text
        )
        if not self.part_text:
            return text

        def extract_part_text(part: Column) -> Column:
            is_string = F.schema_of_variant(part) == "STRING"
            return F.coalesce(
                _get_variant_field(part, self.part_text),
                F.when(is_string, part.cast("string")),
            )

        def concat_parts(texts: Column) -> Column:
            full_text = F.when(~F.exists(texts, F.isnull), F.array_join(texts, ""))
            return F.when(texts.isNull(), text).otherwise(full_text)

        return let(
            F.transform(
                _get_variant_field(message, self.text, "array<variant>"),
                extract_part_text,
            ),
            concat_parts,
        )

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = F.coalesce(_get_variant_field(message, self.role), F.lit(""))
            if self.role_names:
                role_map = F.create_map(*map(F.lit, chain(*self.role_names.items())))
                role = F.coalesce(F.try_element_at(role_map, role), role)
            return F.struct(role.alias("role"), self._text(message).alias("text"))

        turns = F.transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )
        return let(
            turns,
            lambda all_turns: F.when(~F.exists(all_turns["text"], F.isnull), all_turns),
        )


@dataclass(frozen=True)
class Layout:
    """A named record format and the ordered sources of its turns."""

    name: str
    sources: tuple[Turn | Messages, ...]

    def paths(self) -> list[str]:
        """Return all field paths that this layout reads, sorted."""
        return sorted(
            {path for source in self.sources for path in chain(*source.shapes())}
        )

    def fingerprints(self) -> list[str]:
        """Return one fingerprint per combination of optional fields."""
        return [
            *map(
                fingerprint_of,
                _combine_paths(source.shapes() for source in self.sources),
            )
        ]

    def match(self, paths: Column) -> Column:
        """Return a `(name, fingerprint)` struct if a record's paths match, otherwise null."""
        fingerprint = _fingerprint(F.array_intersect(F.lit(self.paths()), paths))
        result = F.struct(
            F.lit(self.name).alias("name"), fingerprint.alias("fingerprint")
        )
        return F.when(fingerprint.isin(self.fingerprints()), result)


_SYSTEM_TURN = Turn("system", "system", optional=True)

STANDARD_LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, Messages("messages", "role", "content", part_text="text")),
    ),
    Layout(
        "dialogue",
        (
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                "value",
                None,
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_TURN,
            Turn("user", "prompt", "input"),
            Turn("assistant", "completion"),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", context="input"),
            Turn("assistant", "output"),
        ),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", "question.text"), Turn("assistant", "answer.text")),
    ),
)


def fingerprint_of(paths: Iterable[str]) -> str:
    """Return the fingerprint of a record with exactly these field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _fingerprint(paths: Column) -> Column:
    return F.sha2(F.array_join(paths, "\n"), 256)


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted leaf paths, such as `messages[].role`, up to `max_depth` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        items = F.try_variant_get(parent.value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: make_node(F.concat_ws(".", parent.path, f.key), f.value),
            ),
            F.transform(
                items,
                lambda item: make_node(F.concat_ws("", parent.path, F.lit("[]")), item),
            ),
            F.array(make_node(parent.path, F.lit(None).cast("variant"))),
        )

    nodes = F.array(make_node(F.lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, get_children))
    return F.array_sort(F.array_distinct(F.array_compact(nodes["path"])))


def extract_canonical_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Return each row as the struct `row`, with the paths, fingerprint, layout and turns of its JSON.

    A layout fingerprints only the paths that it reads, and the first match is used. `unread` lists
    the record's other paths. A null role or text becomes empty, but a missing text does not.
    Records that are null, are invalid JSON, match no layout or have an unparseable message are kept
    with a null layout and null turns. Group those by `paths` to see which declaration is missing.
    """
    fingerprints = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    ]
    if len(set(fingerprints)) < len(fingerprints):
        raise ValueError("two layouts fit the same fields")
    known_paths = {path for layout in layouts for path in layout.paths()}
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    paths = F.col("paths")

    def dispatch_by_layout(build_expr: Callable[[Layout], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("match.name") == x.name, build_expr(x)) for x in layouts)
        )

    turns = dispatch_by_layout(
        lambda layout: F.concat(*(s.read(F.col("parsed")) for s in layout.sources))
    )
    unread_paths = dispatch_by_layout(
        lambda layout: F.array_except(paths, F.lit(layout.paths()))
    )
    return (
        records.select(
            row_struct(), prevent_inlining(F.try_parse_json(column)).alias("parsed")
        )
        .withColumn(
            "paths", prevent_inlining(extract_field_paths(F.col("parsed"), max_depth))
        )
        .withColumn(
            "match", prevent_inlining(F.coalesce(*(x.match(paths) for x in layouts)))
        )
        .withColumn("turns", prevent_inlining(turns))
        .select(
            "row",
            "paths",
            F.coalesce("match.fingerprint", _fingerprint(paths)).alias("fingerprint"),
            F.when(F.isnotnull("turns"), F.col("match.name")).alias("layout"),
            "turns",
            F.when(F.isnotnull("turns"), unread_paths).otherwise(paths).alias("unread"),
        )
    )
