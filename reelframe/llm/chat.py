"""Bringing conversations of any known layout into one form and writing them as training text.

Chat data comes as lists of messages, as instructions with answers, or as
prompts with completions, often mixed in one table.  The field paths that a
record fills, hashed, are its fingerprint; it selects the declared layout that
says which field holds whose words.  The result is one list of turns, each with
``role`` and ``text``.

The training text marks every turn.  Marks that stand inside a text are
escaped, so nobody can forge a turn, and no text is lost: the turns can be read
back exactly.  Its segments tell which characters a model learns from.

Everything is built-in column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelframe.llm.tables import spare


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with a role and a text; ``roles`` renames roles."""

    list: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> Iterator[tuple[str, ...]]:
        yield f"{self.list}[].{self.role}", f"{self.list}[].{self.text}"

    def turns(self) -> Column:
        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role].cast("string"), F.lit(""))
            for old, new in self.roles.items():
                role = F.when(role == old, new).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(message[self.text].cast("string"), F.lit("")).alias("text"))

        return F.transform(f"`{self.list}`", turn)


@dataclass(frozen=True)
class Fields:
    """One field for each turn, or several that make one turn together; ``optional`` ones may be missing."""

    roles: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> Iterator[tuple[str, ...]]:
        needed = tuple(name for _, names in self.roles for name in names if name not in self.optional)
        for n in range(len(self.optional) + 1):
            yield from (needed + some for some in combinations(self.optional, n))

    def turns(self) -> Column:
        every = F.array(*(
            F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(F.col(f"`{name}`").cast("string") for name in names)).alias("text"))
            for role, names in self.roles
        ))
        filled = F.array(*(F.coalesce(*(F.col(f"`{name}`").isNotNull() for name in names)) for _, names in self.roles))
        return F.filter(every, lambda _, i: F.get(filled, i))


#: Layouts in common use, by name.
LAYOUTS: dict[str, Messages | Fields] = {
    "role and content": Messages("messages", "role", "content"),
    "role and text": Messages("messages", "role", "text"),
    "from and value": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "instruction": Fields(
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")
    ),
    "completion": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "response": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "answer": Fields((("user", ("question",)), ("assistant", ("answer",)))),
}

_TURNS = "array<struct<role:string,text:string>>"

#: Marks around a turn: START, role, line break, text, END.
START, END = "<s>", "</s>"
#: What follows the first character of a mark, of this template or another common one, behind any escapes.
_REST = r"(?:(?<=<)\\*+(?:/?s>|\|[^<\[\\|\s]{1,40}\|>)|(?<=\[)\\*+/?(?:INST|SYS)\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash in every mark, behind its first character; marks that have some get one more."""
    return F.regexp_replace(text, f"(?={_REST})", r"\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"(?={_REST})\\", "")


def _available(schema: StructType) -> dict[str, Column]:
    """Whether a record fills each field path of a table: a field, or one inside a list of records."""

    def some(records: Column, name: str) -> Column:
        return F.exists(records, lambda record: record[name].isNotNull())

    found = {}
    for top in schema:
        column = F.col(f"`{top.name}`")
        found[top.name] = column.isNotNull()
        if isinstance(top.dataType, ArrayType) and isinstance(top.dataType.elementType, StructType):
            for inner in top.dataType.elementType.names:
                found[f"{top.name}[].{inner}"] = some(column, inner)
    return found


def canonical(records: DataFrame, layouts: dict[str, Messages | Fields] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of each one's layout, and ``turns``, a list of ``role`` and ``text``.

    Fields that no layout names don't count.  A record whose fields match no
    layout, such as an empty one or one with the fields of two layouts, keeps
    its row, with null in both columns.  Columns called ``layout`` or ``turns``
    are replaced.
    """
    available = _available(records.schema)
    known = sorted({path for layout in layouts.values() for paths in layout.paths() for path in paths} & available.keys())
    mark = spare(records, "_fingerprint")

    def fingerprint(paths: list[Column]) -> Column:
        return F.xxhash64(F.concat_ws("\n", *paths))

    marked = records.withColumn(mark, fingerprint([F.when(available[path], path) for path in known]))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout_name, layout in layouts.items():
        for paths in layout.paths():
            if set(paths) <= available.keys():
                chosen = F.col(mark) == fingerprint([F.lit(path) for path in sorted(paths)])
                fields = layout if isinstance(layout, Messages) else _without(layout, paths)
                name, turns = F.when(chosen, layout_name).otherwise(name), F.when(chosen, fields.turns()).otherwise(turns)
    return marked.withColumns({"layout": name, "turns": turns}).drop(mark)


def _without(layout: Fields, paths: tuple[str, ...]) -> Fields:
    """The layout for records that fill just ``paths``."""
    roles = ((role, tuple(name for name in names if name in paths)) for role, names in layout.roles)
    return Fields(tuple((role, names) for role, names in roles if names))


def gather(rows: DataFrame, conversation: str, turn: str, role: str = "role", text: str = "text") -> DataFrame:
    """One record per conversation from a table with a row per turn: the conversation's key and ``messages``.

    Messages are in the order of ``turn``, those with the same one by role and
    text; repeated rows are kept.  A null role or text counts as empty.  A
    conversation becomes one row, so it has to fit into one.
    """
    clean = {name: F.coalesce(F.col(f"`{old}`").cast("string"), F.lit("")).alias(name) for name, old in (("role", role), ("text", text))}
    message = F.struct(F.col(f"`{turn}`").alias("turn"), *clean.values())
    return rows.groupBy(F.col(f"`{conversation}`")).agg(F.sort_array(F.collect_list(message)).alias("messages"))


def segments(turns: Column, learn: str = "assistant") -> Column:
    """The training text in pieces, each with ``text`` and ``loss``, whether a model learns from it.

    That holds for the texts of the role ``learn``, without the marks.
    """

    def pieces(turn: Column) -> Column:
        # Percent signs keep a role's own line breaks and marks apart from ours.
        start = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        parts = ((start, F.lit(False)), (escape(turn["text"]), turn["role"] == learn), (F.lit(END), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return F.flatten(F.transform(turns, pieces))


def formatted(pieces: Column) -> Column:
    """The training text of a list of ``segments``."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def learned(pieces: Column) -> Column:
    """The texts in ``segments`` that a model learns from, as they were before they were escaped."""
    return F.transform(F.filter(pieces, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"]))


def read_turns(text: Column) -> Column:
    """The turns of a training text."""
    marked = F.filter(F.split(text, END, -1), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(part, F.length(role) + 2)).alias("text"),
        )

    return F.transform(marked, turn)
