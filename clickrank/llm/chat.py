"""Bring chat records of different layouts into turns, and write them as training text.

A record's nested field paths, hashed, tell its layout; each layout is a
declarative mapping from fields to (role, text) turns.  A table whose schema
has the paths of one layout is mapped as a whole.  In a table that mixes
layouts, such as JSON lines read with one merged schema, every row is told by
the paths that hold a value in it.

The text template marks turns with control strings.  Where a role or text
itself contains a control string, that is replaced by a code which cannot
occur otherwise, so a conversation can always be read back as it was.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A layout is a list of turns (path of the list, role field, text field), or
# one turn per field (role, path).  Paths after the bar may be missing.
TURN_LISTS = {
    "messages": ("messages", "role", "content"),
    "chat": ("conversations", "from", "value"),
}
FIELD_TURNS = {
    "instruction": [("user", "instruction"), ("assistant", "output"), "|", ("system", "system"), ("user", "input")],
    "prompt": [("user", "prompt"), ("assistant", "response"), "|", ("system", "system")],
    "completion": [("user", "prompt"), ("assistant", "completion"), "|", ("system", "system")],
}
# One turn per row; ``gather`` brings the rows of a conversation together.
TURN_ROWS = {"turn": ("role", "text")}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>"]
# A private-use character; a code is this character and one more.
ESCAPE = ""
_CODES = [(ESCAPE, ESCAPE + "0"), *((c, ESCAPE + chr(ord("a") + i)) for i, c in enumerate(CONTROL))]
_LINE = ("\n", ESCAPE + "1")

_TURNS = "array<struct<role:string,text:string>>"


def _layouts() -> dict[str, tuple[list[str], list[str]]]:
    """Required and optional paths of each layout."""
    out = {name: ([f"{path}[].{role}", f"{path}[].{text}"], []) for name, (path, role, text) in TURN_LISTS.items()}
    for name, fields in FIELD_TURNS.items():
        bar = fields.index("|")
        out[name] = ([p for _, p in fields[:bar]], [p for _, p in fields[bar + 1 :]])
    return out | {name: (list(fields), []) for name, fields in TURN_ROWS.items()}


def _hash(paths: list[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def fingerprints() -> dict[str, str]:
    """The layout of each known fingerprint."""
    return {
        _hash([*required, *some]): name
        for name, (required, optional) in _layouts().items()
        for n in range(len(optional) + 1)
        for some in combinations(optional, n)
    }


def _paths(schema: T.StructType) -> list[str]:
    """The nested field paths of a schema that a layout names."""
    known = {p for required, optional in _layouts().values() for p in (*required, *optional)}
    found = []
    for field in schema:
        kind = field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found += [f"{field.name}[].{inner.name}" for inner in kind.elementType]
        else:
            found.append(field.name)
    return sorted(known.intersection(found))


def _held(path: str) -> Column:
    """Whether a row holds a value under the path."""
    outer, _, inner = path.partition("[].")
    return F.exists(outer, lambda x: x[inner].isNotNull()) if inner else F.col(outer).isNotNull()


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    role = F.coalesce(role.cast("string"), F.lit(""))
    return F.struct(F.coalesce(F.element_at(names, role), role).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _turns(layout: str, paths: list[str]) -> Column:
    if layout in TURN_LISTS:
        path, role, text = TURN_LISTS[layout]
        return F.transform(path, lambda x: _turn(x[role], x[text]))
    if layout in TURN_ROWS:
        role, text = TURN_ROWS[layout]
        return F.array(F.struct(F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")))
    fields = [f for f in FIELD_TURNS[layout] if f != "|"]
    order = sorted(fields, key=lambda f: ("system", "user", "assistant").index(f[0]))
    own = F.array(*(F.when(F.col(p).isNotNull(), _turn(F.lit(role), F.col(p))) for role, p in order if p in paths))
    return F.filter(own, lambda x: x.isNotNull())


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns``, a list of (role, text), replacing columns of these names.

    Fields that no layout names do not matter.  A row of unknown layout gets a
    null layout and no turns.  Null roles and texts become empty ones.
    """
    records = records.drop("layout", "turns")
    known, paths = fingerprints(), _paths(records.schema)
    layout = F.lit(known.get(_hash(paths)))
    possible = [known[_hash(paths)]] if _hash(paths) in known else [n for n, (need, _) in _layouts().items() if set(need) <= set(paths)]
    if possible and _hash(paths) not in known:
        names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
        layout = F.element_at(names, F.sha2(F.concat_ws(",", *(F.when(_held(p), F.lit(p)) for p in paths)).cast("binary"), 256))
    turns = F.coalesce(*(F.when(F.col("layout") == name, _turns(name, paths)) for name in possible), F.array().cast(_TURNS))
    return records.withColumn("layout", layout.cast("string")).withColumn("turns", turns)


def gather(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Join the turns of rows with equal ``key`` in their ``order``; equal places go by role and text.

    A conversation is one value, so it has to fit into a task's memory.
    """
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "turns")))
    return rows.groupBy(key).agg(F.flatten(F.transform(parts, lambda p: p["turns"])).alias("turns"))


def _escaped(text: Column, codes: list[tuple[str, str]]) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[0]), F.lit(c[1])), codes, text)


def _plain(text: Column, codes: list[tuple[str, str]]) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(c[0])), reversed(codes), text)


def format_turns(conversations: DataFrame, turns: str = "turns", learn: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``segments``, replacing columns of these names.

    ``segments`` cuts the formatted text into pieces (text, loss); the loss
    counts on the texts of the role ``learn`` and nowhere else.
    """

    def cut(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(START), _escaped(turn["role"], [*_CODES, _LINE]), F.lit("\n"))
        return F.array(piece(head, F.lit(False)), piece(_escaped(turn["text"], _CODES), turn["role"] == learn), piece(F.lit(END), F.lit(False)))

    return conversations.withColumn("segments", F.flatten(F.transform(turns, cut))).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text."""
    parts = F.split(F.col(formatted), START.replace("|", r"\|"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = part.substr(F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(_plain(role, [*_CODES, _LINE]).alias("role"), _plain(text, _CODES).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def loss_text(segments: str = "segments") -> Column:
    """All text that the loss counts on, without escapes."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: _plain(s["text"], _CODES)), "")


def formatted_conversations(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Format conversations stored a turn a row, and report what reading the result gives back."""
    found = format_turns(gather(canonical_turns(rows), key, order)).select(
        key, "formatted", read_turns().alias("turns"), loss_text().alias("learnt")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
