"""Formatting conversations of any known layout for training.

Records reach us as message lists, question and answer fields or instructions.
The nested field paths that a record fills are hashed; the hash picks the
mapping, declared below, that turns it into a list of turns (role, text).  Each
turn is written as ``### role: text`` and a line with ``</turn>``.  Texts keep no
control characters of the template: ``\\``, ``#`` and ``<`` get a backslash in
front, which reading removes.  The loss mask says for each turn how many
characters to skip from its start and how many to learn from.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "\n</turn>\n"
TURNS = "array<struct<role:string,text:string>>"
#: Names of roles in the layouts, and ours.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Layouts by name.  A list layout names the list and its fields for role and
#: text; a field layout names the fields of each role in order.  Paths marked
#: as optional may be unfilled.
LAYOUTS = {
    "messages": {"list": ("messages", "role", "content"), "optional": ["messages[].content"]},
    "conversations": {"list": ("conversations", "from", "value"), "optional": ["conversations[].value"]},
    "instruction": {"fields": [("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")], "optional": ["system", "input"]},
    "response": {"fields": [("system", "system"), ("user", "prompt"), ("assistant", "response")], "optional": ["system"]},
    "completion": {"fields": [("system", "system"), ("user", "prompt"), ("assistant", "completion")], "optional": ["system"]},
}


def _layout_paths(layout: dict) -> list[str]:
    if "list" in layout:
        name, *fields = layout["list"]
        return [f"{name}[].{field}" for field in fields]
    return [field for _, field in layout["fields"]]


def _top(layout: dict) -> set[str]:
    return {path.partition("[")[0].partition(".")[0] for path in _layout_paths(layout)}


def _any_filled(rows: Column, field: str) -> Column:
    return F.exists(rows, lambda row: row[field].isNotNull())


def _filled(kind: T.DataType, value: Column, path: str) -> list[tuple[str, Column]]:
    """Every leaf path of a column and whether the record fills it."""
    if isinstance(kind, T.StructType):
        return [x for f in kind for x in _filled(f.dataType, value[f.name], f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        inner = [(f.name, f"{path}[].{f.name}") for f in kind.elementType] if isinstance(kind.elementType, T.StructType) else []
        return [(name, _any_filled(value, field)) for field, name in inner]
    return [(path, value.isNotNull())]


def schema_fingerprint(records: DataFrame, columns: list[str]) -> Column:
    """Hash of the sorted nested paths that a record fills in ``columns``."""
    found = [x for name in columns for x in _filled(records.schema[name].dataType, F.col(f"`{name}`"), name)]
    return F.xxhash64(F.array_join(F.array(*(F.when(is_filled, path) for path, is_filled in sorted(found, key=lambda x: x[0]))), ","))


def _fingerprints(layout: dict) -> list[Column]:
    """Hashes of a layout's paths, with any of the optional ones left out."""
    paths, optional = _layout_paths(layout), layout["optional"]
    gone = chain.from_iterable(combinations(optional, n) for n in range(len(optional) + 1))
    return [F.xxhash64(F.lit(",".join(sorted(set(paths) - set(out))))) for out in gone]


def _turns(layout: dict, columns: set[str]) -> Column:
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    if "list" in layout:
        name, role, content = layout["list"]
        known = F.create_map(*map(F.lit, chain.from_iterable(ROLES.items())))
        return F.transform(F.col(name), lambda m: F.struct(F.coalesce(known[m[role]], text(m[role])).alias("role"), text(m[content]).alias("text"))).cast(TURNS)
    turns = [F.when(F.col(f).isNotNull(), F.struct(F.lit(role).alias("role"), text(F.col(f)).alias("text"))) for role, f in layout["fields"] if f in columns]
    return F.array_compact(F.array(*turns)).cast(TURNS)


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record, or null if no layout has its fingerprint."""
    known = sorted({name for layout in LAYOUTS.values() for name in _top(layout)} & set(records.columns))
    found = F.lit(None).cast(TURNS)
    if not known:
        return found
    code = schema_fingerprint(records, known)
    for layout in LAYOUTS.values():
        needed = {p.partition("[")[0] for p in _layout_paths(layout) if p not in layout["optional"] or "[" in p}
        if needed <= set(known):
            found = F.when(code.isin(_fingerprints(layout)), _turns(layout, set(known))).otherwise(found)
    return found


def _escaped(text: Column, marks: str = "\\\\#<") -> Column:
    return F.regexp_replace(text, f"([{marks}])", "\\\\$1")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, "(?s)\\\\(.)", "$1")


def format_conversations(records: DataFrame, carry: str) -> DataFrame:
    """Rows (carry, formatted, loss_mask), one for each record.

    The mask has a (skip, take) for each turn, in characters from its start; it
    takes the assistants' texts.  A null text is empty; a record without turns
    has an empty text and mask; one of an unknown layout has nulls.  Columns
    that no layout names are not read.
    """
    rows = records.select(F.col(carry), canonical_turns(records).alias("turns"))
    parts = rows.withColumn("parts", F.transform("turns", lambda turn: F.struct(
        F.concat(F.lit("### "), _escaped(turn["role"], "\\\\#<:"), F.lit(": ")).alias("head"),
        _escaped(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("learn"))))
    return parts.select(
        carry, F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("skip"),
                                                F.when(p["learn"], F.length(p["body"])).otherwise(0).alias("take"))).alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` and ``learned``, the text under the mask."""
    rows = formatted.withColumn("written", F.slice(F.split("formatted", END), F.lit(1), F.size("loss_mask")))
    head = lambda turn: F.regexp_extract(turn, "(?s)^### ((?:[^\\\\:]|\\\\.)*+): ", 1)
    return rows.select(
        *formatted.columns,
        F.transform("written", lambda turn: F.struct(
            _plain(head(turn)).alias("role"), _plain(F.substr(turn, F.length(head(turn)) + 7)).alias("text"))).alias("turns"),
        F.array_join(F.zip_with("written", "loss_mask", lambda turn, m: _plain(F.substr(turn, m["skip"] + 1, m["take"]))), "").alias("learned"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format rows (conv_id, turn, role, text) and digest what is read back.

    Turns of one number are ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))))
    records = messages.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), t["text"].alias("content"))).alias("messages"))
    back = read_conversations(format_conversations(records, "conv_id"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
