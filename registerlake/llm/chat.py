"""Chat formatting of records in many layouts.

A table of training chats often mixes layouts: prompt and response columns,
instructions with an input, lists of messages under different names. Each
record's layout is recognized by a fingerprint of the nested fields it fills,
which selects a declarative mapping to canonical turns (role, text).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registerlake.llm.staging import staged


@dataclass(frozen=True)
class Layout:
    """``paths``: the nested fields that a record fills. ``turns``: SQL for an
    array of (role, text), evaluated on such a record."""

    paths: tuple[str, ...]
    turns: str


#: Roles of the from/value layout.
_SPEAKER = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"

LAYOUTS = (
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(("conversations[].from", "conversations[].value"),
           f"transform(conversations, m -> struct({_SPEAKER} AS role, m.value AS text))"),
    Layout(("prompt", "response"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("instruction", "output"),
           "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout(("input", "instruction", "output"),
           "array(struct('user' AS role, concat(instruction, '\\n\\n', input) AS text),"
           " struct('assistant' AS role, output AS text))"),
)

TURN_START, ROLE_END, TURN_END = "<|role:", "|>\n", "<|end|>"


def filled_paths(schema: T.StructType, inside: str = "") -> list[tuple[str, Column]]:
    """(path, condition) of all nested fields; a field inside an array counts as
    filled if the array is there."""
    found = []
    for field in schema:
        column, kind, name = F.col(f"{inside}`{field.name}`"), field.dataType, field.name
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found += [(f"{name}[].{inner}", column.isNotNull()) for inner in kind.elementType.names]
        elif isinstance(kind, T.StructType):
            found += [(f"{name}.{path}", there) for path, there in filled_paths(kind, f"{inside}`{name}`.")]
        else:
            found.append((name, column.isNotNull()))
    return found


def schema_fingerprint(schema: T.StructType) -> Column:
    """Hash of the sorted paths of the fields that a record fills."""
    names = [F.when(there, F.lit(path)) for path, there in sorted(filled_paths(schema), key=lambda p: p[0])]
    return F.xxhash64(F.concat_ws("\n", *names))


def canonical_turns(records: DataFrame, id_column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(id, turns): the turns of each record, null for a layout without mapping.

    Only columns that some layout names are looked at, so other columns do
    no harm; null roles and texts are empty.
    """
    used = {path.split("[")[0].split(".")[0] for layout in layouts for path in layout.paths}
    schema = T.StructType([f for f in records.schema if f.name in used])
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if {path.split("[")[0].split(".")[0] for path in layout.paths} <= set(schema.names):
            matches = F.col("_fingerprint") == F.xxhash64(F.lit("\n".join(sorted(layout.paths))))
            turns = F.when(matches, F.expr(layout.turns)).otherwise(turns)
    filled = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                     F.coalesce(t["text"], F.lit("")).alias("text")))
    return (records.withColumn("_fingerprint", schema_fingerprint(schema))
            .select(id_column, turns.alias("turns")).withColumn("turns", filled))


def escape(text: Column) -> Column:
    """Break up ``<|`` and ``|>`` by a backslash, and add one where some stand already."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", r"|$1>"), r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, id_column: str) -> DataFrame:
    """(id, formatted, loss): marked-up text, and the spans that a model learns from.

    ``loss`` lists (start, length) of the assistant's texts in characters, the
    first character being 1. Records without turns are formatted as empty text;
    null turns stay null.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("loss")))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    spans = F.expr(f"""aggregate(parts,
        struct(1L AS at, CAST(array() AS array<struct<start:bigint,length:bigint>>) AS spans),
        (a, p) -> struct(
            a.at + length(p.head) + length(p.body) + {len(TURN_END)} AS at,
            CASE WHEN p.loss THEN array_append(a.spans, struct(a.at + length(p.head) AS start,
                                                               CAST(length(p.body) AS bigint) AS length))
                 ELSE a.spans END AS spans),
        a -> a.spans)""")
    return turns.select(id_column, parts.alias("parts")).select(id_column, whole.alias("formatted"), spans.alias("loss"))


def read_chats(formatted: DataFrame, id_column: str) -> DataFrame:
    """(id, turns, loss_text, formatted): what ``format_chats`` was given, and the
    assistant's texts under the loss mask, joined."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda p: p != "")
    first = len(TURN_START) + 1

    def role_end(part: Column) -> Column:
        return F.locate(ROLE_END, part)

    turns = F.transform(pieces, lambda p: F.struct(
        unescape(p.substr(F.lit(first), role_end(p) - first)).alias("role"),
        unescape(p.substr(role_end(p) + len(ROLE_END), F.length(p))).alias("text")))
    learned = F.transform("loss", lambda s: unescape(
        F.col("formatted").substr(s["start"].cast("int"), s["length"].cast("int"))))
    return formatted.select(id_column, turns.alias("turns"), F.array_join(learned, "").alias("loss_text"), "formatted")


def chat_digests(records: DataFrame, id_column: str) -> DataFrame:
    """Format chats, store them, and summarize what a reader gets back.

    Per record: n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars and loss_sha256 of the text to learn from, and
    formatted_chars.
    """
    stored = staged(format_chats(canonical_turns(records, id_column), id_column), "chats")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(stored, id_column).select(
        id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
