"""Chat formatting: records of many layouts become one marked-up training text.

A record is a JSON object.  Its nested field paths, without their types, are hashed
to a fingerprint, and the fingerprint selects a declarative mapping to canonical
turns of ``role`` and ``text``.  Turns are then written as

    <|start|>role<|message|>text<|end|>

Control strings inside roles and texts (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a backslash before their last character, and any that already
have backslashes there get one more, so reading back restores every text exactly.

All steps use built-in functions only.  Escaping and marking happen row by row;
only finished pieces are shuffled to their conversation.  One conversation is one
training text and has to fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
PIECES = "array<struct<text:string,loss:boolean>>"
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Most bytes of a record: what a variant value may take.
LARGEST = 128 * 1024 * 1024
CONTROL = r"(</?s|\[/?INST|<)"


def _text(path: str, alias: str) -> str:
    return f"coalesce(variant_get(record, '{path}', 'string'), '') as {alias}"


def _one(role: str, text: str) -> str:
    return f"array(struct({_text(role, 'role')}, {_text(text, 'text')}))"


def _fixed(*turns: tuple[str, str]) -> str:
    return "array(" + ", ".join(f"struct('{role}' as role, {_text(path, 'text')})" for role, path in turns) + ")"


def _list(path: str, role: str, text: str) -> str:
    kind = f"array<struct<{role}:string,{text}:string>>"
    return (
        f"transform(variant_get(record, '{path}', '{kind}'), m -> "
        f"struct(coalesce(m.`{role}`, '') as role, coalesce(m.`{text}`, '') as text))"
    )


def _task(instruction: str, given: str, answer: str) -> str:
    """The user's turn is the instruction, with what it is about below it, if anything."""
    asked = f"variant_get(record, '{instruction}', 'string'), nullif(variant_get(record, '{given}', 'string'), '')"
    return f"array(struct('user' as role, concat_ws('\n\n', {asked}) as text), struct('assistant' as role, {_text(answer, 'text')}))"


#: The field paths of each known layout, and the SQL expression that reads its turns.
LAYOUTS = {
    "role,text": _one("$.role", "$.text"),
    "content,role": _one("$.role", "$.content"),
    "from,value": _one("$.from", "$.value"),
    "messages[content,role]": _list("$.messages", "role", "content"),
    "conversations[from,value]": _list("$.conversations", "from", "value"),
    "completion,prompt": _fixed(("user", "$.prompt"), ("assistant", "$.completion")),
    "prompt,response": _fixed(("user", "$.prompt"), ("assistant", "$.response")),
    "instruction,output": _fixed(("user", "$.instruction"), ("assistant", "$.output")),
    "input,instruction,output": _task("$.instruction", "$.input", "$.output"),
    "prompt": _fixed(("user", "$.prompt")),
    "instruction": _fixed(("user", "$.instruction")),
    "completion": _fixed(("assistant", "$.completion")),
    "output": _fixed(("assistant", "$.output")),
}

#: Names that differ between sources for the same speaker.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, sorted, without types: ``messages[content,role]``."""
    shape = F.schema_of_variant(record)
    names = F.regexp_replace(shape, r": (?:(?!OBJECT|ARRAY)[A-Z]+(?:\([0-9, ]+\))?)", "")
    lists = F.regexp_replace(names, r": ARRAY<OBJECT<([^<>]*)>>", "[$1]")
    return F.regexp_replace(F.regexp_replace(lists, r"^OBJECT<(.*)>$", "$1"), ", ", ",")


def fingerprint(record: Column) -> Column:
    """A hash of the record's nested field paths."""
    return F.xxhash64(field_paths(record))


def canonical_turns(records: DataFrame, json: str = "record") -> DataFrame:
    """``records`` with their ``layout``, a fingerprint, and ``turns``, read by that layout's mapping.

    Turns are null where the layout is unknown (``unread_records`` lists these) or the
    text is no JSON.  Null roles and texts become empty.  A record beyond the
    ``LARGEST`` size that Spark can hold in parsed form fails the job rather than vanish.
    """
    parsed = F.from_json(json, "variant", {"maxStringLen": str(LARGEST)})
    too_large = parsed.isNull() & (F.octet_length(json) > LARGEST)
    checked = F.when(too_large, F.raise_error(F.lit("a chat record is too large to be parsed"))).otherwise(parsed)
    layouts = records.select("*", checked.alias("_variant"))
    layouts = layouts.withColumn("layout", fingerprint(F.col("_variant")))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        read = F.expr(mapping.replace("variant_get(record,", "variant_get(_variant,"))
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), read).otherwise(turns)
    return layouts.withColumn("turns", turns.cast(TURNS)).drop("_variant")


def unread_records(turns: DataFrame, json: str = "record") -> DataFrame:
    """Per unknown ``layout``: how many ``records`` have it and one of them, to write its mapping by."""
    unread = turns.where(F.col("turns").isNull())
    return unread.groupBy("layout").agg(F.count("*").alias("records"), F.min(F.left(json, F.lit(1000))).alias("example"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"(\\*)([>\]|])", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"(\\*)\\([>\]|])", "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn`` and ``turns``.

    ``pieces`` holds the formatted text in order, cut where the loss mask changes;
    ``loss`` marks the assistant's own words.  Rows of a conversation are ordered by
    ``turn`` (nulls first), then by their text.  Rows without turns add nothing, and
    a null ``conv_id`` is a conversation of its own.
    """
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

    def pieces(t: Column) -> Column:
        role = F.coalesce(names[t["role"]], t["role"])
        head = F.concat(F.lit(START), escaped(role), F.lit(MESSAGE))
        return F.struct(
            head.alias("head"), escaped(t["text"]).alias("body"), (role == "assistant").alias("loss")
        )

    marked = turns.select("conv_id", "turn", F.transform("turns", pieces).alias("marked"))
    whole = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "marked"))).alias("rows"))
    ordered = F.flatten(F.filter(F.transform("rows", lambda r: r["marked"]), lambda m: m.isNotNull()))
    cut = F.transform(
        ordered,
        lambda m: F.array(
            F.struct(m["head"].alias("text"), F.lit(False).alias("loss")),
            F.struct(m["body"].alias("text"), m["loss"].alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return whole.select("conv_id", F.flatten(cut).cast(PIECES).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, with their original roles and texts."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda s: s != "")
    return F.transform(
        parts,
        lambda s: F.struct(
            unescaped(F.regexp_extract(s, r"(?s)^<\|start\|>(.*?)<\|message\|>", 1)).alias("role"),
            unescaped(F.regexp_replace(s, r"(?s)^<\|start\|>.*?<\|message\|>", "")).alias("text"),
        ),
    )


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped piece by piece, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
