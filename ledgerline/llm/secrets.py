"""Secret scan: strong patterns, plus weak parts that are linked to one another.

Strong matches (an assignment to a secret's name, an access key identifier, a
long hexadecimal run) are always reported.  Account names, unlabelled keys and
endpoints are too common to report alone.  They are joined by their intervals:
parts that start within ``reach`` characters of the end of those before belong to one
scope, and a scope reports its weak parts only if it holds both an identifier
and a secret.

All work happens inside the row with built-in functions, in time that grows with
the text and its matches, so nothing is shuffled and repeated rows or ids need no
care.  A null text counts as empty; an empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind, pattern, and the letter by which scopes tell identifiers (i), secrets (s)
#: and endpoints (e); capitals mark kinds that are reported in any case.
KINDS = (
    ("assign", ASSIGN, "S"),
    ("access", r"AKIA[A-Z0-9]{12,}", "I"),
    ("hex", r"[0-9a-f]{32,}", "S"),
    ("identifier", r"""(?i)\b(?:client_?id|access_?key_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", "i"),
    ("key", r"(?<![A-Za-z0-9+/])(?![0-9a-f]{32})(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{20,}={0,2}", "s"),
    ("endpoint", r"""(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b""", "e"),
)
STRONG = 3
SPAN = "array<struct<start:int,kind:int,end:int>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, merge: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """An array of integers merged from 0 up to each place, by blocks to stay near linear."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    def within(blocks: Column) -> Column:
        def of_block(b: Column, i: Column, totals: Column) -> Column:
            led = F.concat(F.array(total(F.slice(totals, F.lit(1), i))), b)
            return let(led, lambda v: F.transform(b, lambda _, j: total(F.slice(v, F.lit(1), j + 2))))

        return let(
            F.transform(blocks, total),
            lambda totals: F.flatten(F.transform(blocks, lambda b, i: of_block(b, i, totals))),
        )

    def cut(v: Column) -> Column:
        last = ((F.size(v) - 1) / block).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(v, c * block + 1, F.lit(block)))

    return let(values, lambda v: let(cut(v), within))


def running_sum(values: Column) -> Column:
    return running(values, lambda a, x: a + x)


def located(text: Column, kind: int) -> Column:
    """The spans of one kind in a text: code points, end exclusive."""
    name, pattern, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(found, F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(size: Column) -> Column:
        widths = F.zip_with(F.slice(gaps, F.lit(1), F.size(size)), size, lambda g, n: g + n)
        return F.zip_with(
            running_sum(widths),
            size,
            lambda end, n: F.struct((end - n).alias("start"), F.lit(kind).alias("kind"), end.alias("end")),
        )

    every = let(lengths, spans)
    if name == "assign":  # a value of fewer than 8 characters is no secret, yet its text is used up
        value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), F.length)
        every = let(value, lambda v: F.filter(every, lambda _, i: F.get(v, i) >= 8))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(SPAN)).cast(SPAN)


def linked(parts: Column, reach: int) -> Column:
    """Strong parts, and the weak ones of scopes that hold an identifier and a secret."""
    letters = F.array(*[F.lit(letter) for _, _, letter in KINDS])

    def lettered(ends: Column) -> Column:
        def letter(p: Column, i: Column) -> Column:
            apart = (i > 0) & (p["start"] - F.get(ends, i - 1) > reach)
            return F.concat(F.when(apart, "|").otherwise(""), F.get(letters, p["kind"]))

        return F.transform(parts, letter)

    # A long part may reach beyond later ones, so the furthest end so far counts.
    furthest = running(F.transform(parts, lambda p: p["end"]), lambda a, x: F.greatest(a, x))
    scopes = F.split(F.array_join(let(furthest, lettered), ""), r"\|")
    marks = F.transform(scopes, lambda s: F.when(s.rlike("[Ii]") & s.rlike("[Ss]"), F.upper(s)).otherwise(s))
    return let(
        F.split(F.array_join(marks, ""), ""),
        lambda mark: F.filter(parts, lambda _, i: F.get(mark, i).rlike("[A-Z]")),
    )


def secret_spans(text: Column, reach: int = 200) -> Column:
    """Spans of all secrets in a text, ordered by start, then kind (an index into ``KINDS``)."""
    text = F.coalesce(text, F.lit(""))
    parts = F.array_sort(F.concat(*[located(text, k) for k in range(len(KINDS))]))
    weak = "|".join(f"(?:{pattern})" for _, pattern, _ in KINDS[:STRONG])
    # Without a strong part a scope still needs a weak identifier, so texts with neither are done.
    some = text.rlike(weak) | text.rlike(KINDS[STRONG][1])
    return F.when(some, let(parts, lambda p: linked(p, reach))).otherwise(F.array().cast(SPAN))


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and ``secrets`` (start, kind, end) of every row of ``docs``."""
    return docs.select("doc_id", secret_spans(F.col("text"), reach).alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(name) for name, _, _ in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redacted(text: Column, spans: Column, mark: str = "[SECRET]", block: int = 4096) -> Column:
    """The text with each stretch covered by spans replaced by ``mark``; null stays null.

    The text is cut into blocks once, so that what stands between two spans is found
    without counting characters from the start.
    """

    def joined(found: Column, blocks: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / block).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * block + 1, end - start)

        def kept(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(span["start"] >= before, F.concat(between(before, span["start"]), F.lit(mark))).otherwise("")

        rest = between(F.get(ends, F.size(ends) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(found, kept), ""), rest)

    def masked(found: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
        furthest = running(F.transform(found, lambda s: s["end"]), lambda a, x: F.greatest(a, x))
        whole = let(blocks, lambda b: let(furthest, lambda ends: joined(found, b, ends)))
        return F.when(F.size(found) > 0, whole).otherwise(text)

    return let(spans, masked)
