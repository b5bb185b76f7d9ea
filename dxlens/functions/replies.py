"""Expressions that take a model reply apart.

A raw response is usually an envelope ``{"choices": [{"messages": ...}]}``
around the payload text; the payload may also sit under ``message``, come
bare, or be wrapped in a Markdown fence.  The payload is parsed into a
VARIANT so that irregular shapes (bare strings among objects, objects
instead of arrays) keep their good parts.

Parsing is the costly step.  Spark inlines a column into every place that
uses it unless the column is its own projection, so callers that use a
parse result more than once should first store :func:`parse_wrapped` in a
column and derive the rest from that column (as ``decode_replies`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended as a second array element to detect text after the JSON value:
# Spark's JSON reader stops after the first complete value and ignores the
# rest, so "{...} and some prose" would otherwise count as valid.
_END_MARK = "~dxlens:end-of-reply~"


def parse_wrapped(text: Column) -> Column:
    """``text`` parsed as ``[<text>, "<end mark>"]`` into a VARIANT."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))


def wrapped_ok(wrapped: Column) -> Column:
    """True when the wrapped parse holds exactly one value before the end
    mark: no trailing prose, no second value, not cut off.  Duplicate keys
    and trailing commas already fail the parse."""
    return F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False))


def wrapped_value(wrapped: Column, ok: Column, path: str = "$[0]", kind: str = "variant") -> Column:
    """The parsed value (or a path inside it) when ``ok``, else NULL."""
    return F.when(ok, F.try_variant_get(wrapped, path, kind))


def envelope_text(wrapped: Column, ok: Column, raw: Column) -> Column:
    """Reply text out of a parsed envelope.

    First of: ``choices[0].messages``, then ``choices[0].message`` (a JSON
    string gives its text, any other value its JSON text; JSON null counts
    as absent), else the raw response unchanged.  Keys are case-sensitive.
    """
    return F.coalesce(
        wrapped_value(wrapped, ok, "$[0].choices[0].messages", "string"),
        wrapped_value(wrapped, ok, "$[0].choices[0].message", "string"),
        raw,
    )


def response_text(raw: Column) -> Column:
    """Single-use form of :func:`envelope_text` straight from the raw text."""
    wrapped = parse_wrapped(raw)
    return envelope_text(wrapped, wrapped_ok(wrapped), raw)


def strip_fences(text: Column) -> Column:
    """Remove one leading ``^\\s*```[a-z]*\\s*`` and one trailing
    ``\\s*```\\s*$``.  Only lower-case tags are stripped."""
    head = F.regexp_replace(text, r"^\s*```[a-z]*\s*", "")
    return F.regexp_replace(head, r"\s*```\s*$", "")


def variant_string(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"),
                  F.variant_get(node, "$", "string"))


def variant_array_size(v: Column, path: str, missing: int | None = 0) -> Column:
    """Element count at ``path``: array size; ``missing`` when the key is
    absent (or ``v`` is NULL); NULL for JSON null or any non-array."""
    node = F.try_variant_get(v, path, "variant")
    size = F.array_size(F.try_variant_get(node, "$", "array<variant>"))
    if missing is None:
        return size
    return F.when(node.isNull(), F.lit(missing).cast("bigint")).otherwise(size.cast("bigint"))


def evidence_date(item: Column) -> Column:
    """Date of an evidence item when it is a real date written as YYYY-MM-DD, else NULL."""
    date = variant_string(item, "$.date")
    return F.when(date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date"))
