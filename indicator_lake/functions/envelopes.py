"""Inspection and flattening of API answer bodies.

An envelope is a JSON object whose ``value`` member is a non-empty array of
objects. One parser decides the status, counts the elements and reads them, so
what is classed as usable can always be flattened. It has no size limit, keeps
numbers exactly as written in the body (Spark's JSON readers rewrite ``1.50`` as
``1.5``), and takes the last of repeated keys.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package, small_batches

MALFORMED, MISSING_VALUE, EMPTY_VALUE, NON_OBJECT, OK = (
    "malformed", "missing_value", "empty_value", "non_object", "ok")


def inspect(body: str | None) -> tuple[str, int | None]:
    """Status of an answer body, and the length of ``value`` when that is an array.

    Checked in order: 'malformed' (null or not JSON), 'missing_value' (not an
    object, or no case-sensitive key ``value``), 'empty_value' (value null, not
    an array or empty), 'non_object' (an element is not an object, null
    included), 'ok'.
    """
    try:
        doc = parse_body(body)
    except (TypeError, ValueError, RecursionError):
        return MALFORMED, None
    if not isinstance(doc, dict) or "value" not in doc:
        return MISSING_VALUE, None
    value = doc["value"]
    if not isinstance(value, list):
        return EMPTY_VALUE, None
    if not value:
        return EMPTY_VALUE, 0
    return (OK if all(isinstance(e, dict) for e in value) else NON_OBJECT), len(value)


def inspected(body: str | Column) -> Column:
    """Struct of ``status`` and ``n`` (see :func:`inspect`).

    Marked as not deterministic so that Spark parses each body once, instead of
    once for a filter on the status and again for the output.
    """
    spark = SparkSession.getActiveSession()
    ship_package(spark)
    small_batches(spark)

    @F.arrow_udf("status string, n int")
    def parse(bodies: pa.Array) -> pa.Array:
        found = [inspect(b.as_py()) for b in bodies]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())],
                                          names=["status", "n"])

    return parse.asNondeterministic()(F.col(body) if isinstance(body, str) else body)


def envelope_status(body: str | Column) -> Column:
    """Status of an answer body (see :func:`inspect`)."""
    return inspected(body)["status"]


def value_length(body: str | Column) -> Column:
    """Length of the ``value`` array, null when it is not an array."""
    return inspected(body)["n"]


# Python helpers used inside Arrow-batched tasks ---------------------------

class _Literal(str):
    """A JSON number kept as the text it was written with."""


def _compact(v) -> str:
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def field_text(v):
    """An element member as text: strings unchanged, numbers as written, booleans
    'true'/'false', objects and arrays as compact JSON; null stays null.

    Half of a surrogate pair, which JSON can escape but no text can hold, becomes '?'.
    """
    text = _field_text(v)
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _field_text(v):
    if v is None:
        return None
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, str):
        return v
    if v is True:
        return "true"
    if v is False:
        return "false"
    return _compact(v)


def _no_json(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_body(body: str):
    """Parse a body keeping number literals as written; NaN and infinities are not JSON."""
    return json.loads(body, parse_float=_Literal, parse_int=_Literal, parse_constant=_no_json)


def elements(body: str) -> list:
    """The ``value`` elements of an ok envelope, in order."""
    doc = parse_body(body)
    return doc["value"]
