"""Strict JSON verdicts for landed objects.

The landing validator accepts a body only when it is exactly one JSON value
(RFC 8259 grammar, also allowing the literals ``NaN``, ``Infinity`` and
``-Infinity`` and repeated member names), optionally surrounded by space, tab,
CR or LF.  An empty body or a leading byte-order mark fails.

Spark's own JSON readers are deliberately lenient (they accept trailing text
and single quotes) and its variant parser rejects ``NaN`` and repeated names,
so neither can give this verdict.  Python's ``json`` module implements exactly
this grammar, so the verdict is computed by one Arrow UDF that returns a handful
of small fields per body; extracting values is left to Spark's ``from_json`` on
the JVM.  Bodies are the bulk of the data and neighbours in the log can all be
large (a backfill lands months), so a worker turns them into Python text one at a
time: besides the Arrow batch, whose bytes Spark bounds, it holds a single body.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The six parallel hourly arrays of a RAW document, in document order.
HOURLY_FIELDS = (
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
)

# Shape classes of a RAW document, from worst to best.
UNPARSEABLE = "unparseable"
NOT_OBJECT = "not_object"
MISSING = "missing"
RAGGED = "ragged"

INSPECTION = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("has_hourly", T.BooleanType()),
        T.StructField("problem", T.StringType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
    ]
)


def _inspect_one(body):
    """(valid, is_object, has_hourly, problem, missing) for one body."""
    if body is None:
        return (False, False, False, UNPARSEABLE, [])
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return (False, False, False, UNPARSEABLE, [])
    if not isinstance(value, dict):
        return (True, False, False, NOT_OBJECT, [])
    missing = []
    ingestion = value.get("_ingestion")
    if not isinstance(ingestion, dict):
        missing.append("_ingestion")
    hourly = value.get("hourly")
    lengths = set()
    if not isinstance(hourly, dict):
        missing.append("hourly")
    else:
        for name in HOURLY_FIELDS:
            member = hourly.get(name)
            if isinstance(member, list):
                lengths.add(len(member))
            else:
                missing.append(f"hourly.{name}")
    if missing:
        return (True, True, "hourly" in value, MISSING, sorted(missing))
    if len(lengths) > 1:
        return (True, True, True, RAGGED, [])
    return (True, True, True, None, [])


_INSPECTION_ARROW = pa.struct([
    ("valid", pa.bool_()), ("is_object", pa.bool_()), ("has_hourly", pa.bool_()),
    ("problem", pa.string()), ("missing", pa.list_(pa.string())),
])


def _inspect_array(bodies: pa.Array) -> pa.Array:
    names = INSPECTION.names
    return pa.array([dict(zip(names, _inspect_one(b.as_py()))) for b in bodies], _INSPECTION_ARROW)


# Declared non-deterministic only so that the optimizer keeps a filter on
# the verdict where it is written: pushed below a join it would parse every
# write, including the replaced ones the join removes.
_inspect_batch = F.arrow_udf(_inspect_array, INSPECTION).asNondeterministic()


def inspect_json(body: Column | str) -> Column:
    """Struct column describing a body.

    ``valid``       the body passes the strict JSON rule;
    ``is_object``   it is a valid JSON object;
    ``has_hourly``  it is a valid object with a member ``hourly``;
    ``problem``     NULL for a sound RAW document, else ``unparseable``,
                    ``not_object``, ``missing`` or ``ragged``;
    ``missing``     for ``missing``, the offending member names, sorted
                    (``_ingestion``, ``hourly`` or ``hourly.<name>``).
    """
    return _inspect_batch(F.col(body) if isinstance(body, str) else body)


_TYPE_NAMES = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
               int: "integer", float: "decimal"}


def _value_types(body):
    """Distinct (path, type) pairs of all values in a body; None if it is no sound JSON."""
    try:
        # Objects become tuples of pairs, so that a repeated member keeps all its values.
        whole = json.loads(body, object_pairs_hook=tuple)
    except (TypeError, ValueError, RecursionError):
        return None
    found = set()
    waiting = [("$", [whole])]
    while waiting:
        path, values = waiting.pop()
        kinds = set(map(type, values))
        found.update((path, _TYPE_NAMES[kind]) for kind in kinds)
        if list in kinds:
            elements = [e for v in values if type(v) is list for e in v]
            if elements:
                waiting.append((f"{path}[]", elements))
        if tuple in kinds:
            members = {}
            for name, value in (pair for v in values if type(v) is tuple for pair in v):
                members.setdefault(name, []).append(value)
            waiting += [(f"{path}.{name}", held) for name, held in members.items()]
    return [{"path": p.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), "type": t} for p, t in found]


VALUE_TYPES = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())])
)


_VALUE_TYPES_ARROW = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))


@F.arrow_udf(VALUE_TYPES)
def _value_types_batch(bodies: pa.Array) -> pa.Array:
    return pa.array([_value_types(b.as_py()) for b in bodies], _VALUE_TYPES_ARROW)


def value_types(body: Column | str) -> Column:
    """Array of the distinct ``path`` and ``type`` of all values in a body.

    The whole body has path ``$``; a member adds ``.`` and its name, an array element
    ``[]``.  Types are object, array, string, boolean, null, integer, and decimal for numbers
    with a point or exponent, NaN and infinities.  Half of a surrogate pair in a name shows as
    U+FFFD.  NULL where the body fails the strict JSON rule."""
    return _value_types_batch(F.col(body) if isinstance(body, str) else body)


def strict_json_ok(body: str) -> bool:
    """Plain-Python form of the JSON rule, for small driver-side checks."""
    return _inspect_one(body)[0]


def is_archive_reply(body: str | None) -> bool:
    """Whether a reply's body is a JSON object with a member ``hourly``."""
    return _inspect_one(body)[2]
