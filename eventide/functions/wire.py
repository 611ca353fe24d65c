"""The four-field JSON wire format of an event, decoded and encoded in the JVM.

A body is a valid event when, apart from surrounding JSON white space, it is
exactly one JSON object with no repeated member name (at any depth) whose
``customerId``, ``id``, ``eventType`` and ``staffId`` members are JSON strings.
Other members are ignored.

Spark's JSON parser, set up for variants, is strict about the grammar (no single quotes, bare
names, NaN, leading zeros, bad escapes or raw control characters) and rejects
repeated names, but it stops after the first value and ignores whatever text
follows.  Text after the object is therefore caught by parsing the body twice,
once as the only element of an array, ``[body]``, and once as the value of a
one-member object, ``{"w":body}``.  Trailing text that survives the first
wrapper must begin with ``,`` (more elements) or ``]``; to survive the second it
must begin with ``,`` followed by a string and ``:``, or with ``}``.  No
non-empty text survives both, so a body passes both parses exactly when it is
one JSON value, and the member checks then require that value to be an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.schemas import LOG_FIELDS, WIRE_FIELDS

# (wire member, log column) pairs, in wire order.
WIRE_COLUMNS = tuple(zip(WIRE_FIELDS, LOG_FIELDS))

_OPTS = {"ignoreNullFields": "false"}

# Strict grammar, and room for ignored members of any length.  Nesting stays
# bounded, since the parser recurses.
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "2000",
    "maxNumLen": "1000000000",
    "maxStringLen": "2000000000",
}


def _parse(text: Column) -> Column:
    """The text's first JSON value as a variant, or null if it is malformed."""
    return F.from_json(text, "variant", _STRICT)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_wire(df: DataFrame, payload: str = "payload", valid_col: str = "valid") -> DataFrame:
    """Add a boolean ``valid`` column and the four decoded log columns.

    Decoded columns are the exact strings of the members (escapes decoded, no
    trimming or case folding); they are null for invalid bodies.

    Each body is parsed exactly twice.  The parses are projected first and the
    validity flag and members are then unpacked from a one-element array with
    ``inline``: Catalyst pushes filters through projections by inlining their
    expressions, so a later ``where(valid)`` would otherwise re-run the parses
    inside the filter, but it cannot push a filter on generated columns below
    the generator.
    """
    body = F.col(payload)
    parsed = df.withColumns(
        {
            "__whole": _parse(F.concat(F.lit("["), body, F.lit("]"))).isNotNull(),
            "__obj": F.variant_get(
                _parse(F.concat(F.lit('{"w":'), body, F.lit("}"))), "$.w", "variant"
            ),
        }
    )
    obj = F.col("__obj")
    ok = F.col("__whole")
    for name, _ in WIRE_COLUMNS:
        ok = ok & (F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant")) == "STRING")
    ok = F.coalesce(ok, F.lit(False))
    checked = F.struct(
        ok.alias(valid_col),
        *[F.when(ok, F.variant_get(obj, f"$.{name}", "string")).alias(col) for name, col in WIRE_COLUMNS],
    )
    return parsed.select(*df.columns, F.inline(F.array(checked)))


def may_hold(payload: str, *texts: str) -> Column:
    """Whether a body may hold one of these strings, told without parsing it.

    JSON spells a string as it is between quotes, or with escapes.  A body with neither
    the quoted text nor a backslash therefore holds none of them.
    """
    found = F.col(payload).contains("\\")
    for text in texts:
        found = found | F.col(payload).contains(f'"{text}"')
    return found


def encode_wire(customer_id="customer_id", id="id", event_type="event_type", staff_id="staff_id") -> Column:
    """JSON text of one event in wire format; a null value is written as null."""
    obj = F.struct(
        _as_col(customer_id).alias("customerId"),
        _as_col(id).alias("id"),
        _as_col(event_type).alias("eventType"),
        _as_col(staff_id).alias("staffId"),
    )
    return F.to_json(obj, _OPTS)


def encode_wire_array(events: Column) -> Column:
    """JSON array text of an array of structs with the four log columns."""
    wire = F.transform(
        events,
        lambda e: F.struct(
            e["customer_id"].alias("customerId"),
            e["id"].alias("id"),
            e["event_type"].alias("eventType"),
            e["staff_id"].alias("staffId"),
        ),
    )
    return F.to_json(wire, _OPTS)
