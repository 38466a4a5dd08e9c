"""Parsing of message payloads and delivered text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.schemas import USER_EVENT_FIELDS

#: A whole number with optional blanks around it: optional minus sign, then digits.
WHOLE_NUMBER_PATTERN = r"^\s*(-?[0-9]+)\s*$"

#: A money amount: optional minus sign, digits, optional decimal part; nothing else.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

#: Epoch milliseconds written as digits.
EPOCH_DIGITS_PATTERN = r"^[0-9]+$"

#: A whole ISO-8601 date-time.  Spark's own cast also reads a bare time of day or a month.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def whole_number(col: Column | str) -> Column:
    """The whole number a text spells, as ``bigint``; null for any other text.

    Blanks around the digits are ignored.  Decimals, signs other than a leading minus,
    letters and numbers beyond the 64-bit range all give null.  Text that is just how the
    number would be written needs no pattern, which is many times slower than a cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    number = c.try_cast("bigint")
    return F.when(number.cast("string") == c, number).otherwise(F.regexp_extract(c, WHOLE_NUMBER_PATTERN, 1).try_cast("bigint"))


_JSON_KIND = {
    T.LongType(): "BIGINT",
    T.IntegerType(): "BIGINT",
    T.StringType(): "STRING",
    T.BooleanType(): "BOOLEAN",
}


def parsed_json(text: Column | str) -> Column:
    """The payload parsed into a variant; null unless the whole text is one JSON value.

    The parser ignores what follows a complete value.  Nothing can follow the value and
    still leave it both the only element of a list and the only field of an object.  An object
    whose only closing brace is the last character ends there, so it is parsed just once.
    """
    t = F.col(text) if isinstance(text, str) else text
    element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    alone = F.variant_get(element, "$[1]", "variant").isNull() & field.isNotNull()
    flat_object = F.startswith(t, F.lit("{")) & (F.instr(t, "}") == F.length(t))
    return F.when(flat_object, F.try_parse_json(t)).when(alone, F.variant_get(element, "$[0]", "variant"))


def json_user_fields(text: Column | str, doc: Column | str | None = None) -> list[Column]:
    """The user-event fields of a JSON payload, one typed column per field.

    The text must be one complete JSON object.  A field keeps its value only when the
    JSON value has the field's own kind: a whole number for the numeric fields, a
    string for the text fields, ``true``/``false`` for ``isActive``.  Absent fields,
    JSON nulls, quoted numbers, fractions and numbers outside the column's range give
    null; unknown fields are ignored and names match exactly.  ``doc`` is the payload
    already parsed by ``parsed_json`` (computed in an earlier projection, so each
    payload is parsed once).
    """
    t = F.col(text) if isinstance(text, str) else text
    doc = parsed_json(t) if doc is None else (F.col(doc) if isinstance(doc, str) else doc)
    cols = []
    for name, dtype in USER_EVENT_FIELDS:
        path = f"$.{name}"
        value = F.variant_get(doc, path, "variant")  # null unless the payload is an object
        kind_ok = F.schema_of_variant(value) == F.lit(_JSON_KIND[dtype])
        typed = F.try_variant_get(doc, path, dtype.simpleString())
        cols.append(F.when(kind_ok, typed).alias(name))
    return cols


def decimal_amount(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A money amount written as plain decimal text, else null (separators included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(T.DecimalType(precision, scale)))


def epoch_ms_or_iso(col: Column | str) -> Column:
    """Event time in epoch milliseconds from text that holds either epoch-millisecond
    digits or an ISO-8601 UTC date-time; null for anything else."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    digits = F.when(c.rlike(EPOCH_DIGITS_PATTERN), c.try_cast("bigint"))
    iso = F.when(c.rlike(ISO_TIME_PATTERN), F.unix_millis(F.try_to_timestamp(c)))
    return F.coalesce(digits, iso)
