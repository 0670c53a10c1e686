"""Lenient decoding of JSON order payloads into typed columns.

A message decodes when its value is non-NULL, valid UTF-8 and a JSON object whose known
fields have usable types. Unknown fields are ignored and a repeated field takes its last
value (``spark.sql.variant.allowDuplicateKeys``). The rules per field:

* text fields (order_id, customer_id, product_id, status, event_time): a JSON string as is,
  a JSON number as it is written; absent or null gives NULL; object, array or boolean fails;
* quantity: an integer, integer text, or a fraction cut toward zero; it must fit 32 bits;
  absent or null gives 0; other text or a boolean fails;
* price: a number or numeric text ('NaN' allowed); absent or null gives 0.0; a boolean or
  other text fails.

All of it runs as JVM expressions (variant parsing and casts) inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import TEXT_FIELDS

# Text that counts as a number.
NUMBER_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*\z"

# Reasons a message is refused, in the order they are tested.
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
MISSING_KEY = "missing_key"
REJECT_REASONS = [TOMBSTONE, MALFORMED, NOT_OBJECT, BAD_FIELD, MISSING_KEY]


def value_text(value: Column) -> Column:
    """The value bytes as a string, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_payload(value: Column) -> Column:
    """Variant of the JSON payload; NULL for NULL, non-UTF-8 or unparsable values.

    Spark's parser stops after the first JSON value and ignores what follows. The text is
    therefore parsed as the first of two array elements, the second being its hash: text after
    the value would have to hold its own hash to go unnoticed.
    """
    text = value_text(value)
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def whole(v: Column) -> Column:
        return F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant"))

    # A one-element array names the parsed text, so that it is parsed once.
    return F.get(F.transform(F.array(pair), whole), 0)


def is_object(variant: Column) -> Column:
    return F.startswith(F.schema_of_variant(variant), F.lit("OBJECT"))


def _field(variant: Column, name: str) -> Column:
    return F.variant_get(variant, f"$.{name}", "variant")


def _kind(field: Column) -> Column:
    """Variant type name of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(field)


def _absent(field: Column) -> Column:
    return field.isNull() | F.is_variant_null(field)


def _non_scalar_or_bool(kind: Column) -> Column:
    return (kind == "BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _as_text(field: Column, kind: Column, name: str, payload: Column) -> Column:
    """A string as is; a number as it is written ("12.50", "1e3").

    The variant keeps a number's value, not its spelling, which is therefore taken from the last
    such field in the text. If that has another value, being nested deeper, or its name is written
    with escapes, plain digits stand in.
    """
    plain = F.try_variant_get(field, "$", "string")
    spelled = F.regexp_extract(payload, rf'(?s).*"\Q{name}\E"\s*:\s*(-?\d+(\.\d+)?([eE][+-]?\d+)?)\s*[,}}]', 1)
    same = spelled.try_cast("double") == F.try_variant_get(field, "$", "double")
    fraction = kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(fraction, F.when(same, spelled).otherwise(plain)).otherwise(plain)


def decoded_fields(variant: Column, payload: Column) -> dict[str, Column]:
    """Typed columns of a parsed ``payload`` (its text) plus ``_bad`` (true when a known field has an unusable type).

    The typed values are only meaningful where ``is_object(variant)`` holds and ``_bad`` is false.
    """
    out: dict[str, Column] = {}
    bad = []
    for name in TEXT_FIELDS:
        f = _field(variant, name)
        kind = _kind(f)
        out[name] = F.when(~_absent(f), _as_text(f, kind, name, payload))
        bad.append(~_absent(f) & _non_scalar_or_bool(kind))

    q = _field(variant, "quantity")
    q_val = F.try_variant_get(q, "$", "int")
    out["quantity"] = F.when(_absent(q), F.lit(0)).otherwise(q_val)
    bad.append(~_absent(q) & (_non_scalar_or_bool(_kind(q)) | q_val.isNull()))

    p = _field(variant, "price")
    # A cast from text would also take Java's number suffixes and hexadecimal numbers.
    numeric = (_kind(p) != "STRING") | F.try_variant_get(p, "$", "string").rlike(NUMBER_TEXT)
    p_val = F.when(numeric, F.try_variant_get(p, "$", "double"))
    out["price"] = F.when(_absent(p), F.lit(0.0)).otherwise(p_val)
    bad.append(~_absent(p) & (_non_scalar_or_bool(_kind(p)) | p_val.isNull()))

    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    out["_bad"] = any_bad
    return out


def extra_text_field(variant: Column, name: str, payload: Column) -> Column:
    """A payload field outside the order schema as text: a string as is, a number as its text, else NULL."""
    f = _field(variant, name)
    kind = _kind(f)
    usable = ~_absent(f) & ~_non_scalar_or_bool(kind)
    return F.when(usable, _as_text(f, kind, name, payload))


def reject_reason(value: Column, variant: Column, bad: Column, order_id: Column) -> Column:
    """First reason that refuses the message for the order table, NULL when it is kept."""
    return (
        F.when(value.isNull(), F.lit(TOMBSTONE))
        .when(variant.isNull(), F.lit(MALFORMED))
        .when(~is_object(variant), F.lit(NOT_OBJECT))
        .when(bad, F.lit(BAD_FIELD))
        .when(order_id.isNull(), F.lit(MISSING_KEY))
    )


def json_type_name(variant_kind: Column) -> Column:
    """JSON type (string, number, boolean, null, object, array) from a variant type name."""
    return (
        F.when(variant_kind == "STRING", F.lit("string"))
        .when(variant_kind == "BOOLEAN", F.lit("boolean"))
        .when(variant_kind == "VOID", F.lit("null"))
        .when(variant_kind.startswith("OBJECT"), F.lit("object"))
        .when(variant_kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
