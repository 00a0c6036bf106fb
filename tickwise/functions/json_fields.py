"""Reading the five tick fields from JSON text, coerced as the feed's own code does.

The feed's producer and consumer read a tick with a JSON tree's lenient
accessors: text fields take any scalar's text, numbers accept numeric text and
booleans, and anything else becomes zero. A field that is absent is an error.

Only standard JSON counts, and only one value: text after it makes it invalid.
Spark's parser stops behind the first value it reads, so the text is parsed as the
first element of an array whose second element is the text's own hash. Only when
exactly these two come back was the text one complete value.

Parsing uses ``from_json`` with every wanted field typed as VARIANT: other
fields (including very long ones) are skipped without being materialised, a
repeated key keeps its last value, and JSON ``null`` stays distinguishable from an
absent field.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICK_FIELDS = ("type", "code", "timestamp", "trade_price", "trade_volume")
#: Field of the second element, which holds the text's hash.
END = "_end"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Reasons a text is not a tick.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"


def keep_last_of_repeated_keys() -> None:
    """Let the active session read objects with repeated keys, also inside other values."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: Column) -> Column:
    """The text's only JSON value as a VARIANT, or null."""
    keep_last_of_repeated_keys()
    mark = F.xxhash64(text)
    at = lambda v, place, kind: F.try_variant_get(v, f"$[{place}]", kind)
    whole = lambda v: F.when((at(v, 1, "bigint") == mark) & at(v, 2, "variant").isNull(), at(v, 0, "variant"))
    return _evaluated_once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), whole)


def parse_fields(text: Column, fields=TICK_FIELDS) -> Column:
    """A struct with one VARIANT per wanted field; null when the text is not one JSON object."""
    keep_last_of_repeated_keys()
    mark = F.xxhash64(text)
    element = T.StructType([*(T.StructField(f, T.VariantType()) for f in fields), T.StructField(END, T.LongType())])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]")), T.ArrayType(element), JSON_OPTIONS)
    return _evaluated_once(parsed, lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))[END] == mark), F.get(p, F.lit(0))))


def _evaluated_once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_container(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def as_text(v: Column) -> Column:
    """A string as is, null as 'null', numbers and booleans as their text, containers as ''.

    The text is extracted once and tested first, so code generation shares it
    between the branches.
    """
    s = v.try_cast("string")
    return (F.when(s.isNull(), F.when(F.is_variant_null(v), F.lit("null")))
            .when((s.startswith("{") | s.startswith("[")) & _is_container(v), F.lit(""))
            .otherwise(s))


def as_long(v: Column) -> Column:
    """Integers as is, fractions and numeric text cut toward zero, true 1, anything else 0."""
    return F.coalesce(v.try_cast("bigint"), v.try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint"))


def as_double(v: Column) -> Column:
    """Finite numbers and their text as a double, true 1.0, anything else 0.0 (also the texts NaN and Infinity)."""
    number = v.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(F.lit(0.0))


def json_string_or_null(v: Column) -> Column:
    """The text of a field only when it holds a JSON string."""
    return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string"))


def reject_reason(text: Column, parsed: Column, fields=TICK_FIELDS) -> Column:
    """Why a text is not a tick, or null when it is one.

    ``not_json``: empty or invalid JSON; ``not_object``: valid JSON whose top
    level is not an object; ``missing_field``: an object lacking a field.
    """
    corrupt = parsed.isNull()
    valid_other = parse_value(text).isNotNull()
    missing = F.lit(False)
    for f in fields:
        missing = missing | parsed.getField(f).isNull()
    return (F.when(corrupt & valid_other, F.lit(NOT_OBJECT))
            .when(corrupt, F.lit(NOT_JSON))
            .when(missing, F.lit(MISSING_FIELD)))


COERCE = {"type": as_text, "code": as_text, "timestamp": as_long, "trade_price": as_double,
          "trade_volume": as_double}


def tick_values(parsed: Column, fields=TICK_FIELDS) -> list[Column]:
    """The coerced tick fields, named; only ``fields`` are computed."""
    return [COERCE[f](parsed.getField(f)).alias(f) for f in fields]


def read_once(text: Column, parsed: Column, extra: dict | None = None, fields=TICK_FIELDS) -> Column:
    """reason, the coerced ``fields`` and any ``extra`` columns, as one generator.

    ``inline`` over a one-element array evaluates the parse once per row, and
    filters on its outputs cannot be pushed below it into the parse. All five
    tick fields are checked for presence whichever of them are coerced.
    """
    cols = [reject_reason(text, parsed).alias("reason"), *tick_values(parsed, fields)]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    return F.inline(F.array(F.struct(*cols)))


def tick_json(type_: Column, code: Column, timestamp: Column, price: Column, volume: Column,
              price_name: str = "trade_price") -> Column:
    """A tick as compact JSON with fields in the order type, code, timestamp, price, volume."""
    return F.to_json(F.struct(type_.alias("type"), code.alias("code"), timestamp.alias("timestamp"),
                              price.alias(price_name), volume.alias("trade_volume")))
