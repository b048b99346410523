"""JSON payloads of the order and product topics.

Decoding reads the message bytes as UTF-8 against a declared schema. A value
that is null or not a complete JSON object yields null in every field; a
field of the wrong JSON type yields null in that field only, and the row is
kept. Encoding writes one JSON object per row with nulls written as JSON
null, never omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ordermill.functions.timeparse import format_event_time, parse_event_time
from ordermill.schemas import ORDER_EVENT

# Strict JSON: no single quotes, no bare NaN or Infinity.
_JSON_READ = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARK = "_end_of_payload"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def typed_payload(text: Column, schema: StructType = ORDER_EVENT) -> Column:
    """One typed parse of the payload, as the first element of a list that ends with a mark of the text.

    The parser stops after the first complete value and would not see what
    comes behind it. In the list, anything else breaks the document or adds an
    element, even when a field has the wrong type. A payload that closes the list
    itself cuts the mark off, and can't bring it along, as the mark is a hash of
    the payload.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f', {{"{_MARK}": '), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(wrapped, ArrayType(StructType([*schema.fields, StructField(_MARK, LongType())])), _JSON_READ)


def payload_object(typed: Column) -> Column:
    """The parsed object of :func:`typed_payload`; null if there is none."""
    return F.get(typed, F.lit(0))


def complete_object(typed: Column, text: Column) -> Column:
    """Whether the payload ``text`` is one complete JSON object, from its typed parse."""
    marked = F.get(typed, F.lit(1))[_MARK] == F.xxhash64(text)
    return F.coalesce((F.size(typed) == 2) & marked & payload_object(typed).isNotNull(), F.lit(False))


def decoded_columns(text: Column, schema: StructType = ORDER_EVENT) -> dict[str, Column]:
    """Each field of ``schema`` as its own column; null unless the payload is a complete JSON object.

    Every field is guarded by the object check on its own and all of them
    share one parse. A struct built straight from the parsed fields would be
    rewritten by the optimizer into a second parse with a narrower schema,
    parsing every payload twice.
    """
    typed = typed_payload(text, schema)
    ok, parsed = complete_object(typed, text), payload_object(typed)
    return {f.name: F.when(ok, parsed[f.name]).alias(f.name) for f in schema.fields}


def decode_fields(text: Column, schema: StructType = ORDER_EVENT) -> Column:
    """The payload as a struct of ``schema``; all-null unless a complete JSON object."""
    return F.struct(*decoded_columns(text, schema).values())


def decode_order_events(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode order messages: the six order fields, with the event time parsed.

    ``messages`` has a binary ``value`` column as a topic source gives it;
    ``keep`` names source columns carried along (for example the position).
    ``order_timestamp`` comes out as a UTC timestamp, null when malformed.
    """
    fields = decoded_columns(payload_text(F.col("value")))
    return messages.select(
        *[F.col(c) for c in keep],
        fields["order_id"],
        parse_event_time(fields["order_timestamp"]).alias("order_timestamp"),
        fields["user_id"],
        fields["product_id"],
        fields["quantity"],
        fields["status"],
    )


def encode_json_rows(df: DataFrame, columns=None) -> DataFrame:
    """One JSON object per row as a ``value`` column; nulls kept as JSON null."""
    cols = list(columns or df.columns)
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def order_payload(orders: DataFrame) -> DataFrame:
    """Order rows as topic payloads: event time as whole-second text, quantity a JSON integer."""
    shaped = orders.select(
        "order_id",
        format_event_time(F.col("order_timestamp")).alias("order_timestamp"),
        "user_id",
        "product_id",
        "quantity",
        "status",
    )
    return encode_json_rows(shaped)
