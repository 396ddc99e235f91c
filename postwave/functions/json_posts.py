"""Decoding post JSON under a fixed schema.

The schema is applied on read and never inferred. A field that is missing, null or of
the wrong JSON type decodes to null while the other fields are kept; a payload that is
not exactly one JSON object decodes to nulls. A JSON number where text is declared
becomes its text, and an object inside the hashtag list becomes its JSON text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, VariantType)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The fixed post schema: eighteen leaves, every one nullable.
POST_SCHEMA = _struct(
    ("created_at", StringType()),
    ("id", LongType()),
    ("text", StringType()),
    ("source", StringType()),
    ("timestamp_ms", StringType()),
    ("user", _struct(
        ("id", LongType()),
        ("name", StringType()),
        ("location", StringType()),
        ("url", StringType()),
        ("description", StringType()),
        ("followers_count", IntegerType()),
        ("friends_count", IntegerType()),
        ("favourites_count", IntegerType()),
        ("lang", StringType()),
        ("reply_count", IntegerType()),
        ("retweet_count", IntegerType()),
        ("favorite_count", IntegerType()),
    )),
    ("entities", _struct(("hashtags", ArrayType(StringType(), True)))),
)

# The fuller post the live feed delivers, as needed to flatten it into a delimited record.
FEED_POST_SCHEMA = _struct(
    ("created_at", StringType()),
    ("id", LongType()),
    ("text", StringType()),
    ("in_reply_to_status_id", LongType()),
    ("in_reply_to_user_id", LongType()),
    ("user", _struct(
        ("id", LongType()),
        ("name", StringType()),
        ("location", StringType()),
        ("url", StringType()),
        ("description", StringType()),
        ("followers_count", LongType()),
        ("friends_count", LongType()),
        ("favourites_count", LongType()),
        ("statuses_count", LongType()),
        ("created_at", StringType()),
        ("lang", StringType()),
    )),
    ("geo", _struct(("coordinates", ArrayType(DoubleType(), True)))),
    ("place", StringType()),
    ("retweet_count", LongType()),
    ("favorite_count", LongType()),
    ("lang", StringType()),
    ("timestamp_ms", StringType()),
)

# Strict JSON: Spark's reader would otherwise also accept single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def narrow_schema(paths: Iterable[str], schema: StructType = POST_SCHEMA) -> StructType:
    """The part of ``schema`` holding only the given dotted paths.

    Decoding only the fields a job reads lets the JSON parser skip the rest.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        sub = wanted[field.name]
        if sub and isinstance(field.dataType, StructType):
            fields.append(StructField(field.name, narrow_schema(sub, field.dataType), True))
        else:
            fields.append(field)
    return StructType(fields)


def payload_text(value: Column | str = "value") -> Column:
    """A topic payload as UTF-8 text, unchanged; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def _listed(text: Column) -> Column:
    """The text as the only member of a JSON list: text after the first value then breaks the list."""
    return F.concat(F.lit("["), text, F.lit("]"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _variants(schema: StructType) -> StructType:
    """The text fields of ``schema``, read with the type that each value has."""
    fields = [StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else _variants(f.dataType))
              for f in schema.fields if isinstance(f.dataType, (StringType, StructType))]
    return StructType([f for f in fields if f.dataType != StructType([])])


def _texts(value: Column, schema: StructType) -> list[Column]:
    fields = [(value.getField(f.name), f.dataType) for f in schema.fields]
    return [x for field, kind in fields
            for x in ([field] if isinstance(kind, StringType) else _texts(field, kind) if isinstance(kind, StructType) else [])]


def _without_other_types(value: Column, typed: Column, schema: StructType) -> Column:
    """``value`` with null for each text field in which ``typed`` has an object, a list or a truth value."""
    fields = []
    for f in schema.fields:
        own = value.getField(f.name)
        if isinstance(f.dataType, StringType):
            own = F.when(~F.coalesce(F.schema_of_variant(typed.getField(f.name)), F.lit("")).rlike("^(OBJECT|ARRAY|BOOLEAN)"), own)
        elif isinstance(f.dataType, StructType) and _variants(f.dataType).fields:
            own = _without_other_types(own, typed.getField(f.name), f.dataType)
        fields.append(own.alias(f.name))
    return F.when(value.isNotNull(), F.struct(*fields))


def decode_json(text: Column, schema: StructType = POST_SCHEMA) -> Column:
    """Parse JSON text under ``schema``; see the module notes for ill-fitting input.

    Spark turns any JSON value into text where text is declared. Only where such a text looks
    like an object, a list or a truth value is the payload read again with its own types.
    """
    def checked(values: Column) -> Column:
        value = F.get(values, F.lit(0))
        if not _variants(schema).fields:
            return F.when(F.size(values) == 1, value)
        doubtful = F.lit(False)
        for field in _texts(value, schema):
            doubtful = doubtful | F.coalesce(F.substring(field, 1, 1).isin("{", "[") | field.isin("true", "false"), F.lit(False))
        typed = F.from_json(_listed(text), ArrayType(_variants(schema)), JSON_OPTIONS)
        strict = _bound(F.get(typed, F.lit(0)), lambda own: _without_other_types(value, own, schema))
        return F.when(F.size(values) == 1, F.when(doubtful, strict).otherwise(value))

    return _bound(F.from_json(_listed(text), ArrayType(schema), JSON_OPTIONS), checked)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object, false otherwise (null included)."""
    return decode_json(text, _struct(("id", LongType()))).isNotNull()


def member_names(text: Column) -> Column:
    """The names of the top-level members of a JSON object, null for all other text."""
    return F.when(is_json_object(text), F.json_object_keys(text))


def first_member(text: Column) -> Column:
    """Name of the first top-level member of a JSON object, null if there is none."""
    return F.try_element_at(member_names(text), F.lit(1))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(text.rlike(r"^\s*\z"), F.lit(True))
