"""Column functions over message bytes and JSON payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylayers.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA


def decode_utf8(col: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL, nothing is trimmed."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def parse_payload(json_col: Column | str, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Permissive JSON parse against a fixed schema.

    Keys match case-sensitively and the last of a repeated key wins. A number or object where
    text is expected yields its JSON text, a quoted or non-numeric amount yields NULL, and
    anything that is not exactly one complete object yields a struct of NULLs (NULL for blank or
    NULL text).
    """
    text = F.col(json_col) if isinstance(json_col, str) else json_col
    numbers = {f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)}

    def checked(record: Column) -> Column:
        return F.struct(*(
            (_last_number(text, f.name, record[f.name]) if f.name in numbers else record[f.name]).alias(f.name)
            for f in schema.fields
        ))

    nothing = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
    marked = T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())])
    return F.coalesce(_only_object(text, marked, lambda mark: mark[_END].isNotNull(), checked), F.when(text.rlike(r"\S"), nothing))


_END = "_end"


def _only_object(text: Column, kind: T.DataType, ends: Callable[[Column], Column], use: Callable[[Column], Column]) -> Column:
    """``use`` applied to the text's one complete JSON object; NULL for any other text.

    Spark's reader ignores what follows a first object, so the text is read as the first element of
    an array whose second is a mark. A text that closes the array itself, or that goes on after its
    object, doesn't leave the mark in second place; ``ends`` finds it in an element. The outer array
    makes Spark read the text once.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(kind))
    return F.transform(F.array(found), lambda a: F.when((F.size(a) == 2) & ends(a[1]), use(a[0])))[0]


def _last_number(text: Column, name: str, value: Column) -> Column:
    """A parsed number, or NULL if the key's last value is no number.

    Spark reads a quoted "NaN" as a number, and keeps an earlier number if a repeated key ends with
    text. Both are rare, so the text is only looked at again when they are possible.
    """
    key = f'"{name}"'
    # Bytes are as good as characters here, and a text knows its bytes without counting.
    repeated = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(key), F.lit(""))) > len(key)
    last = F.from_json(text, T.StructType([T.StructField(name, T.StringType())]))[name]
    endless = F.isnan(value) | (F.abs(value) == float("inf"))
    # Strict JSON has no literal NaN or Infinity, so in a strictly valid text the value was quoted.
    return (
        F.when(value.isNull(), None)
        .when(endless, F.when(F.try_parse_json(text).isNull(), value))
        .when(repeated, F.when(last.try_cast("double") == value, value))
        .otherwise(value)
    )


def encode_value(*fields: str) -> Column:
    """The record as one compact JSON object in UTF-8 bytes; NULL fields are omitted.

    NaN and infinite numbers are written as bare literals, which the parse tells from text.
    """
    names = fields or tuple(PAYLOAD_FIELDS)
    numbers = "|".join(f.name for f in PAYLOAD_SCHEMA.fields if isinstance(f.dataType, T.DoubleType))
    record = F.to_json(F.struct(*[F.col(n) for n in names]))
    return F.regexp_replace(record, rf'"({numbers})":"(NaN|-?Infinity)"', '"$1":$2').cast("binary")


def encode_key(col: str = "card_id") -> Column:
    """The message key: the card id as UTF-8 bytes, NULL when there is none."""
    return F.col(col).cast("binary")


def content_digest(text: Column | str) -> Column:
    """SHA-256 of a text as 32 bytes: a compact stand-in for long message text in grouping keys,
    so shuffles carry the digest instead of the text. NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(c, 256))


_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def object_keys(json_col: Column | str) -> Column:
    """Distinct top-level keys of a complete JSON object; NULL for anything else.

    The text is read by the same permissive reader as the payload parse (so a NaN literal is
    accepted as it is there), into a map from key to raw value text.
    """
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    return _only_object(
        c, _ANY_OBJECT, lambda mark: F.map_contains_key(mark, _END), lambda found: F.array_distinct(F.map_keys(found))
    )


def is_json_object(json_col: Column | str) -> Column:
    """True when the text is one complete JSON object."""
    return object_keys(json_col).isNotNull()


_AMOUNT_AS_TEXT = T.StructType([T.StructField("amount", T.StringType())])


def amount_fault(json_col: Column | str, amount: Column | str = "amount") -> Column:
    """Why a parsed amount is unusable: 'missing', 'not_a_number', 'nan', or NULL when fine.

    The amount is parsed a second time as text: a JSON number or any other token yields text,
    a missing key or JSON null yields NULL. Text with no numeric reading is 'not_a_number'.
    """
    raw = F.from_json(F.col(json_col) if isinstance(json_col, str) else json_col, _AMOUNT_AS_TEXT)["amount"]
    value = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("not_a_number"))
        .when(F.isnan(value), F.lit("nan"))
    )
