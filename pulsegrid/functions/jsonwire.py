"""Decode JSON message bodies with exact JSON types.

``from_json`` into a struct of VARIANT fields keeps each key's JSON type, so a
number, a quoted number, ``null`` and an absent key can be told apart, and a
bare ``NaN`` token stays a double. A corrupt-record column marks bodies that
are not one well-formed JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_body"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    # Plain JSON only: single-quoted strings and leading zeros are errors.
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def body_text(col: Column | str) -> Column:
    """A binary body as text, bytes that aren't UTF-8 included (see :func:`readable`); a null body stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def readable(text: Column | str) -> Column:
    """Text with a replacement character for every byte that isn't UTF-8."""
    return F.make_valid_utf8(text)


def with_object(df: DataFrame, text: str, keys: Sequence[str], name: str = "_j") -> DataFrame:
    """Parse column ``text`` as one JSON object; ``name`` holds ``keys`` (exact case) as VARIANTs.

    An absent key is a SQL null, a JSON ``null`` a VARIANT null. ``name`` is null unless
    the text is UTF-8, one well-formed object and nothing else. The parser stops after the
    first value, so the text is parsed as the one element of an array that a second
    member follows. Its value is a hash of the text: no text can close the array and
    supply that member itself.
    """
    return _with_whole(df, text, "STRUCT<" + ", ".join(f"`{k}`: VARIANT" for k in keys) + ">", name)


def with_members(df: DataFrame, text: str, name: str = "_m") -> DataFrame:
    """Parse column ``text`` like :func:`with_object`; ``name`` maps every key of the object to its VARIANT.

    Repeated keys stand in it as often as in the text, in order.
    """
    return _with_whole(df, text, "MAP<STRING, VARIANT>", name)


def _with_whole(df: DataFrame, text: str, kind: str, name: str) -> DataFrame:
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"o":['), F.col(text), F.lit('],"end":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, f"o ARRAY<{kind}>, end BIGINT, `{CORRUPT_FIELD}` STRING", _JSON_OPTIONS)
    w = F.col("_wrapped")
    whole = F.is_valid_utf8(text) & w[CORRUPT_FIELD].isNull() & (w["end"] == mark) & (F.size(w["o"]) == 1)
    return df.withColumn("_wrapped", parsed).withColumn(name, F.when(whole, F.get(w["o"], 0))).drop("_wrapped")


def type_is_integer(t: Column) -> Column:
    """True for the JSON type name of an integer literal.

    Integer literals parse to an integer type. A number written with a
    fraction, even ``40.0``, parses to a DECIMAL (trailing zeros dropped), so
    it is not an integer here; integer literals too large for BIGINT also
    parse to DECIMAL and lie outside INT range anyway.
    """
    return t.isin(*_INTEGER_TYPES)


def type_is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL(")


def type_name(t: Column) -> Column:
    """The name that JSON itself has for a type: number, string, boolean, object, array or null."""
    return (
        F.when(t.isNull() | type_is_null(t), "null").when(type_is_number(t), "number").when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean").when(t.startswith("ARRAY"), "array").otherwise("object"))


def type_is_null(t: Column) -> Column:
    return t == F.lit("VOID")


def string_of_type(value: Column, t: Column) -> Column:
    """The content of a JSON string, given the value's type name; null for other types."""
    return F.when(t == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def number_of_type(value: Column, t: Column) -> Column:
    """A JSON number as DOUBLE (NaN kept), given the value's type name; null for other types."""
    return F.when(type_is_number(t), F.try_variant_get(value, "$", "double"))


def int_id_of_type(value: Column, t: Column) -> Column:
    """An integer number or a string of ASCII digits within INT range, given the value's type name."""
    from_number = F.when(type_is_integer(t), F.try_variant_get(value, "$", "int"))
    return F.coalesce(from_number, digit_string_to_int(string_of_type(value, t)))


def json_type(value: Column) -> Column:
    """The JSON type name of a VARIANT value, such as BIGINT, DOUBLE, STRING or VOID."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_json_number(value: Column) -> Column:
    return type_is_number(json_type(value))


def as_string(value: Column) -> Column:
    """The content of a JSON string; null for any other type."""
    return string_of_type(value, json_type(value))


def as_number(value: Column) -> Column:
    """A JSON number as DOUBLE (NaN kept); null for any other type."""
    return number_of_type(value, json_type(value))


def as_text(value: Column, key: str, body: Column) -> Column:
    """A string's content or a number's JSON text; null for other types.

    Parsing keeps the text of integers only. That of others, such as ``40.0`` or ``1e2``, is
    read from the body.
    """
    t = json_type(value)
    # Non-finite numbers (a bare NaN or Infinity token) print quoted; keep their bare text.
    number_text = F.regexp_replace(F.to_json(value), r'^"(.*)"$', "$1")
    return (
        F.when(t == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
        .when(type_is_integer(t) & (number_text != "0"), number_text)  # -0 is an integer too
        .when(type_is_number(t), F.coalesce(member_text(body, key), number_text))
    )


# The parts of a JSON text that matter for finding a member: escapes, quotes, brackets, colons and commas, and what is between.
_JSON_PARTS = r'\\.|"|[{}\[\]:,]|[^\\"{}\[\]:,]+'


def member_text(body: Column, key: str) -> Column:
    """The text of the number, or other bare value, that a JSON object has under ``key``; null if it has none.

    Members of objects further inside don't count, and the last of several equal keys does. The body
    is read part by part, so use this only where the parsed value isn't enough.
    """
    start = F.struct(
        F.lit(0).alias("depth"), F.lit(False).alias("quoted"), F.lit("").alias("name"), F.lit("").alias("text"),
        F.lit(None).cast("string").alias("found"))

    def read(s: Column, part: Column) -> Column:
        bare = ~s["quoted"]
        opens, closes = bare & part.isin("{", "["), bare & part.isin("}", "]")
        top = s["depth"] == 1
        named, ends = bare & top & (part == ":"), top & (closes | bare & (part == ","))
        own = ends & (s["name"] == F.lit(f'"{key}"')) & (s["text"] != "")
        return F.struct(
            (s["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
            (s["quoted"] != (part == F.lit('"'))).alias("quoted"),
            F.when(named, s["text"]).when(ends, F.lit("")).otherwise(s["name"]).alias("name"),
            F.when(named | ends | opens | ~top, F.lit("")).when(s["quoted"], F.concat(s["text"], part))
            .otherwise(F.concat(s["text"], F.trim(F.translate(part, "\t\r\n", "   ")))).alias("text"),
            F.when(own, s["text"]).otherwise(s["found"]).alias("found"))

    return F.aggregate(F.regexp_extract_all(body, F.lit(_JSON_PARTS), F.lit(0)), start, read, lambda s: s["found"])


def as_int_id(value: Column) -> Column:
    """An id given as an integer number or a string of ASCII digits, within INT range.

    Anything else (fractions, other text, out of range, other types) is null.
    """
    return int_id_of_type(value, json_type(value))


def digit_string_to_int(text: Column) -> Column:
    """A string of ASCII digits (leading zeros allowed) as INT; null if not such a string or out of range.

    Up to nine digits always fit, so the common case is one pattern test and
    a cast; longer strings drop leading zeros and compare with INT's maximum.
    """
    trimmed = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    in_range = (F.length(trimmed) < 10) | (
        (F.length(trimmed) == 10) & (trimmed <= F.lit(str(INT_MAX)))
    )
    return (
        F.when(text.rlike(r"^[0-9]{1,9}\z"), text.cast("int"))
        .when(text.rlike(r"^[0-9]+\z") & in_range, trimmed.cast("int"))
    )
