"""Strict, typed access to JSON text through Spark's variant type.

Parse once into a column with :func:`parse_object` and read the members from that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName, as_column

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_OR_OTHER_TOKEN = rf'[-\d][-+.\deE]*+|(?:{_STRING_LITERAL}|[^-\d"]++)++'
# Insignificant whitespace is adjacent to punctuation or a text boundary; most inputs have none.
_POSSIBLE_STRUCTURAL_WHITESPACE = r"\s(?:[,:}\]]|\z|(?<![^,:{\[]\s))"

# JSON type names, keyed by the prefix of the SQL type that Spark reports for a variant value.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_value(text: ColumnOrName) -> Column:
    """Parse text as a variant; return null unless it is exactly one valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as ``[text, hash of text]``: the hash is the second element only if there is none.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    # Bind the pair to a lambda argument so that it is parsed once despite being referenced twice.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def parse_object(text: ColumnOrName) -> Column:
    """Parse text as a variant; return null unless it is exactly one valid JSON object."""
    text = as_column(text)
    # Fast path: if the only closing brace is the last character, there is no trailing content.
    is_flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    return F.when(is_flat, F.try_parse_json(text)).when(
        text.rlike(r"\A\s*\{"), parse_value(text)
    )


def compact(text: ColumnOrName) -> Column:
    """Minify JSON, preserving the formatting of values; return null for invalid JSON."""
    text = as_column(text)
    stripped = F.regexp_replace(text, rf"({_STRING_LITERAL})|\s+", "$1")
    return F.when(
        parse_value(text).isNotNull(),
        F.when(text.rlike(_POSSIBLE_STRUCTURAL_WHITESPACE), stripped).otherwise(text),
    )


def members(document: ColumnOrName) -> Column:
    """Convert a parsed object to a map from member name to variant value."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def member(document: ColumnOrName, name: str) -> Column:
    """Return an object member as a variant, or null if missing. Dots in ``name`` are literal."""
    if name.isidentifier():
        return F.try_variant_get(document, f"$.{name}", "variant")
    return F.try_element_at(members(document), F.lit(name))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return F.try_element_at(type_names, F.schema_of_variant(value).substr(1, 3))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    # Any variant can be cast to string, but only a JSON string can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def as_whole_number(value: Column) -> Column:
    """Return a 64-bit JSON integer with no fraction or exponent as a bigint, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def canonicalise_members(text: ColumnOrName) -> Column:
    """Map each member of a valid JSON object to a canonical string for equality comparison.

    Whitespace, escaping, key order and number formatting are ignored. A variant would round a
    number with an exponent, so numbers are first replaced by ``[0, "<digits>e<exponent>"]``.
    This cannot collide with an input array, whose own 0 would also be replaced.
    """

    def canonicalise_token(token: Column) -> Column:
        return F.when(
            token.substr(1, 1).between("-", "9"), _canonicalise_number(token)
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(_NUMBER_OR_OTHER_TOKEN), 0)
    document = F.parse_json(F.array_join(F.transform(tokens, canonicalise_token), ""))
    return F.transform_values(
        members(document), lambda _, value: F.to_json(F.array(value))
    )


def _canonicalise_number(number: Column) -> Column:
    mantissa, exponent = (
        F.split_part(F.lower(number), F.lit("e"), F.lit(part)) for part in (1, 2)
    )
    scale = F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    digits = F.ltrim(F.translate(mantissa, "-.", ""), F.lit("0"))
    significant_digits = F.rtrim(digits, F.lit("0"))
    shift = F.length(digits) - F.length(significant_digits) - scale
    adjusted_exponent = F.when(exponent == "", shift).otherwise(
        exponent.try_cast("decimal(30,0)") + shift
    )
    canonical = F.concat(
        F.when(number.startswith("-"), "-").otherwise(""),
        significant_digits,
        F.lit("e"),
        F.coalesce(adjusted_exponent.cast("string"), F.concat_ws("+", exponent, shift)),
    )
    return F.concat(
        F.lit('[0,"'), F.when(digits == "", "0").otherwise(canonical), F.lit('"]')
    )
