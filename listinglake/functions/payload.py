"""Strict parsing of schemaless JSON payloads.

A payload is valid only if its entire text is one standard JSON object. Keys match exactly after
unescaping, and numbers keep their original formatting.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_KEY = "_id"
UNKNOWN_ID = "unknown"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Randomized per process so that payloads cannot spoof the sentinel.
_END_SENTINEL = f"mark{secrets.token_hex(8)}"

# Spark type name prefixes mapped to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}

# Spark reformats JSON numbers: 1.50 becomes 1.5, 1e3 becomes 1000.0, and -0 becomes 0.
_PRINTED_DOUBLE = r"\A-?\d+\.\d+(?:E-?\d+)?\z"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches a key's closing quote, a colon and a number. Opening and escaped quotes never match.
_NUMBER_MEMBER = rf'("(?<=[^\s{{\[,:\\]")\s*:\s*)({_NUMBER})(?=\s*[,}}])'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Spark's parser rejects numbers of over 1,000 digits. This matches those of 300 or more by skipping
# strings, shorter numbers and all other text since the previous match.
_OVERSIZED_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]|[\d-][\d.eE+-]{{0,298}}+(?![\d.eE+-]))*+)'
    rf"({_NUMBER})(?=\s*+(?:[,}}\]]|\z))"
)
# Tokenizes JSON into `_id` keys with their scalar or opening bracket, brackets, and other text.
_ID_NAME = r'"(?:_|\\u005[fF])(?:i|\\u0069)(?:d|\\u0064)"\s*+:\s*+'
_STRETCH = (
    rf"{_ID_NAME}(?:{_STRING}|[\w.+-]++|[{{\[])|[{{}}\[\]]"
    rf'|(?:(?!{_ID_NAME}){_STRING}|[^"{{}}\[\]]++)++'
)
# Matches an object's opening brace and a leading `_id` whose value is a scalar or a flat object.
_LEADING_ID = (
    rf"\A\s*+\{{\s*+{_ID_NAME}"
    rf'(?:{_STRING}|[\w.+-]++|\{{(?:{_STRING}|[^"{{}}\[\]]++)*+\}})'
)


def decode_payload(payload: Column) -> Column:
    """Decode a binary payload to a string; null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_payload(text: Column, verbatim: Sequence[str] = ()) -> Column:
    """Parse top-level fields into a map of strings; null unless `text` is a JSON object.

    A JSON null becomes a key with a null value, which distinguishes it from a missing field.
    Numbers under the `verbatim` keys keep their original formatting.
    """
    return _parse_object(text, "map<string, string>", verbatim)


def parse_members(
    text: Column, keys: Iterable[str], verbatim: Sequence[str] = ()
) -> Column:
    """Parse `_id` and `keys` into a struct of strings; null unless `text` is a JSON object.

    Faster than `parse_payload`, because other fields are validated but not decoded.
    """
    keys = list(dict.fromkeys([ID_KEY, *keys]))
    fields = ", ".join(f"`{key.replace('`', '``')}`: string" for key in keys)
    return _parse_object(text, f"struct<{fields}>", verbatim)


def parse_id(text: Column) -> Column:
    """Parse `_id` into a struct, keeping numbers verbatim; null unless `text` is a JSON object."""
    return parse_members(text, [ID_KEY], verbatim=[ID_KEY])


def quote_numbers(text: Column) -> Column:
    """Quote numeric field values in JSON text so that parsing preserves their formatting."""
    return F.regexp_replace(text, _NUMBER_MEMBER, '$1"$2"')


def parse_typed_payload(text: Column) -> Column:
    """Parse top-level fields into a map of variants, preserving their JSON types."""
    return _parse_strict_json(text, "map<string, variant>")


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one standard JSON value of any type."""
    return _parse_strict_json(text, "variant").isNotNull()


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one standard JSON object."""
    return parse_members(text, []).isNotNull()


def with_id(text: Column, new_id: Column) -> Column:
    """Set the top-level `_id` in a valid JSON object string without reformatting other fields.

    Document stores write `_id` first. If it appears nowhere else, a fast path skips the token scan.
    """
    id_object = F.to_json(F.struct(new_id.alias(ID_KEY)), {"ignoreNullFields": "false"})
    id_field = F.substring(id_object, 2, F.length(id_object) - 2)

    def scan_token(acc: Column, token: Column) -> Column:
        last_char = F.right(token, F.lit(1))
        depth = (
            acc.depth
            + last_char.isin("{", "[").cast("int")
            - last_char.isin("}", "]").cast("int")
        )
        is_id = (acc.depth == 1) & token.rlike(rf"\A{_ID_NAME}")
        output_token = F.when(is_id, id_field).when(acc.in_id, "").otherwise(token)
        return F.struct(
            F.concat(acc.text, output_token).alias("text"),
            depth.alias("depth"),
            ((is_id | acc.in_id) & (depth > 1)).alias("in_id"),
            (is_id | acc.found).alias("found"),
        )

    def insert_id_if_missing(acc: Column) -> Column:
        other_fields = F.substr(acc.text, F.instr(acc.text, "{") + 1)
        prepended = F.concat(F.lit("{"), id_field, F.lit(","), other_fields)
        with_inserted_id = F.when(other_fields.contains('"'), prepended).otherwise(
            id_object
        )
        return F.when(acc.found, acc.text).otherwise(with_inserted_id)

    initial_state = F.expr(
        "struct('' AS text, 0 AS depth, false AS in_id, false AS found)"
    )

    def rewrite_id(text: Column) -> Column:
        scanned = F.aggregate(
            F.regexp_extract_all(text, F.lit(_STRETCH), 0),
            initial_state,
            scan_token,
            insert_id_if_missing,
        )

        def replace_leading_id(suffix: Column) -> Column:
            replaced = F.concat(F.substring_index(text, '"', 1), id_field, suffix)
            return F.when(~suffix.rlike(_ID_NAME), replaced).otherwise(scanned)

        return _bind(F.get(F.split(text, _LEADING_ID, 2), 1), replace_leading_id)

    return _bind(text, rewrite_id)


def payload_field(document: Column, key: str) -> Column:
    """Return a field of a parsed payload; null if it is missing or JSON null."""
    return document[key]


def has_field(document: Column, key: str) -> Column:
    """Return whether a `parse_payload` map contains `key`, regardless of its value. Never null."""
    return F.coalesce(F.map_contains_key(document, key), F.lit(False))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(
        type_map[F.left(F.schema_of_variant(value), F.lit(3))], F.lit("number")
    )


def listing_id(stored_id: Column) -> Column:
    """Return the listing id, defaulting to 'unknown' if it is null."""
    return F.coalesce(stored_id, F.lit(UNKNOWN_ID))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a top-level `select` expression that blocks predicate pushdown.

    Spark inlines a projected expression into each filter it pushes down, which would parse the
    same payload once per condition. Generator output is never inlined.
    """
    return F.explode(F.array(value))


def _parse_object(text: Column, object_type: str, verbatim: Sequence[str]) -> Column:
    """Parse an object, reparsing with quoted numbers if a `verbatim` field looks reformatted."""
    parsed = _parse_strict_json(text, object_type)
    if not verbatim:
        return parsed
    reparsed = _parse_strict_json(quote_numbers(text), object_type)

    def may_be_reformatted(value: Column) -> Column:
        return (value == "0") | (value.contains(".") & value.rlike(_PRINTED_DOUBLE))

    def restore_number_format(document: Column) -> Column:
        values = F.array(*(document[key] for key in verbatim))
        return F.when(F.exists(values, may_be_reformatted), reparsed).otherwise(
            document
        )

    return _bind(parsed, restore_number_format)


def _parse_strict_json(text: Column, value_type: str) -> Column:
    """Parse `text` as JSON, returning null if it is malformed or has trailing content.

    By default, `from_json` ignores trailing content and returns partial results for malformed
    input. To detect both, wrap the text in an array that ends with a sentinel. The sentinel is
    the second element only if the text is exactly one complete value.
    """
    prefix = f'{{"{_END_SENTINEL}":['
    suffix = f',{{"{ID_KEY}":"{_END_SENTINEL}"}}]}}'
    schema = f"{_END_SENTINEL} array<{value_type}>, broken string"

    def extract_valid_value(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        is_valid = parsed["broken"].isNull() & F.get(items, 1).cast("string").contains(
            _END_SENTINEL
        )
        return F.when(is_valid, items[0])

    wrapped = F.concat(F.lit(prefix), _quote_oversized_numbers(text), F.lit(suffix))
    return _bind(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_valid_value
    )


def _quote_oversized_numbers(text: Column) -> Column:
    may_need_quoting = (F.octet_length(text) > 1000) & text.rlike(r"\d{300}")
    return F.when(
        may_need_quoting, F.regexp_replace(text, _OVERSIZED_NUMBER, '$1"$2"')
    ).otherwise(text)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
