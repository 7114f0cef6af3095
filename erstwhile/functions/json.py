"""Strict JSON parsing, expressed as SQL that can be stored as a computed column definition."""

from __future__ import annotations

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def string_array_sql(column: str, field: str) -> str:
    """Return SQL that extracts the string array at top-level ``field`` of the JSON in ``column``.

    The result is null unless the input is exactly one well-formed object and the field is an
    array containing only strings.

    Spark's parser ignores anything after the first value and coerces numbers when the schema asks
    for strings. To reject trailing content, the input must also parse when wrapped in an array
    and in an object. Elements are parsed as variants so their actual types can be checked.
    """
    items = f"from_json(`{column}`, '`{field}` array<variant>', {_STRICT_JSON_OPTIONS}).`{field}`"
    return f"""
        CASE WHEN forall({items}, item -> schema_of_variant(item) <=> 'STRING')
              AND json_array_length(concat('[', `{column}`, ']')) = 1
              AND json_object_keys(concat('{{"value":', `{column}`, '}}')) IS NOT NULL
        THEN CAST({items} AS array<string>) END
    """
