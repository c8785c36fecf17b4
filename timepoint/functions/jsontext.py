"""Strict parsing of JSON objects.

By default ``from_json`` accepts single quotes and trailing content, and coerces numbers to
strings. Here a malformed object parses to null, and a field with a type mismatch is set to null
while the other fields are preserved.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "string"
NUMBER = "double"
INTEGER = "bigint"

# JSON values that can be extracted as plain substrings: no escapes or exponents.
_SIMPLE_VALUE_PATTERNS = {
    TEXT: r'"[^"\\\x00-\x1f]*+"',
    NUMBER: r"-?(?:0|[1-9]\d*+)(?:\.\d++)?",
    INTEGER: r"-?(?:0|[1-9]\d*+)",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def parse_json_strict(column: str, *fields: str) -> Column:
    """Parse JSON into a struct of ``name type`` fields; null if malformed or on any type mismatch.

    The input is wrapped in a JSON array and followed by a sentinel. Finding the sentinel as the
    second and last element confirms that the input was exactly one JSON value.
    """
    sentinel = f"xxhash64({column})"
    options = ", ".join(f"'{k}', '{v}'" for k, v in _STRICT_JSON_OPTIONS.items())
    return F.expr(f"""
        transform(
          array(from_json(
            concat('{{"list":[', string({column}), ',{{"_seal":', {sentinel}, '}}]}}'),
            'list array<struct<{", ".join([*fields, "_seal bigint"])}>>, flaw string',
            map({options}))),
          parsed -> CASE WHEN parsed.flaw IS NULL AND get(parsed.list, 1)._seal = {sentinel}
                         THEN get(parsed.list, 0) END
        )[0]
    """)


def parse_json_permissive(column: str, *fields: str) -> Column:
    """Parse like :func:`parse_json_strict`, but null only mistyped fields. Requires two passes."""
    parsed = F.from_json(
        F.col(column).cast("string"), ", ".join(fields), _STRICT_JSON_OPTIONS
    )
    return F.when(parse_json_strict(column).isNotNull(), parsed)


def with_json_fields(
    df: DataFrame,
    column: str,
    schema: Mapping[str, str],
    selected_fields: Sequence[str],
) -> DataFrame:
    """Add a ``fields`` struct with the selected fields of a flat JSON object; null if malformed.

    ``schema`` maps every field the producer writes to its type, in serialization order. Nearly all
    messages match it exactly and use substring extraction, which takes less than half the time of
    strict parsing. The rest fall back to the JSON parser; both paths give the same result.
    """
    members_pattern = ",".join(
        f'"{name}":{_SIMPLE_VALUE_PATTERNS[data_type]}'
        for name, data_type in schema.items()
    )
    matches_schema = F.expr(rf"string({column}) RLIKE r'^\{{{members_pattern}\}}\z'")
    extracted = F.struct(
        *(
            F.expr(f"try_cast(raw_{name} AS {schema[name]}) AS {name}")
            for name in selected_fields
        )
    )
    parsed = _parse_typed(column, {name: schema[name] for name in selected_fields})
    fields = F.when(matches_schema, extracted).otherwise(parsed)
    raw_fields_df = df.selectExpr("*", *_build_raw_field_exprs(column, schema))
    return raw_fields_df.select(*df.columns, fields.alias("fields"))


def _build_raw_field_exprs(column: str, schema: Mapping[str, str]) -> Iterator[str]:
    """Yield a ``raw_<name>`` expression per field, at a known offset after the previous value."""
    start = "1"
    for name, data_type in schema.items():
        quote = '"' if data_type == TEXT else ""
        prefix = f',"{name}":{quote}'
        delimiter = quote or ("}" if name == [*schema][-1] else ",")
        start += f" + {len(prefix)}"
        remainder = f"string(substr(binary({column}), {start}))"
        yield f"substring_index({remainder}, '{delimiter}', 1) AS raw_{name}"
        start += f" + octet_length(raw_{name}) + {len(quote)}"


def _parse_typed(column: str, schema: Mapping[str, str]) -> Column:
    """Parse JSON with type checks. Strings are read as variants to distinguish "7" from 7."""

    def extract_field(parsed: Column, name: str) -> Column:
        if schema[name] != TEXT:
            return parsed[name].alias(name)
        is_string = F.schema_of_variant(parsed[name]) == "STRING"
        return F.when(is_string, parsed[name].cast(TEXT)).alias(name)

    def build_struct(parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            F.struct(*(extract_field(parsed, name) for name in schema)),
        )

    fields = (
        f"{name} {'variant' if data_type == TEXT else data_type}"
        for name, data_type in schema.items()
    )
    # Bind the parsed object in a higher-order function so Spark does not reparse it for each field.
    return F.transform(F.array(parse_json_permissive(column, *fields)), build_struct)[0]
