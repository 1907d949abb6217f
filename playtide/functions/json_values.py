"""Strict JSON parsing.

On its own, `from_json` ignores trailing characters and returns partial results after a syntax error.
These malformed messages must be distinguished from valid ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.reuse import built_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def with_parsed_json(
    df: DataFrame, output_col: str, source: str, shape: str
) -> DataFrame:
    """Parse the string or binary column `source` as JSON with schema `shape` and add it as `output_col`.

    The result is null unless the source is exactly one complete UTF-8 JSON document. A type mismatch,
    such as "7" or 7.0 for an integer, nulls only the affected field.
    """
    parsed = df.withColumn("_framed", _framed(source, shape))
    return parsed.select(*df.columns, _parse_complete_json(source).alias(output_col))


@built_once
def _framed(source: str, shape: str) -> Column:
    """Parse the document inside an envelope whose trailing checksum is only reached if the document is complete."""
    text = F.col(source).cast("string")
    envelope = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"checksum":'),
        F.xxhash64(source).cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"values array<{shape}>, checksum bigint, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.is_valid_utf8(text), parsed)


@built_once
def _parse_complete_json(source: str) -> Column:
    envelope = F.col("_framed")
    # Type mismatches and syntax errors both populate the corrupt record column.
    # The slower, schemaless parser distinguishes between them.
    is_well_formed = (
        envelope["suspect"].isNull() | F.try_parse_json(envelope["suspect"]).isNotNull()
    )
    is_complete = (
        (envelope["checksum"] == F.xxhash64(source))
        & (F.size(envelope["values"]) == 1)
        & is_well_formed
    )
    # The generator stops the optimizer from inlining the parse expression into every downstream filter.
    return F.explode_outer(F.array(F.when(is_complete, F.get(envelope["values"], 0))))


def variant_as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null.

    Parsing the field directly as a string would accept any JSON type.
    """
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct to a JSON object, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
