"""Strict parsing of JSON messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_json_object(message: ColumnLike, schema: str) -> Column:
    """Parse the fields in `schema`, or return null if the message is not exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the message is
    wrapped in an array whose second element is a sentinel holding the message's hash. The sentinel is
    only parsed in that position if nothing follows the message's object.
    """
    message = as_column(message)
    message_hash = F.xxhash64(message)
    wrapped = F.concat(
        F.lit("["),
        message,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        message_hash.cast("string"),
        F.lit('"}]'),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{schema}, {_SENTINEL_FIELD}: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_unwrap(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (
            F.get(elements, 1)[_SENTINEL_FIELD] == message_hash.cast("string")
        )
        return F.when(is_valid, F.get(elements, 0).dropFields(_SENTINEL_FIELD))

    # Bind the array to a lambda variable so the message is parsed once rather than once per reference.
    return F.transform(F.array(parsed), validate_and_unwrap)[0]


def variant_as_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def variant_as_number(variant: Column, data_type: str) -> Column:
    """Return the variant's value if it is a JSON number that fits `data_type`, otherwise null."""
    is_number = F.schema_of_variant(variant).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(variant, "$", data_type))
