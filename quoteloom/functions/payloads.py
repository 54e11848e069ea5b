"""Strict JSON parsing for the ``payload`` column.

Validation must distinguish numbers from quoted numbers, and a type mismatch must not affect other fields.
A variant preserves each value's JSON type, so :func:`with_document` parses a payload exactly.
:func:`with_body` gives the same results at less than half the cost by falling back to a variant only for
payloads that fail a typed parse. Duplicate keys require the config set by ``runtime.configure_session``.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quoteloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, columns

_DOCUMENT_COLUMN = "_document"
_TYPED_COLUMN = "_typed"
# The wrapper keys are random so that a payload cannot close its wrapper early or inject another one.
_FRAME, _END = (f"k{secrets.token_hex(6)}" for _ in range(2))
_PAYLOAD_PATH = f"$.{_FRAME}[0]"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Per column type, a ``schema_of_variant`` predicate that rejects values a cast would silently coerce.
_JSON_TYPE_PREDICATES = {
    STRING: "= 'STRING'",
    LONG: "= 'BIGINT'",
    DOUBLE: "NOT IN ('STRING', 'BOOLEAN')",
}


def _wrap_payload(payload: Column) -> Column:
    """Wrap the payload with an end sentinel to detect trailing content, since parsers stop after the first value."""
    return F.concat(F.lit(f'{{"{_FRAME}":['), payload, F.lit(f',{{"{_END}":true}}]}}'))


def with_document(df: DataFrame, payload: Column | None = None) -> DataFrame:
    """Parse each payload for :func:`field` and :func:`entries`, which return null unless it is a single JSON object."""
    parsed_df = df.withColumn(
        _DOCUMENT_COLUMN,
        F.try_parse_json(
            _wrap_payload(F.col("payload") if payload is None else payload)
        ),
    )
    has_sentinel = F.try_variant_get(
        _DOCUMENT_COLUMN, f"$.{_FRAME}[1].{_END}", "boolean"
    )
    is_object = F.try_variant_get(
        _DOCUMENT_COLUMN, _PAYLOAD_PATH, "struct<>"
    ).isNotNull()
    return parsed_df.withColumn(
        _DOCUMENT_COLUMN, F.when(has_sentinel & is_object, F.col(_DOCUMENT_COLUMN))
    )


def is_malformed() -> Column:
    return F.col(_DOCUMENT_COLUMN).isNull()


def entries() -> Column:
    """Return the payload's keys and values as a map of variants."""
    return F.try_variant_get(_DOCUMENT_COLUMN, _PAYLOAD_PATH, "map<string, variant>")


def field(path: str, data_type: str) -> Column:
    """Return the payload value at ``path``, or null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(_DOCUMENT_COLUMN, f"{_PAYLOAD_PATH}.{path}", data_type)


def parse_finite_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def missing_keys(keys: Iterable[str]) -> Column:
    """Return the ``keys`` missing from a well-formed payload. Null values count as present. Reparses the payload."""
    return F.array_except(F.lit(list(keys)), F.json_object_keys("payload"))


def has_missing_keys(keys: Iterable[str]) -> Column:
    return F.size(missing_keys(keys)) > 0


def with_body(
    df: DataFrame, schema: StructType, payload: Column | None = None
) -> DataFrame:
    """Add a ``body`` struct parsed with ``schema``, which is null unless the payload is a single JSON object.

    Values that are missing or whose JSON type does not match the schema are null, at any nesting level.
    """
    payload = F.col("payload") if payload is None else payload
    schema_with_sentinel = StructType(list(schema)).add(_END, BOOLEAN)
    typed_payload = F.from_json(
        _wrap_payload(payload),
        columns(**{_FRAME: ArrayType(schema_with_sentinel)}, fault=STRING),
        _STRICT_JSON_OPTIONS,
    )
    # A typed parse silently coerces any value to a string, so check string fields against the raw JSON.
    may_have_non_string = payload.rlike(
        rf'"(?:{"|".join(_iter_string_keys(schema))})"\s*+:\s*+[^"]'
    ) | payload.contains("\\u00")
    use_fast_path = (
        F.expr(
            f"{_TYPED_COLUMN}.fault IS NULL AND {_TYPED_COLUMN}.{_FRAME} IS NOT NULL"
        )
        & ~may_have_non_string
    )
    typed_df = df.withColumn(_TYPED_COLUMN, typed_payload).withColumn(
        _TYPED_COLUMN, F.when(use_fast_path, F.col(_TYPED_COLUMN)[_FRAME])
    )
    parsed_df = with_document(typed_df, F.when(F.col(_TYPED_COLUMN).isNull(), payload))
    structured_df = parsed_df.withColumn(
        _DOCUMENT_COLUMN,
        F.try_variant_get(_DOCUMENT_COLUMN, _PAYLOAD_PATH, _to_variant_schema(schema)),
    )
    body_sql = f"IF(get({_TYPED_COLUMN}, 1).{_END}, get({_TYPED_COLUMN}, 0), NULL)"
    return structured_df.select(
        *df.columns,
        F.coalesce(
            F.expr(body_sql).dropFields(_END),
            F.expr(_build_checked_cast_sql(_DOCUMENT_COLUMN, schema)),
        ).alias("body"),
    )


def _iter_string_keys(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_string_keys(data_type.elementType)
    elif isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from (
                [struct_field.name]
                if struct_field.dataType == STRING
                else _iter_string_keys(struct_field.dataType)
            )


def _to_variant_schema(data_type: DataType) -> str:
    """Return the DDL string for ``data_type`` with every leaf type replaced by variant."""
    if isinstance(data_type, ArrayType):
        return f"array<{_to_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{struct_field.name}`: {_to_variant_schema(struct_field.dataType)}' for struct_field in data_type)}>"
    return "variant"


def _build_checked_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts each variant in ``expr`` to its type in ``data_type``, or null on a JSON type mismatch."""
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_build_checked_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = [
            f"'{struct_field.name}', {_build_checked_cast_sql(f'{expr}.`{struct_field.name}`', struct_field.dataType)}"
            for struct_field in data_type
        ]
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    return f"IF(schema_of_variant({expr}) {_JSON_TYPE_PREDICATES[data_type]}, try_cast({expr} AS {data_type.typeName()}), NULL)"


def clear_valid_payloads(validated_df: DataFrame, is_rejected: Column) -> DataFrame:
    """Set ``payload`` to null on valid rows. Only rejected rows still need the raw text, for quarantine."""
    return validated_df.withColumn("payload", F.when(is_rejected, F.col("payload")))
