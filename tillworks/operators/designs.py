"""Validate nested documents against a spec. Each violation is reported as `doc_id`, `field_path` and `problem`."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillworks.functions.columns import all_not_null
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import union_all


@dataclass(frozen=True)
class DocumentSpec:
    """Validation rules for a document collection, keyed by dotted field path. Paths omit array indices.

    Every schema field, at any depth, is required unless `required_when` gives it a condition. Fields inside
    a null struct or array are not reported as missing, but all direct fields of a null array element are.
    """

    required_when: Mapping[str, Column] = field(default_factory=dict)
    # The condition under which a non-null field is invalid.
    invalid_when: Mapping[str, Column] = field(default_factory=dict)
    # Top-level fields that form a foreign key to the given DataFrame. Violations are reported on the last field.
    references: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)
    # Top-level fields that form a unique key. Every document with a duplicate key is reported, on the last field.
    unique: Sequence[tuple[str, ...]] = ()


def find_spec_violations(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Return each document's 'missing', 'invalid', 'unknown' and 'repeated' fields. All checks run independently."""
    violations = [_per_document_violations(docs, spec)]
    for keys, reference_df in spec.references.items():
        violations.append(
            _violation_rows(
                _colocate_by(docs, keys)
                .join(reference_df.toDF(*keys).distinct(), "anti")
                .rows(),
                keys[-1],
                "unknown",
            )
        )
    for keys in spec.unique:
        duplicates = (
            _colocate_by(docs, keys)
            .with_totals(_sharers=F.count("*"))
            .where("_sharers > 1")
        )
        violations.append(_violation_rows(duplicates.rows(), keys[-1], "repeated"))
    return union_all(violations)


def _per_document_violations(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Run the row-level checks for missing and invalid fields in a single scan."""
    conditions = {}
    for path_parts in _field_paths(docs.schema):
        path = ".".join(path_parts)
        is_missing = _is_field_missing(
            F.col(path_parts[0]), docs.schema[path_parts[0]].dataType, path_parts[1:]
        )
        conditions[path, "missing"] = is_missing & spec.required_when.get(
            path, F.lit(True)
        )
    for path, condition in spec.invalid_when.items():
        conditions[path, "invalid"] = F.isnotnull(path) & condition
    check_results = (
        F.struct(
            F.lit(path).alias("field_path"), F.when(condition, problem).alias("problem")
        )
        for (path, problem), condition in conditions.items()
    )
    return docs.select("doc_id", F.inline(F.array(*check_results))).where(
        all_not_null("problem")
    )


def _field_paths(data_type: DataType) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType)
    elif isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from (
                (struct_field.name, *subpath)
                for subpath in [(), *_field_paths(struct_field.dataType)]
            )


def _is_field_missing(
    value: Column, data_type: DataType, path_parts: Sequence[str]
) -> Column:
    """Return whether the field at `path_parts` is null while its enclosing structs and arrays are non-null."""
    if not path_parts:
        return value.isNull()
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda item: _is_field_missing(item, data_type.elementType, path_parts)
            | (item.isNull() & (len(path_parts) == 1)),
        )
    return value.isNotNull() & _is_field_missing(
        value[path_parts[0]], data_type[path_parts[0]].dataType, path_parts[1:]
    )


def _colocate_by(docs: DataFrame, keys: Sequence[str]) -> Colocated:
    return Colocated.by(docs.select("doc_id", *keys).where(all_not_null(*keys)), keys)


def _violation_rows(docs: DataFrame, path: str, problem: str) -> DataFrame:
    return docs.select(
        "doc_id", F.lit(path).alias("field_path"), F.lit(problem).alias("problem")
    )
