"""Query and update operations on collections of nested documents.

A collection is a DataFrame with a unique `doc_id`; null represents a missing field. Paths use dot
notation, e.g. "address.district_name". Single-document operations use the match with the lowest id.
Updates return a new DataFrame and leave the input unchanged.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillworks.functions.columns import holds
from tillworks.operators.inserts import get_max_id
from tillworks.operators.joins import JoinKeys, key_pairs, lookup_join

ID = "doc_id"


def find(docs: DataFrame, condition: Column, paths: Sequence[str]) -> DataFrame:
    """Return the matching documents projected to `paths`, preserving their nesting.

    A path through an array applies to each of its elements.
    """
    fields = [
        _project(F.col(name), docs.schema[name].dataType, subpaths).alias(name)
        for name, subpaths in _group_paths_by_root(paths).items()
    ]
    return docs.where(condition).select(*fields)


def find_one(docs: DataFrame, condition: Column) -> DataFrame:
    """Return the first matching document, or an empty DataFrame if none matches."""
    return docs.where(condition).orderBy(ID).limit(1)


def first_match_condition(docs: DataFrame, condition: Column) -> Column:
    """Return a condition that selects only the first match, for single-document updates.

    The id is resolved eagerly so that chained updates remain a single scan. Subqueries would
    double the size of the query plan at every step.
    """
    return F.col(ID) == F.lit(docs.where(condition).agg(F.min(ID)).first()[0])


def unwind(docs: DataFrame, path: str, *keep_paths: str) -> DataFrame:
    """Explode the array at `path` into rows of `keep_paths`, a 0-based `element_no` and the element's fields."""
    exploded_df = docs.select(
        *keep_paths, F.posexplode(path).alias("element_no", "_element")
    )
    return exploded_df.select("*", "_element.*").drop("_element")


def collect_ordered_list(element: Column, order_col: str) -> Column:
    """Aggregate a group's elements into an array sorted by the unique column `order_col`."""
    return F.sort_array(F.collect_list(F.struct(order_col, element.alias("_element"))))[
        "_element"
    ]


def embed_matches(
    docs: DataFrame,
    foreign_docs: DataFrame,
    on: JoinKeys,
    output_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Add `output_col`, an array of the `fields` of all matching `foreign_docs` in id order.

    The array is empty if nothing matches. It is built once per join key, and only for keys in `docs`.
    """
    key_map = key_pairs(on)
    referenced_keys_df = docs.select(*key_map).toDF(*key_map.values()).distinct()
    matches_df = (
        lookup_join(foreign_docs, referenced_keys_df, list(key_map.values()), "semi")
        .groupBy(*key_map.values())
        .agg(collect_ordered_list(F.struct(*fields), ID).alias(output_col))
    )
    return lookup_join(docs, matches_df, key_map).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def insert(docs: DataFrame, new_docs: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Insert documents given as dicts, assigning sequential ids after the current maximum.

    Fields may be missing or in any order. A field that is not in the schema raises ValueError.
    """
    for doc in new_docs:
        _require_known_fields(doc, docs.schema)
    docs_with_ids = [
        {**doc, ID: doc_id}
        for doc_id, doc in enumerate(new_docs, get_max_id(docs, ID) + 1)
    ]
    parsed = F.from_json(
        F.lit(json.dumps(docs_with_ids)), ArrayType(docs.schema), {"mode": "FAILFAST"}
    )
    return docs.unionByName(
        docs.sparkSession.range(0, 1, 1, 1).select(F.inline(parsed))
    )


def set_field(docs: DataFrame, condition: Column, path: str, value: Any) -> DataFrame:
    """Set a field in the matching documents, preserving its siblings and creating missing parents."""
    name, *subpath = path.split(".")
    updated = _set_nested_field(
        F.col(name), docs.schema[name].dataType, subpath, F.lit(value)
    )
    return docs.withColumn(name, F.when(condition, updated).otherwise(F.col(name)))


def increment(
    docs: DataFrame, condition: Column, path: str, amount: float
) -> DataFrame:
    """Increment a numeric field in the matching documents, treating a missing value as 0."""
    return set_field(docs, condition, path, F.coalesce(path, F.lit(0)) + amount)


def push(
    docs: DataFrame, condition: Column, path: str, element: Mapping[str, Any]
) -> DataFrame:
    """Append a struct to an array in the matching documents, treating a missing array as empty."""
    element_type = docs.select(path).schema[0].dataType.elementType
    _require_known_fields(element, element_type)
    record = F.from_json(F.lit(json.dumps(element)), element_type, {"mode": "FAILFAST"})
    return set_field(
        docs, condition, path, F.array_append(F.coalesce(path, F.array()), record)
    )


def delete(docs: DataFrame, condition: Column) -> DataFrame:
    """Delete the matching documents, keeping those where a missing field makes the condition null."""
    return docs.where(~holds(condition))


def _group_paths_by_root(paths: Sequence[str]) -> dict[str, list[str]]:
    subpaths_by_root = defaultdict(list)
    for path in paths:
        root, _, subpath = path.partition(".")
        subpaths_by_root[root].append(subpath)
    return subpaths_by_root


def _project(value: Column, data_type: DataType, paths: Sequence[str]) -> Column:
    if "" in paths:
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _project(element, data_type.elementType, paths)
        )
    fields = [
        _project(value[name], data_type[name].dataType, subpaths).alias(name)
        for name, subpaths in _group_paths_by_root(paths).items()
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _set_nested_field(
    current: Column, data_type: DataType, path_parts: Sequence[str], value: Column
) -> Column:
    if not path_parts:
        return value.cast(data_type)
    name, *subpath = path_parts
    empty_struct = F.struct(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in data_type)
    )
    field_value = _set_nested_field(
        current[name], data_type[name].dataType, subpath, value
    )
    return F.coalesce(current, empty_struct).withField(name, field_value)


def _require_known_fields(value: Any, data_type: DataType) -> None:
    if isinstance(value, Mapping) and isinstance(data_type, StructType):
        for name, field_value in value.items():
            if name not in data_type.names:
                raise ValueError(
                    f"Unknown field {name!r}; expected one of {data_type.names}"
                )
            _require_known_fields(field_value, data_type[name].dataType)
    elif isinstance(value, list) and isinstance(data_type, ArrayType):
        for element in value:
            _require_known_fields(element, data_type.elementType)
