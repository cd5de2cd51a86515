"""Cleaning and type conversion for string columns."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    lower,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from quayline.functions.values import PLACEHOLDERS, is_placeholder, parse_as
from quayline.schemas import UNDECLARED, Layout


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Replace strings that exactly match the outlier marker or a missing-value token with null."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    cleaned_columns = {
        name: when(~is_placeholder(name), col(name)) for name in string_columns
    }
    if (UNDECLARED.name, UNDECLARED.type) in df.dtypes:
        cleaned_columns[UNDECLARED.name] = transform_values(
            UNDECLARED.name, lambda _, value: when(~value.isin(*PLACEHOLDERS), value)
        )
    return df.withColumns(cleaned_columns)


def expand_undeclared_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Replace the undeclared-values map with columns; `headers` maps each name to its header."""
    header_array = from_json(lit(json.dumps(list(headers.values()))), "array<string>")
    values = transform(
        header_array, lambda header: try_element_at(UNDECLARED.name, lower(header))
    )
    columns = (
        f"{UNDECLARED.name}[{index}] AS `{name}`" for index, name in enumerate(headers)
    )
    return (
        df.withColumn(UNDECLARED.name, values)
        .selectExpr("*", *columns)
        .drop(UNDECLARED.name)
    )


def parse_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Parse string columns into the types declared in `layout`; malformed values become null."""
    non_string_fields = (field for field in layout if field.type != "string")
    return df.withColumns(
        {field.name: parse_as(field.name, field.type) for field in non_string_fields}
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns used by downstream filters, evaluating each only once per row.

    After `withColumns`, predicate pushdown inlines a column's whole expression into the filter,
    once per reference. Spark cannot push a filter below a generator, so one is used as a barrier.
    """
    columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(columns_struct)))
