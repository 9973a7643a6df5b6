"""General table operators: projection, casting, schema binding, lookups, order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_columns(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and add columns: ``{output name: source column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in columns.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place, e.g. ``{"Cover_Type": "double"}``."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a declared record.

    Each field is cast to its declared type; a null in a field declared
    non-nullable stops the job with an error naming the field.
    """
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.when(value.isNull(), F.raise_error(
                F.lit(f"null in required field {field.name}"))).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def lookup_ids(df: DataFrame, column: str, ids: Sequence[int]) -> DataFrame:
    """Rows whose ``column`` is in a literal list of ids."""
    return df.where(F.col(column).isin(list(ids)))


def fill_nulls(df: DataFrame, value=0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls of the (numeric) columns with a constant."""
    return df.fillna(value, list(columns) if columns else None)


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global sort; pass ``F.desc(...)`` for descending keys."""
    return df.orderBy(*keys)


def head_rows(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order`` for a repeatable choice."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, score: str, k: int, tiebreak: str) -> DataFrame:
    """The ``k`` highest-scoring rows, ties by ``tiebreak`` ascending.

    Spark plans this as a per-task top-k followed by a merge of k rows per
    task, never a full sort.
    """
    return df.orderBy(F.desc(score), F.asc(tiebreak)).limit(k)
