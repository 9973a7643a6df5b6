"""Running a function of texts over a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def with_results(docs: DataFrame, make: Callable[[], Callable[[bytes], tuple]], results: str,
                 keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the columns ``results`` computed from their texts, one text at a time.

    ``make`` is called once per task and returns the function that maps one
    text, as UTF-8 bytes, to a tuple of result values; a null text counts as
    an empty one.  ``keep`` is that of :func:`with_batch_results`.
    """
    def make_batch():
        compute = make()
        return lambda texts: zip(*[compute(t) for t in texts])
    return with_batch_results(docs, make_batch, results, keep, text)


def with_batch_results(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], Iterable]], results: str,
                       keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the columns ``results`` computed from their texts, many texts at a time.

    ``make`` is called once per task and returns the function that maps a list
    of texts to one sequence of values per result.  ``keep`` names the input
    columns to carry along, by default all of them; a kept column that is
    named like a result gives way to it.  A task needs memory for one batch.
    """
    fields = StructType.fromDDL(results).fields
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)],
                         F.col(f"`{text}`").alias("_text"))
    schema = StructType([*source.schema.fields[:-1], *fields])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        compute = make()
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(len(kept)).cast(pa.binary())]
            columns = list(compute(texts)) if texts else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=schema.names)

    out = source.mapInArrow(run, schema)
    return out.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], *[f.name for f in fields])


def total_counts(texts: DataFrame, make: Callable[[], Callable[[list[bytes]], Iterable[np.ndarray]]],
                 size: int) -> np.ndarray:
    """How often each of the numbers below ``size`` occurs over the column ``text``.

    ``make`` is called once per task and returns the function that yields the
    numbers of a list of texts, in arrays.  Tasks add up their counts before
    the shuffle, so at most ``size`` numbers per task travel.
    """
    def count(batches):
        numbers, total = make(), np.zeros(size, np.int64)
        for batch in batches:
            for found in numbers([t.as_py() or b"" for t in batch.column(0).cast(pa.binary())]):
                total += np.bincount(found, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["number", "n"])

    out = np.zeros(size, np.int64)
    found = texts.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n"))
    for number, n in found.collect():
        out[number] = n
    return out
