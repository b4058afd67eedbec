"""Running a Python function over a text column in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailstats.session import ship_package

#: Python objects are made for this many bytes of text at a time, so a batch
#: of very long texts is never held twice.
SLICE_BYTES = 1 << 20

ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
         "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}


def slices(array: pa.Array) -> Iterator[list]:
    """The values of an Arrow array as Python lists of about SLICE_BYTES."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return
    step = max(1, int(len(array) * SLICE_BYTES / max(array.nbytes, 1)))
    for at in range(0, len(array), step):
        yield array.slice(at, step).to_pylist()


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def free_memory() -> None:
    """Gives back to the system what this process no longer uses."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def per_column(start: Callable[[], Callable[[pa.Array], Iterable]], fields: dict[str, str], text: Column) -> Column:
    """A struct column of ``fields`` (name to type) computed from ``text``.

    ``start`` runs once per task and returns the function that maps an Arrow
    array of texts to the values of each field."""
    kind = pa.struct([(name, ARROW[of]) for name, of in fields.items()])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield pa.StructArray.from_arrays(
                [pa.array(values, f.type) for values, f in zip(work(batch), kind)], fields=list(kind))
        # Workers outlive their tasks; what this one remembered goes now.
        del work
        free_memory()

    return F.arrow_udf(run, ", ".join(f"{name} {of}" for name, of in fields.items()))(text)


def per_text(start: Callable[[], Callable[[list], Iterable[tuple]]], fields: dict[str, str],
             text: Column) -> Column:
    """As :func:`per_column`, but the function of ``start`` maps a list of
    texts (or None) to one tuple per text."""

    def start_columns():
        work = start()

        def columns(batch: pa.Array):
            rows = [row for part in slices(batch) for row in work(part)]
            return list(zip(*rows)) or [()] * len(fields)

        return columns

    return per_column(start_columns, fields, text)


def with_results(docs: DataFrame, start, fields: dict[str, str], id_col: str = "doc_id",
                 text_col: str = "text", keep: dict[str, Column] | None = None, apply=per_text) -> DataFrame:
    """``id_col``, the columns of ``keep`` and the ``fields`` of ``apply``
    (or :func:`per_column`), one row per row of ``docs``.  Other columns of ``docs``
    are left out, so their names cannot clash with the results."""
    ship_package(docs.sparkSession)
    keep = keep or {}
    found = docs.select(F.col(id_col), *[c.alias(f"_{name}") for name, c in keep.items()],
                        apply(start, fields, F.col(text_col)).alias("_found"))
    return found.select(id_col, *[F.col(f"_{name}").alias(name) for name in keep],
                        *[F.col(f"_found.{name}").alias(name) for name in fields])
