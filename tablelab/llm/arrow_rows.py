"""Running a Python function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows handled at once: keeps a worker's memory small even where texts are long.
ROWS_AT_ONCE = 512


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``df`` has a column of that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def map_column(
    df: DataFrame, column: str, keep: Sequence[str], start: Callable[[], Callable[[list], dict]], fields: T.StructType
) -> DataFrame:
    """One row for each row of ``df``: the columns ``keep``, then ``fields`` computed from ``column``.

    ``start`` runs once in each task and returns the function that turns a list
    of values into a dictionary with a list or Arrow array for each field. A
    ``column`` that is kept, or is a field of a kept one (``row.text``), is read
    from there, so that long texts are sent to Python once only.
    """
    if clash := {f.name.lower() for f in fields} & {k.lower() for k in keep}:
        raise ValueError(f"columns that are kept and computed: {sorted(clash)}")
    outer, _, field = column.partition(".")
    known = outer in keep and (not field or field in getattr(df.schema[outer].dataType, "names", []))
    source = df.select(*[df[k] for k in keep], *([] if known else [df[column].alias(unused_name(df, "value_"))]))
    schema = T.StructType([*(df.schema[k] for k in keep), *fields])
    at_value = keep.index(outer) if known else len(keep)

    def values(part: pa.RecordBatch) -> list:
        whole = part.column(at_value)
        return (whole.field(field) if known and field else whole).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = compute(values(part))
                columns = [part.column(i) for i in range(len(keep))] + [found[f.name] for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, ARROW[f.dataType.simpleString()])
                     for c, f in zip(columns, schema, strict=True)],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


#: Arrow types of the Spark types that computed fields have.
ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
