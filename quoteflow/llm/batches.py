"""Run a Python step over Arrow batches of a table's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable[[dict], dict | None]],
                finish: bool = False) -> DataFrame:
    """Apply a step to every batch of rows.

    `schema` is written "name type, ...". `start` is called once per task and
    returns the step, which turns a dict of column lists into one of the new
    columns (or None for no rows). With `finish` the step is called once more
    with an empty dict after the last batch.
    """
    fields = [f.strip().split(" ") for f in schema.split(", ")]
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            if batch.num_rows and (out := step(batch.to_pydict())) is not None:
                yield pa.RecordBatch.from_pydict(out, schema=arrow)
        if finish and (out := step({})) is not None:
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields))
