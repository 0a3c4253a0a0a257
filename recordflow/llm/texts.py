"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes of text that one step of a task works on; a single longer text is one step.
STEP_BYTES = 4 << 20


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about 'limit' bytes each, so memory stays bounded."""
    sizes = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    group = (np.cumsum(sizes) - sizes) // limit
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges], [*edges, len(sizes)]):
        if end > start:
            yield batch.slice(start, end - start)


def filled(column: pa.Array) -> pa.Array:
    """Texts with null read as empty, in a buffer of their own that starts at offset zero."""
    return pa.concat_arrays([pc.fill_null(column.cast(pa.string()), "")])


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """White-space separated words of all texts in order, and how many each text has.

    White space is space, tab, line feed, vertical tab, form feed and carriage return.
    """
    split = pc.ascii_split_whitespace(texts)
    flat, ends = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    ends = ends - ends[0]
    return flat.filter(real), np.diff(before[ends])


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each consecutive group of 'counts' values; 0 for an empty group."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def quoted(names: Sequence[str]) -> list[str]:
    """Column names as Spark takes them literally, dots included."""
    return ["`" + n.replace("`", "``") + "`" for n in names]


def undotted(name: str) -> str:
    """A column name without dots, which Spark's Arrow functions would take for fields of a struct."""
    return name.replace(".", "\u2024").replace("`", "'")


def with_columns(
    df: DataFrame, work: Callable[[pa.Array], Sequence[pa.Array]], added: str, keep: Sequence[str] | None = None, text: str = "text"
) -> DataFrame:
    """Append columns that 'work' derives from the texts of a step.

    'added' declares the new columns; a column of the input with the same name
    is replaced. 'keep' names the input columns to return, all by default.
    """
    new = T.StructType.fromDDL(added)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*quoted(dict.fromkeys([*keep, text])))
    source, returned = source.toDF(*map(undotted, source.columns)), [*keep, *new.names]
    keep = [*map(undotted, keep)]
    schema = T.StructType([source.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, text):
                yield pa.RecordBatch.from_arrays([step.column(c) for c in keep] + list(work(filled(step.column(text)))), names=schema.names)

    return source.mapInArrow(run, schema).toDF(*returned)
