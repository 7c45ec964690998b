"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from crowdline.session import scratch_path
from crowdline.sources.tables import read_table

# Rows whose texts are held as Python objects at the same time.
ROWS_AT_ONCE = 256

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; a null text is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps prune its columns, and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str], but: str) -> DataFrame:
    """Leave out columns that new ones replace, except the one they are made of."""
    taken = {name.lower() for name in names}
    return df.select(*(f"`{c}`" for c in df.columns if c == but or c.lower() not in taken))


def map_texts(df: DataFrame, text_col: str, new_columns: str,
              make: Callable[[], Callable[[str | None], tuple]], keep_text: bool = False) -> DataFrame:
    """Replace the text column (or follow it, with ``keep_text``) by columns that a function computes from it.

    ``make`` runs once per task and returns the function, which takes one text
    (or null; a list of numbers works too) and returns one value per new column.
    ``new_columns`` names and types them as in a table definition.  The other
    columns pass unchanged; those named like a new one are replaced.
    """
    added = _parse_datatype_string(new_columns).fields
    df = without(df, [f.name for f in added], text_col)
    kept = [f for f in df.schema.fields if keep_text or f.name != text_col]
    schema = StructType(kept + added)
    types = [f.type for f in to_arrow_schema(StructType(added))]
    names = [f.name for f in schema.fields]

    def read(cell: pa.Scalar) -> object:
        if isinstance(cell, pa.ListScalar):
            return cell.values.to_numpy(zero_copy_only=False).tolist() if cell.is_valid else None
        return cell.as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            others = [i for i in range(batch.num_columns) if keep_text or i != place]
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = zip(*(function(read(cell)) for cell in part.column(place)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in others]
                    + [pa.array(v, type=kind) for v, kind in zip(values, types, strict=True)],
                    names=names)
        # Workers live on for later tasks; give back what this one's batches took.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, function: Callable[[pa.Table], list[tuple]], schema: str,
               names: list[str], types: list[pa.DataType]) -> DataFrame:
    """Apply a function to the rows of each ``group``, a long column; its groups
    have a bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if waiting and batch.num_rows and batch["group"][-1] == waiting[0]["group"][0]:
                waiting.append(batch)
                continue
            table = pa.Table.from_batches([*waiting, batch])
            keys = table["group"].to_numpy()
            ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            rows, start = [], 0
            for end in ends:
                rows += function(table.slice(start, end - start))
                start = end
            waiting = [b for b in table.slice(start).combine_chunks().to_batches() if b.num_rows]
            yield result(rows)
        if waiting:
            yield result(function(pa.Table.from_batches(waiting)))

    return df.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def one_row_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one of the rows that repeat all ``keys``; the others hold a column
    ``row``.  Repeats are rare, so rows without them are not shuffled."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1").select(*keys).checkpoint()
    if repeated.isEmpty():
        return rows.select("row")
    same = [rows[key].eqNullSafe(repeated[key]) for key in keys]
    once = rows.join(repeated, same, "left_anti").select("row")
    merged = (rows.join(repeated, same, "left_semi").groupBy(*keys)
              .agg(F.any_value("row").alias("row")).select("row"))
    return once.unionByName(merged)
