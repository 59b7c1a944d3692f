"""Helpers for fitting one small model per group and applying it to that group's rows.

A model is stored as one row: the group key plus some arrays. NumPy callbacks receive the model as a dict and the
rows as an Arrow table, and return a dict of columns. Fitting requires bounded input; inference has no size limit.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsieve.operators.joins import SALT, SLICES, HotKeys
from chainsieve.schemas import make_schema
from chainsieve.session import get_shuffle_partitions
from chainsieve.sources.scratch import Measured, as_dataframe

Model = Mapping[str, Any]
Columns = Mapping[str, Any]

# When the models are this many times larger than the input rows, shuffling both is cheaper than broadcasting.
MODEL_TO_ROWS_RATIO = 4

# Prepared models cached per task. With more groups than this, each partition is sorted by group first.
MODEL_CACHE_SIZE = 8


def flatten_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array, in row order."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return flatten_column(table, column).reshape(len(table), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_column_dict(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Return a table's columns keyed by name, for passing through to the output."""
    return dict(zip(table.column_names, table.columns))


def to_table(columns: Columns | None, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with ``schema``, converting matrices to array columns. None gives an empty table."""
    if columns is None:
        return schema.empty_table()

    def to_column(values):
        if isinstance(values, np.ndarray) and values.ndim == 2:
            return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
        return values

    return pa.table({name: to_column(columns[name]) for name in schema.names}).cast(
        schema
    )


def _row_to_model(table: pa.Table, row_idx: int) -> Model:
    scalars = {name: column[row_idx] for name, column in to_column_dict(table).items()}
    return {
        name: (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )
        for name, scalar in scalars.items()
    }


def _single_model_or_none(table: pa.Table) -> Model | None:
    return _row_to_model(table, 0) if len(table) else None


def _model_to_row(model: Model, key: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    columns = {
        name: np.reshape(value, (1, -1) if np.ndim(value) else 1)
        for name, value in model.items()
    }
    return to_table({**columns, schema.names[0]: key[:1]}, schema)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` for a grouped Python UDF.

    The partition count is fixed because Spark would otherwise coalesce small partitions regardless of compute cost.
    ``toDF`` gives the columns new expression IDs, which a cogroup needs when both sides come from the same table.
    """
    return (
        df.toDF(*df.columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
    )


def fit_models(
    df: DataFrame, by: str, fit: Callable[[pa.Table], Model], model_schema: StructType
) -> DataFrame:
    """Fit one model per group, with the fields in ``model_schema``. The caller must bound the size of each group."""
    schema = make_schema(df.select(by).schema, model_schema)
    arrow_schema = to_arrow_schema(schema)
    return repartition_and_group(df, by).applyInArrow(
        lambda group: _model_to_row(fit(group), group[by], arrow_schema), schema
    )


def refit_models(
    df: DataFrame,
    models: DataFrame,
    by: str,
    refit: Callable[[Model | None, pa.Table], Model],
    model_schema: StructType,
) -> DataFrame:
    """Fit models as in `fit_models`, also passing ``refit`` the group's previous model, if any."""
    schema = make_schema(df.select(by).schema, model_schema)
    arrow_schema = to_arrow_schema(schema)

    def refit_group(group: pa.Table, previous_model: pa.Table) -> pa.Table:
        if not len(group):
            return arrow_schema.empty_table()
        return _model_to_row(
            refit(_single_model_or_none(previous_model), group), group[by], arrow_schema
        )

    return (
        repartition_and_group(df, by)
        .cogroup(repartition_and_group(models, by))
        .applyInArrow(refit_group, schema)
    )


def map_cogroups(
    rows: DataFrame | Measured,
    lookup: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns | None],
    schema: StructType,
    skew_reference: DataFrame | Measured | None = None,
    together: str | None = None,
) -> DataFrame:
    """Cogroup ``rows`` with ``lookup``, salting hot keys, and call ``func(lookup_rows, bucket_rows)``.

    Each call receives all of a key's lookup rows, which should be few, and one bounded salt bucket of its rows.
    Detecting hot keys scans ``rows``, or ``skew_reference`` if given: a cheaper table with similar keys.
    Rows with the same key and the same value in the ``together`` column go to the same bucket.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply_to_bucket(bucket_rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return to_table(
            func(lookup_rows, bucket_rows) if len(bucket_rows) else None, arrow_schema
        )

    hot_keys = HotKeys(rows if skew_reference is None else skew_reference, keys)
    if together:
        salted = (
            hot_keys.with_slices(as_dataframe(rows))
            .withColumn(SALT, F.pmod(F.hash(together), SLICES))
            .drop(SLICES)
        )
    else:
        salted = hot_keys.spread(as_dataframe(rows))
    grouped_rows = repartition_and_group(salted, *keys, SALT)
    grouped_lookup = repartition_and_group(hot_keys.replicate(lookup), *keys, SALT)
    return grouped_rows.cogroup(grouped_lookup).applyInArrow(apply_to_bucket, schema)


def split_groups(batch: pa.RecordBatch, by: str) -> Iterator[tuple[Any, pa.Table]]:
    """Yield ``(key, rows)`` for each group in a batch."""
    keys = batch[by].dictionary_encode()
    codes = keys.indices.to_numpy()
    sorted_table = pa.table(batch).take(np.argsort(codes, kind="stable"))
    sizes = np.bincount(codes)
    for key, end, size in zip(keys.dictionary.to_pylist(), np.cumsum(sizes), sizes):
        yield key, sorted_table.slice(end - size, size)


def map_with_model(
    rows: DataFrame | Measured,
    models: Measured,
    by: str,
    func: Callable[[Model | None, pa.Table], Columns | None],
    schema: StructType,
    prepare: Callable[[Model], Model] = dict,
) -> DataFrame:
    """Call ``func(prepare(model), rows)`` on batches of each group's rows, passing None if the group has no model.

    If their measured size is small, models are broadcast and prepared once per task, so the rows are not shuffled.
    Otherwise each model is shuffled to its group's salt buckets.
    """

    def prepare_or_none(model: Model | None) -> Model | None:
        return model and prepare(model)

    exceeds_size_ratio = (
        isinstance(rows, Measured) and models.size > MODEL_TO_ROWS_RATIO * rows.size
    )
    if exceeds_size_ratio or not models.is_small:
        return map_cogroups(
            rows,
            models.df,
            [by],
            lambda model_rows, batch: func(
                prepare_or_none(_single_model_or_none(model_rows)), batch
            ),
            schema,
        )
    collected = models.df.toArrow()
    models_by_key = {
        key: _row_to_model(collected, row_idx)
        for row_idx, key in enumerate(collected[by].to_pylist())
    }
    broadcast_models = models.df.sparkSession.sparkContext.broadcast(models_by_key)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_model = lru_cache(MODEL_CACHE_SIZE)(
            lambda key: prepare_or_none(broadcast_models.value.get(key))
        )
        for batch in batches:
            for key, group in split_groups(batch, by):
                yield from to_table(
                    func(get_model(key), group), arrow_schema
                ).to_batches()

    input_df = (
        as_dataframe(rows).sortWithinPartitions(by)
        if models.rows > MODEL_CACHE_SIZE
        else as_dataframe(rows)
    )
    return input_df.mapInArrow(apply_to_batches, schema)
