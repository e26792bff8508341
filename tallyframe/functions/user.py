"""Wrap Python functions as Arrow UDFs. Prefer built-in Spark functions where available."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def scalar_function(
    function: Callable, result_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a pure scalar function as an Arrow UDF.

    Rows are transferred in Arrow batches. A null argument yields null without calling the function.
    A function with a single integer or string argument is called once per distinct value in each
    batch. Results are converted to ``result_type``; an incompatible result fails the job instead
    of silently becoming null.
    """
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)
    is_floating = pa.types.is_floating(arrow_type)
    is_integer = pa.types.is_integer(arrow_type)

    def apply_to_row(args: tuple):
        result = None if None in args else function(*args)
        if result is None:
            return None
        if is_integer and result != int(result):
            raise ValueError(f"{result!r} is not a whole number")
        return float(result) if is_floating else result

    def map_rows(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array([apply_to_row(args) for args in rows], arrow_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        input_type = arrays[0].type
        if len(arrays) == 1 and (
            pa.types.is_integer(input_type) or pa.types.is_string(input_type)
        ):
            encoded = arrays[0].dictionary_encode()
            return map_rows(encoded.dictionary).take(encoded.indices)
        return map_rows(*arrays)

    return arrow_udf(apply_to_batch, result_type)


def array_function(
    function: Callable, result_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a vectorized function over Arrow arrays as a UDF that is called once per batch.

    The function must handle nulls and return an Arrow or NumPy array of the same length. A result
    that cannot be cast losslessly to ``result_type`` fails the job.
    """
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(function(*arrays)).cast(arrow_type)

    return arrow_udf(apply_to_batch, result_type)


def register_function(
    spark: SparkSession,
    name: str,
    function: Callable,
    result_type: DataType | str,
    *,
    takes_arrays: bool = False,
) -> None:
    """Register a SQL UDF as ``name``, using :func:`scalar_function` or :func:`array_function`."""
    make_udf = array_function if takes_arrays else scalar_function
    spark.udf.register(name, make_udf(function, result_type))
