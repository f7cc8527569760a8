"""Python UDF wrappers for conversions that Spark's built-in functions cannot express."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, NumericType, StringType


def make_conversion_udf(
    convert: Callable[[Any], Any], result_type: DataType
) -> Callable[[Column], Column]:
    """Wrap a single-argument function in an Arrow UDF.

    Nulls pass through without calling ``convert``. A ``ValueError`` or ``TypeError`` marks the value as
    unconvertible and yields null; any other exception is a bug and fails the job. If ``result_type``
    is a string type, non-null results are converted with ``str``.
    """
    arrow_type = to_arrow_type(result_type)
    returns_string = isinstance(result_type, StringType)

    def try_convert(value: Any) -> Any:
        try:
            result = None if value is None else convert(value)
        except (ValueError, TypeError):
            return None
        return str(result) if returns_string and result is not None else result

    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [try_convert(value) for value in values.to_pylist(maps_as_pydicts="lossy")],
            arrow_type,
        )

    return F.arrow_udf(convert_batch, result_type)


def get_intermediate_type(stored_type: DataType) -> DataType:
    """Return the UDF result type for values that will be stored as ``stored_type``.

    Python integers are unbounded, so numbers are returned as strings. An out-of-range value then reaches
    the constraint checks instead of failing the job.
    """
    return StringType() if isinstance(stored_type, NumericType) else stored_type
