"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8(column: str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a size is already configured.

    Document batches reach Spark's default limit of 64 MB, and each task holds several off-heap copies of a batch.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, str(8 << 20))
    return docs


def arrow_struct(fields: str) -> pa.StructType:
    """Convert a DDL field list such as ``"start long, end long"`` to an Arrow struct type."""
    return to_arrow_type(StructType.fromDDL(fields))


def add_fields(
    docs: DataFrame, fields: str, compute: Callable[..., pa.Array], *inputs: Column
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``inputs`` and add the resulting struct's ``fields`` as columns."""
    schema = StructType.fromDDL(fields)
    struct_col = schema.names[0]
    with_struct = limit_arrow_batch_size(docs).withColumn(
        struct_col, F.arrow_udf(lambda *batch: compute(*batch), schema)(*inputs)
    )
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    )


def add_text_fields(
    docs: DataFrame, fields: str, compute: Callable[[str], tuple], column: str = "text"
) -> DataFrame:
    """Add ``fields`` by applying ``compute`` to each text. Null is treated as empty, and invalid UTF-8 is replaced."""
    result_type = arrow_struct(fields)

    def compute_batch(texts: pa.Array) -> pa.Array:
        rows = (compute(text.as_py().decode(errors="replace")) for text in texts)
        return pa.array(rows, result_type, size=len(texts))

    return add_fields(docs, fields, compute_batch, to_utf8(column))
