"""Column expressions over whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def _as_text(name: str, data_type) -> Column:
    c = F.col(name)
    if isinstance(data_type, (DoubleType, FloatType)):
        # Grouping treats -0.0 as 0.0 (and every NaN as one value); so does the fingerprint.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def row_fingerprint(schema: StructType) -> Column:
    """SHA-256 (32 bytes) of an injective text encoding of the schema's columns.

    Each value is written as its length in characters, a colon and its text, a null as
    ``-``; the casts to text keep every digit of a double and the microseconds of a
    timestamp.  Rows that are equal in every column (null equal to null) get the same
    fingerprint, and different rows collide only with SHA-256 probability, so the
    32-byte fingerprint can stand in for the whole row as a de-duplication key.
    """
    parts = []
    for field in schema.fields:
        text = _as_text(field.name, field.dataType)
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))
