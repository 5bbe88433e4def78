"""Surrogate keys: an MD5 hash of the text of the natural-key fields.

Each field is written in a canonical text form, nulls as the word ``NULL``,
and the texts are joined with ``|``. Equal field values therefore always give
equal keys on any engine that follows the same text rules:

* timestamps as ``YYYY-MM-DD HH:MM:SS+00`` in UTC, with a fraction only when
  it is not zero and without trailing zeros;
* decimals in their shortest plain form (``1.5``, ``12``, ``-3.25``);
* text byte for byte.

A null field and the text ``NULL`` give the same key on purpose: the key
follows the text, not the null-ness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType, TimestampType

NULL_TEXT = "NULL"
SEPARATOR = "|"


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` of a timestamp read in UTC.

    Spark's own timestamp-to-text cast already omits a zero fraction and
    trailing fraction zeros, so only the zone suffix is added. The session
    time zone must be UTC (see :func:`meterflow.configure_session`).
    """
    return F.concat(ts.cast("string"), F.lit("+00"))


def decimal_text(value: Column) -> Column:
    """Shortest plain text of a decimal: trailing fraction zeros and dot removed."""
    text = value.cast("string")
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(F.instr(text, ".") > 0, trimmed).otherwise(text)


def key_text(column: Column, data_type: DataType) -> Column:
    """Canonical text of one key field, ``NULL`` for a null."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = timestamp_text(column)
    elif isinstance(data_type, DecimalType):
        text = decimal_text(column)
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def surrogate_key(df: DataFrame, fields: list[str]) -> Column:
    """Lower-case hex MD5 of the ``|``-joined canonical texts of ``fields``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = []
    for i, name in enumerate(fields):
        if i:
            parts.append(F.lit(SEPARATOR))
        parts.append(key_text(F.col(name), types[name]))
    return F.md5(F.concat(*parts))
