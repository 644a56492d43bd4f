"""CSV import and export.

Exports are UTF-8 with a header row and no index column; quotes inside text are escaped by
doubling, so commas, quotes and non-ASCII letters survive a round trip, and NULL is written as
an empty field. Imports take a declared schema; ``inferSchema`` is only a fallback for
exploring unknown files because it costs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Cells read as missing by :func:`read_csv_text_nulls` when they are exactly one of these.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
            "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
# Stands for a quoted empty field while reading, which tells it from a missing one.
_EMPTY = "\x01"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as one CSV folder at ``path``, which must not exist, and return the path.

    ``single_file`` coalesces to one part file; use it only for small exports.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.options(**_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header and quoting; an empty unquoted field is NULL, a quoted one is ''.

    Without ``schema`` the types are inferred (one extra pass).
    """
    reader = (spark.read.options(**_OPTIONS).option("nullValue", "")
              .option("emptyValue", _EMPTY))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    table = reader.csv(path)
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    return table.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`"))
                              for c in texts})


def read_csv_text_nulls(spark: SparkSession, path: str, schema: StructType,
                        tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read every column as text, map missing-value tokens to NULL, then cast to ``schema``.

    Casting uses ``try_cast``, so a malformed value becomes NULL instead of failing the job.
    """
    text_schema = StructType.fromDDL(", ".join(f"`{f.name}` STRING" for f in schema.fields))
    raw = read_csv(spark, path, text_schema)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        c = F.when(~c.isin(list(tokens)), c)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
