"""Helpers shared by the corpus operators: reading tables, fixed folds and word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from auditlens.sources.sinks import run_folder
from auditlens.sources.tables import read_table

# A-Z to a-z, every other byte unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Letters and digits of ASCII (lower-cased) and all bytes of longer characters stay; the rest separates words.
LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def fold(id_col: str | Column, folds: int) -> Column:
    """A fixed fold of a row: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % folds


def in_fold(id_col: str | Column, folds: int, number: int) -> Column:
    """Whether a row lies in fold ``number``; false for a null id."""
    return F.coalesce(fold(id_col, folds) == number, F.lit(False))


def outside_fold(id_col: str | Column, folds: int, number: int) -> Column:
    """Whether a row may be learned from: it has an id, and its fold isn't ``number``."""
    return F.coalesce(fold(id_col, folds) != number, F.lit(False))


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` from a table in the shared folder: computed once, and safe if executors are lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def space_split(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, as UTF-8."""
    return text.encode().translate(LOWER).split() if text else []


def letter_split(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(LOWER_WORDS).split() if text else []


def text_function(ddl: str, start):
    """A column function of a text whose value has the type ``ddl``.

    ``start`` is called once in each task and returns a function from a list of texts to a list of values.
    Marked as non-deterministic, so that Spark computes it once per row and not again for a later filter.
    """
    kind = StructType.fromDDL(f"value {ddl}")["value"].dataType
    arrow_type = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for texts in batches:
            parts = [pa.array(function(texts[at:at + 512].to_pylist()), type=arrow_type)
                     for at in range(0, len(texts), 512)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=arrow_type)

    return F.arrow_udf(apply, kind).asNondeterministic()


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """About ``size`` rows (all, if there are fewer), chosen by a hash of ``key``: the same ones each time."""
    total = df.count()
    if total <= size:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * size / total))


def labels_by_id(labels: DataFrame, id_col: str, label_col: str, allowed: Column, size: int) -> dict:
    """The labels (0 or 1) of about ``size`` ids among the rows that are allowed; the majority of repeated ones.

    Rows without an id or a label are left out. ``size`` bounds what the driver and each task hold.
    """
    known = (labels.where(allowed & F.col(label_col).isNotNull()).groupBy(id_col)
             .agg((F.avg(label_col) >= 0.5).cast("int").alias("label")))
    return dict(tuple(row) for row in bounded_sample(known, size, id_col).collect())


def largest_long(number: int) -> int:
    """A sum as a 64-bit integer; one beyond that range counts as the largest."""
    return min(number, (1 << 63) - 1)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, dimensions: int | None = None,
                    **more: Column) -> DataFrame:
    """(vec_id, vector, and ``more`` columns): each component x of a usable vector as floor(scale * x), within +-2^27.

    Left out are null vectors, those with null, infinite or NaN components, and those of another length than
    ``dimensions`` (if given).
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    length = F.size(vector_col) > 0 if dimensions is None else F.size(vector_col) == dimensions
    limit = F.lit(float(1 << 27))

    def integer(x: Column) -> Column:
        return F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale).cast("double"))).cast("int")

    return (vectors.where(F.coalesce(length & finite, F.lit(False)))
            .select(F.col(id_col).alias("vec_id"), F.transform(vector_col, integer).alias("vector"),
                    *[column.alias(name) for name, column in more.items()]))
