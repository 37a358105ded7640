"""Run a Python step over a text column in Arrow batches, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rebuy.llm.tokens import Texts, blocks

TEXT = "__text"
#: Python workers get so many bytes of rows at a time, unless the session sets its own limit.
BATCH_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` for rows that hold whole texts: batches are limited by bytes, not only by rows. Spark reads
    the limit when the result is computed, so it stays set in the session."""
    conf = df.sparkSession.conf
    conf.set(BATCH_LIMIT, conf.get(BATCH_LIMIT, str(BATCH_BYTES)))
    return df.mapInArrow(run, schema)


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` that the new ``names`` leave standing (names differ by more than case)."""
    new = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in new]


def add_from_text(df: DataFrame, text: str | Column, fields: StructType,
                  compute: Callable[[Texts], dict[str, object]], keep_text: bool = True) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from blocks of whole texts.

    ``compute`` gets texts of bounded total size (a longer text comes alone) and
    returns one value per text for every field. Columns of ``df`` with the name of
    a new field are replaced; null texts read as empty. A text given by name is sent to
    the Python workers once, and not sent back without ``keep_text``.
    """
    kept = without(df, fields.names)
    if isinstance(text, str) and not keep_text:
        kept = [c for c in kept if c != text]
    once = isinstance(text, str) and text in kept
    sent = [named(c) for c in kept]
    source = df.select(*sent) if once else df.select(*sent, (named(text) if isinstance(text, str) else text).alias(TEXT))
    at = kept.index(text) if once else len(kept)
    schema = StructType([*[StructField(c, df.schema[c].dataType) for c in kept], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in fields.fields]
        for batch in batches:
            for block in blocks(batch.column(at)):
                new = compute(block)
                old = [batch.column(i).slice(block.first, len(block)) for i in range(len(kept))]
                made = [x if isinstance(x := new[f.name], pa.Array) else pa.array(x, type=kind)
                        for f, kind in zip(fields.fields, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*old, *made], names=[*kept, *fields.names])

    return map_texts(source, run, schema)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with columns ``c0``, ``c1``, ..., which no added column can clash with; ``toDF`` brings the names back."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])
