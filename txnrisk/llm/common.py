"""Shared steps of the text operators: tables, stored intermediate results, Arrow maps, words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.session import scratch_path, ship_by_value

#: Rows that a task's Python code handles at once; bounds its memory however large Arrow's batches are.
SLICE_ROWS = 256

WORD = re.compile(r"\w+")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared storage and read again.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_map(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: StructType | str) -> DataFrame:
    """``df`` mapped by a Python function that gets slices of rows and returns columns.

    Each task calls ``start`` once, for what it loads or remembers between slices.
    """
    return arrow_flow(df, lambda slices: map(start(), slices), schema)


def arrow_flow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: StructType | str) -> DataFrame:
    """``df`` mapped by a Python function that gets all slices of a task in turn and yields columns when it likes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(schema)
    ship_by_value(arrow_flow)

    def flow(batches):
        slices = (batch.slice(k, SLICE_ROWS) for batch in batches for k in range(0, batch.num_rows, SLICE_ROWS))
        for columns in run(slices):
            yield pa.RecordBatch.from_pydict(columns, schema=target)

    return df.mapInArrow(flow, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A slice's texts, a null one as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def split_words(texts: pa.Array, letters: bytes, alone: str = "") -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of several texts; for every word in turn its place among them, and the text that it is in.

    ``letters`` says what each ASCII byte becomes first; words then lie between white space. The character
    ``alone`` is always a word of its own. A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))
    _, offsets, data = texts.buffers()
    if not data:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    mapped = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data.to_pybytes().translate(letters))])
    words = pc.ascii_split_whitespace(pc.replace_substring(mapped, alone, f" {alone} ") if alone else mapped)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    distinct, place = coded.dictionary.cast(pa.large_binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    if b"" in distinct:  # white space at a text's ends
        full = place != distinct.index(b"")
        place, owner = place[full], owner[full]
    return distinct, place, owner


def taken(batch: pa.RecordBatch, column: str, rows: list[int]) -> pa.Array:
    return batch.column(column).take(pa.array(rows, pa.int64()))


def lowered(text: str) -> str:
    """``text`` in lower case, each character in its old place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def crc_mod(column: str, n: int) -> Column:
    """crc32 of a column's text, modulo ``n``: a split that depends on nothing but the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % n, F.lit(0))


def bounded_sample(df: DataFrame, by: str, key: str, rows: int) -> DataFrame:
    """At most about ``rows`` rows for each value of ``by``, chosen by a hash of ``key``.

    A count for each value sets the hash's cut-off, so no rows are sorted or gathered. The counts are
    stored first: their size then shows that ``df`` need not be shuffled to meet them.
    """
    counts = saved(df.groupBy(F.col(by).alias("_by")).agg(F.count("*").alias("_n")), "counts")
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    return df.join(counts, F.col(by) == F.col("_by")).filter(share * F.col("_n") < rows).drop("_by", "_n")
