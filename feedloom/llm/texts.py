"""Run a Python function over whole texts inside Spark tasks, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.session import ship_package

# Characters handed to a function at once.  A longer text comes alone, so the
# block bounds memory without cutting any text.
BLOCK_CHARS = 4_000_000


def slices(column: pa.Array, limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """(first, end) row ranges of ``column`` that hold about ``limit`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    first, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield first, i
            first, size = i, 0
        size += int(n)
    if first < len(lengths):
        yield first, len(lengths)


def bounded_sample(df: DataFrame, spread: Column, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest ``spread``, a hash; only hashes travel to find the bound."""
    smallest = df.select(spread.alias("s")).dropna().orderBy("s").limit(rows).agg(F.max("s")).first()[0]
    return df.where(spread <= F.lit(smallest))


def most_frequent(counts: DataFrame, most: int) -> list[Row]:
    """At most ``most`` rows of ``counts`` (word, n, ...), all more frequent than any other row, by falling ``n``.

    Tasks can know these words by heart.  Any other word is rare, so a join on
    the rest meets no hot key.
    """
    level = F.floor(F.log2("n") * 16)  # at most a thousand levels
    least, total = None, 0
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += r.words
        if total > most:
            break
        least = r.level
    rows = counts.where(level >= least).collect() if least is not None else []
    return sorted(rows, key=lambda r: (-r.n, r.word))


def map_texts(
    df: DataFrame,
    text: str,
    result: str,
    make: Callable[[], Callable[[list[str | None]], list]],
    keep_text: bool = False,
) -> DataFrame:
    """``df`` without its text, with the columns of the DDL string ``result`` computed from it.

    ``make`` runs once per task and returns a function from a list of texts
    (nulls included) to one sequence per result column.  Columns of ``df``
    named like a result column are replaced.  ``keep_text`` keeps the text.
    """
    added = StructType.fromDDL(result)
    kept = [c for c in df.columns if c not in added.names and (keep_text or c != text)]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *([] if text in kept else [F.col(f"`{text}`")]))
    schema = StructType([source.schema[c] for c in kept] + added.fields)
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        function = make()
        for batch in batches:
            for first, end in slices(batch.column(text)):
                part = batch.slice(first, end - first)
                values = function(part.column(text).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *arrays], names=schema.names)

    return source.mapInArrow(run, schema)
