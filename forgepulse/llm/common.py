"""Shared pieces of the text operators: staged tables, word splitting, fold rules."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.sources.store import shared_dir

# Words are runs of bytes outside blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXTS_AT_ONCE = 256

_RUN = uuid.uuid4().hex[:12]
_made: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder for one staged table or set of files."""
    path = f"{shared_dir(spark)}/forgepulse/llm/{_RUN}/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    It cuts lineage so that a lost executor repeats one step only, and gives
    the planner the true size of what follows, on which it bases broadcasts.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession, tables: Iterable[DataFrame] | None = None) -> int:
    """Delete the tables that this process staged, or only ``tables`` of them, as ``staged`` returned them.

    Results that still read them must be stored first.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    names = None if tables is None else {file.split("/")[-2] for table in tables for file in table.inputFiles()}
    count = 0
    for made in [path for path in _made if names is None or path.split("/")[-1] in names]:
        _made.remove(made)
        path = hadoop(made)
        count += bool(path.getFileSystem(conf).delete(path, True))
    return count


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def text_bytes(text: str = "text") -> Column:
    """The whole text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def split_words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    return text.lower().split()


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    return df.mapInArrow(function, schema)


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``map_batches`` for rows with long texts, handed over few at a time so that workers stay small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch.slice(i, TEXTS_AT_ONCE) for batch in batches
                            for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, salt: str) -> tuple[DataFrame, dict[int, int]]:
    """Staged ``id, text, label`` of about ``per_class`` labelled documents of each class, and all labels' counts.

    ``labels`` has ``doc_id, label``; only 0 and 1 count. The rows are chosen by
    hash from the labels alone, which bounds them, so they are broadcast and
    texts are not shuffled. ``id`` is a hash of the text; repeated texts count once.
    """
    usable = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("label").cast("int").alias("label"))
    totals = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, per_class / max(1, totals.get(1, 0))).otherwise(
        per_class / max(1, totals.get(0, 0)))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(salt)), F.lit(1_000_000)) / 1e6
    chosen = F.broadcast(usable.filter(place < share))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").filter(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("id"), text_bytes().alias("text"), "label")
    return staged(found.dropDuplicates(["id"]), f"{salt}-examples"), totals


def sampling_shift(totals: dict[int, int], per_class: int) -> float:
    """How much higher the log odds of label 1 are in a ``labelled_sample`` than among all labels.

    A logistic intercept fitted on the sample, less this, holds for all labels.
    """
    ones, zeros = (min(1.0, per_class / max(1, totals.get(label, 0))) for label in (1, 0))
    return math.log(ones / zeros)
