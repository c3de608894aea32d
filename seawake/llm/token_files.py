"""Token ids in ORC files.

Documents are range-partitioned and sorted by id before encoding, so the files hold them in
ascending order. ORC's integer run-length encoding packs the ids; row indexes and a Bloom
filter on the document id let readers skip stripes and row groups, and stripes of one file
can be read in parallel.

A null or empty text holds only the end id. Rows that repeat an id are all kept and lie
next to each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seawake.llm.tables import running_start, written
from seawake.llm.tokens import encoder, tokenizer_path
from seawake.session import scratch_path

END_ID = 2


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_tokens`` and ``ids``, the end id included."""
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = slim.schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                codes = [code + end for code in tokens.encode(part.column(1).to_pylist())]
                counts = np.array([len(code) // 4 for code in codes], np.int64)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(codes), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), ids],
                                                 [id_col, "n_tokens", "ids"])

    return slim.mapInArrow(encode, f"`{id_col}` {kind}, n_tokens bigint, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", stripe_bytes: int = 64 << 20, index_rows: int = 10_000) -> None:
    """Encode documents into ORC files below ``path``, in ascending order of id."""
    ordered = (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col))
    (encode_documents(ordered, tokenizer, end_id, id_col, text_col).write
     .option("compression", "zstd")
     .option("orc.stripe.size", str(stripe_bytes))
     .option("orc.row.index.stride", str(index_rows))
     .option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", id_col)
     .option("orc.bloom.filter.fpp", "0.01")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on the id prune stripes by statistics and Bloom filter."""
    return spark.read.orc(path)


def token_index(stored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per stored document where its ids start in the whole sequence, how many, and their CRC-32."""
    slim = stored.select(id_col, "n_tokens", "ids", F.col("_metadata.file_path").alias("file"))
    kind = slim.schema[0].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            flat, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            crcs = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(crcs, pa.int64()), batch.column(3)],
                [id_col, "n_tokens", "ids_crc32", "file"])

    # Sizes, places and the result all read the digests, so the files themselves are read once.
    rows = written(slim.mapInArrow(digest, f"`{id_col}` {kind}, n_tokens bigint, ids_crc32 bigint, file string"), "digests")
    # File names carry the writing partition's number, and partitions are ranges of ids.
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).withColumn("part", part)
    starts = running_start(totals, "part", "tokens").select("file", "before")
    ahead = Window.partitionBy("file").orderBy(id_col, "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("ahead", F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0)))
            .join(starts, "file")
            .select(id_col, (F.col("before") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32"))


def store_and_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all documents as token files to the scratch folder and index what was written."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path(folder))
    return token_index(read_token_files(docs.sparkSession, path))
