"""Write documents as flat token files and count tokens by scanning for separators.

A token file holds 16-bit little-endian token ids and nothing else: documents in a row, each
followed by the end-of-document id. ``count_tokens`` needs no index and no tokenizer: it cuts
the files into blocks, searches every block for separators with one vectorised comparison, and
carries the last separator and the number of documents from block to block by a prefix scan.
So documents that cross a block's border, or span many blocks, are counted whole.

Null and empty texts have no tokens. Tokens after the last separator of a file are a last
document. Empty files have no documents. Files are read through Arrow's file systems, so the
folder can be any shared storage that those reach.
"""

from __future__ import annotations

import base64
import os
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pagesift.llm.tables import written
from pagesift.session import read_table, work_dir

#: How the vocabulary's texts were split before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The first id that the vocabulary leaves free.
END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 22


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or absolute path; Spark writes local URIs with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_token_files(docs: DataFrame, folder: str, ranks: bytes) -> DataFrame:
    """Encode all documents into token files, one per partition.

    ``ranks`` is the content of a tiktoken rank file. Returns the documents in file order:
    ``file``, ``place`` (from 0) and ``doc_id``. A task that runs again replaces its own file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        context = TaskContext.get()
        name = f"part-{context.partitionId():05d}.tokens"
        store, at = file_at(folder)
        store.create_dir(at)
        unfinished, place = f"{at}/.{name}-{context.taskAttemptId()}", 0
        with store.open_output_stream(unfinished) as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = encoding.encode_ordinary(text.as_py() or "")
                    out.write(np.array([*ids, END_OF_DOCUMENT], "<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(batch)), pa.array(np.arange(place, place + len(batch))), batch["doc_id"]],
                    ["file", "place", "doc_id"])
                place += len(batch)
        store.move(unfinished, f"{at}/{name}")

    kind = dict(docs.dtypes)["doc_id"]
    return written(docs.select("doc_id", "text").mapInArrow(encode, f"file string, place long, doc_id {kind}"), "token-places")


def separators(blocks: DataFrame, separator: int) -> DataFrame:
    """Add to each block (``path``, ``first``, ``size`` in tokens) the places of its separators."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.to_pylist()):
                store, at = file_at(row["path"])
                with store.open_input_file(at) as file:
                    tokens = np.frombuffer(file.read_at(2 * row["size"], 2 * row["first"]), "<u2")
                ends = pa.array([np.flatnonzero(tokens == separator) + row["first"]], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, ends], [*batch.schema.names, "ends"])

    return blocks.mapInArrow(search, "path string, tokens long, first long, size long, ends array<long>")


def count_tokens(spark: SparkSession, folder: str, separator: int = END_OF_DOCUMENT,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of all token files in a folder: ``file``, ``place``, ``first`` token and ``n_tokens``."""
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr("length div 2").alias("tokens"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.filter("tokens > 0").withColumn("first", first)
    blocks = blocks.withColumn("size", F.least(F.lit(block_tokens), F.col("tokens") - F.col("first")))
    # A row here is small but stands for a whole block. With a fixed number of partitions the
    # blocks stay spread over the cluster; otherwise their few bytes would end in one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = separators(blocks.repartition(tasks, "path", "first"), separator)
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "path", "tokens", "ends", (F.col("first") + F.col("size") == F.col("tokens")).alias("is_last"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)).alias("end_before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("docs_before"))
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), "end_before")
    unfinished = F.col("is_last") & (last_end < F.col("tokens") - 1)
    ends = F.concat(F.array("end_before"), "ends", F.when(unfinished, F.array("tokens")).otherwise(
        F.array().cast("array<long>")))
    each = F.transform(F.slice(ends, 2, F.size(ends) - 1), lambda end, k: F.struct(
        (F.col("docs_before") + k).alias("place"), (F.get(ends, k) + 1).alias("first"),
        (end - F.get(ends, k) - 1).alias("n_tokens")))
    return (scanned.select(F.regexp_extract("path", "[^/]+$", 0).alias("file"), F.explode(each).alias("doc"))
            .select("file", "doc.*"))


def document_token_counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, by way of token files in the work folder."""
    folder = work_dir(docs.sparkSession, "llm", "token-files")
    places = write_token_files(docs, folder, ranks)
    # Both sides have a row per document, which the planner can't tell from the files' size.
    return (places.join(count_tokens(docs.sparkSession, folder).hint("merge"), ["file", "place"])
            .select("doc_id", "n_tokens", "file", "place"))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    with open(posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return document_token_counts(read_table(spark, data_dir, "documents"), file.read())
