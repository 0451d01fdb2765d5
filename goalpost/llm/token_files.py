"""Read and write compressed files of token ids in ascending document order.

A dataset is a directory containing ``segments``, with one Parquet file per shard, and a
``manifest.json`` that is written last. Each row is a segment of whole documents: their ids,
lengths and token ids, split into independent, checksummed ``range_coder`` blocks. Parquet is only
the container. It lets Spark commit the files and skip segments outside a ``doc_id`` range.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.llm.arrays import (
    slice_by_size,
    flatten_lists,
    sizes_to_offsets,
    iter_text_slices,
)
from goalpost.llm.corpus import normalized_text
from goalpost.llm.range_coder import IDS_PER_BLOCK, decode_blocks, encode_blocks
from goalpost.llm.tokenizing import ENCODING_SLICE_BYTES, Tokenizer, append_id
from goalpost.sources import files

FORMAT_VERSION = "mixed-range-1"
SHARD_TEXT_BYTES = 80 * 1024 * 1024

_IDS_PER_SEGMENT = 64 * IDS_PER_BLOCK
_IDS_PER_BATCH = 1024 * IDS_PER_BLOCK
_SEGMENTS_SCHEMA = """
    shard long, offset long, n_ids long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<long>, blocks array<binary>
"""

Item = TypeVar("Item")


class _Segment(NamedTuple):
    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> dict:
    """Tokenize each text in full, append ``end_id``, write the ids and return the manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle. Each task then tokenizes and
    compresses its shard as a stream. A null or empty text is stored as just ``end_id``. Null
    document ids sort first, and rows with duplicate ids are all kept, ordered by text hash.
    Fails if the path already contains files.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 1

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES)
            ):
                ids, offsets = flatten_lists(
                    append_id(tokenizer.encode(rows["text"]), end_id)
                )
                lengths = np.diff(offsets)
                for doc_slice in slice_by_size(lengths, _IDS_PER_SEGMENT):
                    token_ids = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                    yield _Segment(
                        rows["doc_id"][doc_slice].to_pylist(),
                        lengths[doc_slice],
                        token_ids,
                    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segments in _batch_segments(
            tokenize(batches), lambda segment: len(segment.ids)
        ):
            # Release the tokenizer's freed Arrow memory; the coder's numpy arrays can't reuse it.
            pa.default_memory_pool().release_unused()
            yield _compress_segments(segments, TaskContext.get().partitionId(), offset)
            offset += sum(len(segment.ids) for segment in segments)

    # The tie-breakers prevent skew even if a third of all rows share one id or are duplicates.
    tie_breakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = ["doc_id", *tie_breakers]
    shard_count = math.ceil(text_bytes / shard_text_bytes)
    shards = texts.withColumns(tie_breakers).repartitionByRange(shard_count, *sort_keys)
    sorted_df = shards.sortWithinPartitions(*sort_keys).select(
        "doc_id", normalized_text()
    )
    segments = sorted_df.mapInArrow(write_shard, _SEGMENTS_SCHEMA)
    segments.write.parquet(f"{path}/segments", compression="none")

    sizes = dict(_read_segments(spark, path).groupBy("shard").sum("n_ids").collect())
    starts = sizes_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    )
    manifest = {
        "format": FORMAT_VERSION,
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "n_ids": int(starts[-1]),
        "shard_starts": starts[:-1].tolist(),
    }
    files.publish_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return manifest


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``between`` selects an inclusive ``doc_id`` range and decodes only its segments. With ``packed``,
    ``ids`` is binary (4 bytes per id, little-endian), not an array. A corrupt block fails the job.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
    if manifest["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has the format {manifest['format']!r}, not {FORMAT_VERSION!r}"
        )
    shard_starts = np.array(manifest["shard_starts"], np.int64)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for segments in _batch_segments(rows, lambda segment: segment["n_ids"]):
            blocks = iter(
                decode_blocks([block for seg in segments for block in seg["blocks"]])
            )
            for segment in segments:
                ids = np.concatenate(list(islice(blocks, len(segment["blocks"]))))
                yield _build_document_batch(
                    segment, ids, shard_starts[segment["shard"]], packed
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    segments = _read_segments(spark, path)
    if between is None:
        return segments.mapInArrow(decompress, schema)
    low, high = between
    overlaps = (F.col("last_doc_id") >= low) & (
        F.coalesce("first_doc_id", F.lit(high)) <= high
    )
    documents = segments.filter(overlaps).mapInArrow(decompress, schema)
    return documents.filter(F.col("doc_id").between(low, high))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _batch_segments(
    segments: Iterable[Item], count_ids: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield batches with just enough segments to fill the range coder's lanes."""
    batch, size = [], 0
    for segment in segments:
        batch.append(segment)
        size += math.ceil(count_ids(segment) / IDS_PER_BLOCK) * IDS_PER_BLOCK
        if size >= _IDS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _compress_segments(
    segments: list[_Segment], shard: int, offset: int
) -> pa.RecordBatch:
    segment_blocks = [
        np.split(seg.ids, range(IDS_PER_BLOCK, len(seg.ids), IDS_PER_BLOCK))
        for seg in segments
    ]
    encoded = iter(
        encode_blocks([block for blocks in segment_blocks for block in blocks])
    )
    sizes = np.array([len(seg.ids) for seg in segments])
    return pa.record_batch(
        {
            "shard": np.full(len(segments), shard),
            "offset": offset + sizes_to_offsets(sizes)[:-1],
            "n_ids": sizes,
            "first_doc_id": pa.array([seg.doc_ids[0] for seg in segments], pa.int64()),
            "last_doc_id": pa.array([seg.doc_ids[-1] for seg in segments], pa.int64()),
            "doc_ids": pa.array(
                [seg.doc_ids for seg in segments], pa.list_(pa.int64())
            ),
            "lengths": pa.array(
                [seg.lengths.tolist() for seg in segments], pa.list_(pa.int64())
            ),
            "blocks": [list(islice(encoded, len(blocks))) for blocks in segment_blocks],
        }
    )


def _build_document_batch(
    segment: dict, ids: np.ndarray, shard_start: int, packed: bool
) -> pa.RecordBatch:
    offsets = sizes_to_offsets(segment["lengths"])
    if packed:
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    else:
        column = pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4"))
    return pa.record_batch(
        {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": shard_start + segment["offset"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": column,
        }
    )
