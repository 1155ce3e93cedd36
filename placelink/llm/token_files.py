"""Store token ids as flat binary files that a training loop can memory-map.

A folder contains shards, each made up of three headerless little-endian files:

- ``<shard>.ids``: the concatenated token ids of its documents, as unsigned 16- or 32-bit integers;
- ``<shard>.offsets``: unsigned 64-bit offsets into that file, one more than there are documents;
- ``<shard>.docs``: the signed 64-bit ``doc_id`` of each document whose id is not null.

The Parquet table ``manifest`` lists the shards in order, each with its ``base``: the total token
count of all preceding shards. Every task attempt writes to a unique file name and the manifest is
written last, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placelink.files import StoragePath, get_arrow_file_system
from placelink.llm.batches import to_binary_array, split_by_size, slice_text_batches
from placelink.llm.corpus import (
    in_small_batches,
    select_texts,
    tie_breaker,
    text_or_empty,
)
from placelink.llm.tokenizing import ID_TYPE, Encoder
from placelink.operators.numbering import max_abs_position, add_running_totals
from placelink.operators.skew import choose_partition_count
from placelink.workspace import materialize_with, scratch_scope

SHARD_DOCUMENTS = 250_000

_SHARD_SCHEMA = (
    "position long, shard string, id_type string, n_documents long, n_tokens long"
)
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_IDS_PER_BATCH = 1 << 20


@in_small_batches
def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each range partition becomes a shard, and a prefix sum over the shard sizes gives the bases.
    Shards hold about ``shard_documents`` documents, or fewer if that improves parallelism.

    A null or empty text encodes to just ``end_id``. Null document ids sort first, rows with
    duplicate ids are all written, ordered by text hash, and empty input gives an empty manifest.
    Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    output_path = StoragePath(spark, folder)
    if (output_path / "manifest").exists():
        raise FileExistsError(folder)
    output_path.make_folder()
    uri = output_path.uri
    encoder = Encoder(spark, tokenizer)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if first := next(slices, None):
            entry = _write_shard(chain([first], slices), uri, encoder, end_id, id_type)
            yield pa.RecordBatch.from_pylist([entry])

    n_shards = choose_partition_count(spark, docs.count() / shard_documents)
    sort_cols = ["doc_id", "tie"]
    partitioned = select_texts(docs, tie_breaker(text_or_empty())).repartitionByRange(
        n_shards, *sort_cols
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_cols).drop("tie")
    with scratch_scope():
        shards, metrics = materialize_with(
            sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA),
            extent=max_abs_position("position"),
        )
        manifest = add_running_totals(
            shards, "position", {"base": col("n_tokens")}, metrics["extent"]
        )
        manifest.write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, whatever the stored width.
    """
    uri = StoragePath(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(uri, entry)

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{uri}/manifest"
    )
    partitioned = manifest.repartitionByRange(choose_partition_count(spark), "position")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    slices: Iterable[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> dict:
    partition_id = TaskContext.get().partitionId()
    shard_name = f"shard-{partition_id:06}-{uuid.uuid4().hex[:12]}"
    n_documents = 0
    n_tokens = 0
    fs, folder = get_arrow_file_system(uri)
    with ExitStack() as stack:
        id_file, offset_file, doc_file = (
            stack.enter_context(
                fs.open_output_stream(f"{folder}/{shard_name}.{extension}")
            )
            for extension in ("ids", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in slices:
            ids, bounds = encoder.encode(batch["text"], end_id)
            id_file.write(ids.astype(id_type))
            offset_file.write((n_tokens + bounds[1:]).astype(_OFFSET_TYPE))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype(_DOC_ID_TYPE))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    return {
        "position": partition_id,
        "shard": shard_name,
        "id_type": id_type,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_shard(uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    """Read one shard, memory-mapping local files and using range reads for other stores."""
    fs, folder = get_arrow_file_system(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    id_type = np.dtype(entry["id_type"])
    with ExitStack() as stack:
        id_file, offset_file, doc_file = (
            stack.enter_context(open_file(f"{folder}/{entry['shard']}.{extension}"))
            for extension in ("ids", "offsets", "docs")
        )
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_TYPE).astype(
            np.int64
        )
        non_null_ids = pa.array(np.frombuffer(doc_file.read(), _DOC_ID_TYPE))
        doc_ids = pa.concat_arrays(
            [
                pa.nulls(entry["n_documents"] - len(non_null_ids), pa.int64()),
                non_null_ids,
            ]
        )
        if id_file.size() != entry["n_tokens"] * id_type.itemsize:
            raise OSError(
                f"{entry['shard']}.ids does not hold the ids that the manifest lists"
            )
        for row_slice in split_by_size(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            buffer = id_file.read_buffer(int(bounds[-1] - bounds[0]) * id_type.itemsize)
            ids = np.frombuffer(buffer, id_type).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": entry["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds - bounds[0]),
                }
            )
