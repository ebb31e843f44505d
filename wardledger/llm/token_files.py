"""Read and write a corpus as compressed token id files that support random access.

A folder holds files range-partitioned by document id, plus a manifest that is written last.
Each file contains ``pfor`` blocks, three little-endian int64 arrays (block offsets in bytes,
document ids, document offsets in tokens) and a trailer.
"""

import json
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardledger.llm.pfor import BLOCK_SIZE, VALUE_DTYPE, decode_blocks, encode_blocks
from wardledger.llm.tasks import Batches, create_file, map_batches, open_file
from wardledger.llm.text import lengths_to_offsets, unflatten_bytes, select_id_and_text
from wardledger.llm.tokens import SharedTokenizer
from wardledger.sources.folders import create_output_folder, qualify_path, write_bytes

MANIFEST = "manifest.jsonl"
TOKENS_PER_READ = 2**20

_MAGIC = b"PFORIDS1"
_TRAILER = struct.Struct("<qq8s")
_INDEX_DTYPE = np.dtype("<i8")
_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"

EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize and write ``(doc_id, text)`` rows in ascending id order, and return the manifest.

    Each document is terminated by ``end_id``, so null or empty text produces only that token. Rows
    with duplicate ids are all kept, ordered by text. Rows with a null id and extra columns are
    dropped. Empty input produces an empty manifest. The folder must be new or empty.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("the percentile must lie between 0 and 100")
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Batches:
        encoded_batches = tokenizer.encode_documents(batches, end_id)
        if (first_batch := next(encoded_batches, None)) is not None:
            file_name = f"tokens-{TaskContext.get().partitionId():06d}.pfor"
            with create_file(f"{folder}/{file_name}") as sink:
                stats = write_token_file(
                    sink, chain([first_batch], encoded_batches), percentile
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    partitioned_df = select_id_and_text(documents).repartitionByRange("doc_id")
    stats_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        write_partition,
        _FILE_STATS_SCHEMA,
    )
    lines, token_offset = [], 0
    for row in stats_df.collect():
        lines.append(json.dumps({**row.asDict(), "start": token_offset}) + "\n")
        token_offset += row.n_tokens
    write_bytes(spark, f"{folder}/{MANIFEST}", "".join(lines).encode())
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, size statistics and global token offset ``start``."""
    return spark.read.json(
        f"{folder}/{MANIFEST}", f"{_FILE_STATS_SCHEMA}, start long", mode="FAILFAST"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` holds the token ids as little-endian uint32.
    """
    files_df = read_manifest(spark, folder).select("file", "start")
    return map_batches(
        files_df.repartition(max(files_df.count(), 1)),
        partial(_read_parts, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def write_token_file(
    sink: pa.NativeFile, encoded_batches: Iterable[EncodedBatch], percentile: float
) -> dict[str, int]:
    """Stream encoded batches to one file, buffering at most one block of tokens between batches."""
    block_sizes, doc_ids, doc_sizes = [], [], []

    def write_blocks(token_ids: np.ndarray) -> None:
        data, offsets = encode_blocks(token_ids, percentile)
        sink.write(data)
        block_sizes.append(np.diff(offsets))

    buffer = np.empty(0, VALUE_DTYPE)
    for batch_doc_ids, token_ids, offsets in encoded_batches:
        doc_ids.append(batch_doc_ids)
        doc_sizes.append(np.diff(offsets))
        buffer = np.concatenate([buffer, token_ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) - len(buffer) % BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(buffer)

    block_sizes, doc_ids, doc_sizes = map(
        np.concatenate, (block_sizes, doc_ids, doc_sizes)
    )
    for index_array in (
        lengths_to_offsets(block_sizes),
        doc_ids,
        lengths_to_offsets(doc_sizes),
    ):
        sink.write(index_array.astype(_INDEX_DTYPE).tobytes())
    sink.write(_TRAILER.pack(len(block_sizes), len(doc_ids), _MAGIC))
    return {
        "n_documents": len(doc_ids),
        "n_tokens": int(doc_sizes.sum()),
        "n_bytes": sink.tell(),
    }


class TokenFileReader:
    """Random-access reader for a token file. Only the index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _TRAILER.size
        num_blocks, num_docs, magic = _TRAILER.unpack(
            source.read_at(_TRAILER.size, index_end)
        )
        if magic != _MAGIC:
            raise ValueError("not a whole file of token ids")
        index_size = (num_blocks + 2 * num_docs + 2) * _INDEX_DTYPE.itemsize
        index = np.frombuffer(
            source.read_at(index_size, index_end - index_size), _INDEX_DTYPE
        )
        self._block_bounds, self.doc_ids, self.doc_bounds = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        offsets = self._block_bounds[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]

    def documents(self) -> Iterator[EncodedBatch]:
        """Yield batches of document ids, token ids and token offsets relative to the file."""
        start = 0
        while start < len(self.doc_ids):
            stop = np.searchsorted(
                self.doc_bounds, self.doc_bounds[start] + TOKENS_PER_READ
            )
            offsets = self.doc_bounds[start : stop + 1]
            yield self.doc_ids[start:stop], self.read(offsets[0], offsets[-1]), offsets
            start = stop


def _read_parts(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as source:
            for doc_ids, token_ids, offsets in TokenFileReader(source).documents():
                doc_tokens = unflatten_bytes(
                    token_ids, (offsets - offsets[0]) * VALUE_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": doc_tokens.cast(pa.binary()),
                    }
                )
