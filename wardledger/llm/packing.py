"""Pack documents into fixed-length training sequences with little padding."""

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wardledger.llm.tasks import Batches, map_batches
from wardledger.llm.text import (
    lengths_to_offsets,
    unflatten_bytes,
    select_id_and_text,
    expand_run_lengths,
)
from wardledger.llm.tokens import TOKEN_ID_DTYPE, SharedTokenizer

SEQUENCE_LENGTH = 2048
# Each shard leaves several hundred sequences partly filled: about 1% padding for web text.
SHARD_DOCUMENTS = 16_384

_SHARD_SHIFT = 32
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class SumOfSquaresPacker:
    """Online bin packing using the sum-of-squares algorithm (Csirik et al., 2006).

    ``levels[n]`` counts the open bins that hold ``n`` tokens. Each piece goes into the bin that
    minimises the sum of squares of these counts, with ties going to the fullest bin. This keeps gaps
    of nearly every size available, so most later pieces fill a bin exactly.
    """

    def __init__(self, capacity: int):
        self.levels = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._windows: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of 1 to ``capacity`` tokens and return its bin id and offset."""
        level = self._best_level(length) if length < self._capacity else 0
        if level:
            bin_id = self._windows[level].pop()
            self.levels[level] -= 1
        else:
            bin_id = self._opened
            self._opened += 1
        if level + length < self._capacity:
            self._windows[level + length].append(bin_id)
            self.levels[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        source_counts = self.levels[:-length]
        target_counts = self.levels[length:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full bins do not contribute to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_documents(
    documents: DataFrame,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and assign each piece to a sequence and offset.

    A document is split only if it is longer than a sequence. Each piece has ``doc_id``, ``start``
    within the document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence,
    and ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.

    Documents are partitioned into shards and sorted within them by a hash of their id. This mixes
    the sources and makes the result independent of input partitioning and task retries.

    Each document ends with ``eos_id``, so null or empty text yields only that token. Duplicate rows
    are each packed. Rows with a null id are dropped, other columns are ignored, and empty input
    produces no pieces.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def pack_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        packer = SumOfSquaresPacker(sequence_length)
        base_sequence_id = first_batch["shard"][0].as_py() << _SHARD_SHIFT
        for doc_ids, ids, doc_offsets in tokenizer.encode_documents(
            chain([first_batch], batches), eos_id
        ):
            doc_lengths = np.diff(doc_offsets)
            doc_indices, piece_indices = expand_run_lengths(
                -(-doc_lengths // sequence_length)
            )
            starts = piece_indices * sequence_length
            lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
            bin_ids, offsets = np.array(
                [packer.place(length) for length in lengths.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": base_sequence_id + bin_ids,
                    "offset": offsets,
                    "ids": unflatten_bytes(
                        ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = select_id_and_text(documents)
    n_shards = max(-(-texts.count() // shard_documents), 1)
    sharded = texts.withColumn("shard", pmod(F.hash("doc_id"), n_shards))
    sharded = sharded.repartitionById(n_shards, "shard")
    ordered = sharded.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return map_batches(ordered, pack_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    ``ids`` is padded to the sequence length. ``doc_ids`` and ``offsets`` mark where each piece
    starts, for attention masks, and ``n_tokens`` marks where the padding starts.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            concatenated_ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding
        ).alias("ids"),
    )
