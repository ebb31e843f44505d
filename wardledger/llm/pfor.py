"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 256 values as residuals from its minimum, in four sections:

    header      minimum (4 bytes), bit width, number of exceptions, bytes per exception
    planes      one 256-bit plane for each bit of the width, least significant first
    positions   one byte for each exception, a residual that does not fit the bit width
    patches     the exceptions' remaining high bits

All integers are little-endian. Encoding and decoding are vectorised across blocks.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.text import lengths_to_offsets, unflatten_bytes, flatten_bytes

BLOCK_SIZE = 256
VALUE_DTYPE = np.dtype("<u4")

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", VALUE_DTYPE), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the block offsets.

    Each block uses the smallest bit width that fits ``percentile`` percent of its residuals. A
    partial final block is padded with the last value.
    """
    padded = np.pad(
        values.astype(VALUE_DTYPE, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    )
    blocks = padded.reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    widths = _bit_length(
        sorted_blocks[:, max(ceil(BLOCK_SIZE * percentile / 100) - 1, 0)] - minimum
    )
    patch_bytes = (_bit_length(sorted_blocks[:, -1] - minimum) - widths + 7) // 8

    residuals = blocks - minimum[:, None]
    max_packed = ((1 << widths) - 1).astype(VALUE_DTYPE)
    block_indices, positions = np.divmod(
        np.flatnonzero(residuals > max_packed[:, None]), BLOCK_SIZE
    )
    exception_counts = np.bincount(block_indices, minlength=len(blocks))
    high_bits = (residuals[block_indices, positions] >> widths[block_indices]).astype(
        VALUE_DTYPE
    )
    patches = _as_byte_view(high_bits)[
        _prefix_mask(VALUE_DTYPE.itemsize, patch_bytes[block_indices])
    ]

    header = np.rec.fromarrays(
        [minimum, widths, exception_counts, patch_bytes], dtype=_HEADER_DTYPE
    )
    sections = [
        header.tobytes(),
        _pack_bits(residuals, widths),
        positions.astype(np.uint8),
        patches,
    ]
    columns = [
        unflatten_bytes(data, lengths_to_offsets(sizes))
        for data, sizes in zip(sections, _section_sizes(header))
    ]
    return flatten_bytes(
        pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()))
    )


def decode_blocks(encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks starting at ``offsets``. The first offset must be 0."""
    header = (
        encoded[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    sizes = _section_sizes(header)
    sections = unflatten_bytes(encoded, lengths_to_offsets(sizes.T.ravel()))
    planes, positions, patches = (
        flatten_bytes(sections.take(np.arange(index, sizes.size, len(sizes))))[0]
        for index in (1, 2, 3)
    )
    residuals = _unpack_bits(planes, header["width"])
    block_indices = np.repeat(np.arange(len(header)), header["exceptions"])
    high_bits = np.zeros(len(block_indices), VALUE_DTYPE)
    _as_byte_view(high_bits)[
        _prefix_mask(VALUE_DTYPE.itemsize, header["patch"][block_indices])
    ] = patches
    residuals[block_indices, positions] |= high_bits << header["width"][block_indices]
    return (residuals + header["minimum"][:, None]).ravel()


def _section_sizes(header: np.ndarray) -> np.ndarray:
    widths, exception_counts, patch_bytes = (
        header[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    header_sizes = np.full(len(header), _HEADER_DTYPE.itemsize)
    return np.stack(
        [
            header_sizes,
            widths * _PLANE_BYTES,
            exception_counts,
            exception_counts * patch_bytes,
        ]
    )


def _pack_bits(residuals: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max(initial=0))
    planes = np.empty((len(widths), max_width, _PLANE_BYTES), np.uint8)
    for start_bit in range(0, max_width, 8):
        octets = np.ascontiguousarray(_as_byte_view(residuals)[..., start_bit // 8])
        for bit in range(start_bit, min(start_bit + 8, max_width)):
            planes[:, bit] = np.packbits(octets & (1 << bit % 8)).reshape(
                -1, _PLANE_BYTES
            )
    return planes[_prefix_mask(max_width, widths)].ravel()


def _unpack_bits(packed: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max(initial=0))
    planes = np.zeros((len(widths), max_width, _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(max_width, widths)] = packed.reshape(-1, _PLANE_BYTES)
    residuals = np.zeros(len(widths) * BLOCK_SIZE, VALUE_DTYPE)
    for start_bit in range(0, max_width, 8):
        octets = np.zeros(len(residuals), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, max_width)):
            octets |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        _as_byte_view(residuals)[:, start_bit // 8] = octets
    return residuals.reshape(-1, BLOCK_SIZE)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _as_byte_view(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(*values.shape, VALUE_DTYPE.itemsize)


def _prefix_mask(n_columns: int, counts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts[row]`` columns of each row."""
    return np.arange(n_columns) < counts[:, None]
