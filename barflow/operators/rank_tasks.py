"""Executor-side functions that rank every input exactly without shuffling one row per value.

Each chunk of rows is reduced to value counts per input: the sorted distinct values with their row
counts and positive-label counts (`ups`). These are sliced by value range, and Spark groups the
slices of each range. Tied values take one entry per chunk, regardless of their row count. This
module is pickled by value and shipped to the executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNKS_SCHEMA = (
    "chunk long, position long, size long, marks array<double>, tally binary, places binary,"
    " moments binary"
)
PIECES_SCHEMA = "chunk long, position long, range long, below long, tally binary"
PAIRS_SCHEMA = "position long, range long, ups long, downs long, pairs double"
RANKS_SCHEMA = "chunk long, position long, range long, ranks binary"

# Approximate number of values sampled per chunk and input to choose the range bounds.
_NUM_MARKS = 256

Batches = Iterator[pa.RecordBatch]


def tally_chunks(
    chunk_rows: int, decimals: int, paired: bool, batches: Batches
) -> Batches:
    """Yield value counts per chunk and input, with values scaled by 10**`decimals` and rounded.

    With `paired`, positive labels are not counted. Instead, `places` holds each row's index into
    the distinct values, and the first input's row holds the chunk's `moments`.
    """
    for chunk_id, chunk in enumerate(_iter_chunks(batches, chunk_rows)):
        inputs = (
            chunk["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunk), -1)
        )
        quantized = np.array(
            [_round_half_away_from_zero(column * 10.0**decimals) for column in inputs.T]
        )
        for position, column in enumerate(quantized):
            values, indices, counts = np.unique(
                column, return_inverse=True, return_counts=True
            )
            ups = (
                0 * counts
                if paired
                else np.bincount(indices, chunk["target"].to_numpy())
            )
            moments = _moments(quantized) if paired and position == 0 else None
            yield pa.record_batch(
                {
                    "chunk": [chunk_id],
                    "position": [position],
                    "size": [len(chunk)],
                    "marks": [column[:: max(1, chunk_rows // _NUM_MARKS)].copy()],
                    "tally": [_pack_value_counts(values, counts, ups)],
                    "places": pa.array(
                        [_pack_integers(indices) if paired else None], pa.binary()
                    ),
                    "moments": pa.array([moments], pa.binary()),
                }
            )


def cut_tallies(batches: Batches) -> Batches:
    """Slice value counts into ranges at `bounds`; `below` counts a chunk's rows in lower ranges."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        values, counts, ups = _unpack_value_counts(row["tally"])
        starts = np.searchsorted(values, row["bounds"])
        slices = zip(*(np.split(array, starts) for array in (values, counts, ups)))
        yield pa.record_batch(
            {
                name: np.full(len(starts) + 1, row[name])
                for name in ("chunk", "position")
            }
            | {
                "range": np.arange(len(starts) + 1),
                "below": np.append(0, counts.cumsum())[np.append(0, starts)],
                "tally": [_pack_value_counts(*range_slice) for range_slice in slices],
            }
        )


def count_pairs(pieces: pa.Table) -> pa.Table:
    """Count a range's positive labels, negative labels and concordant pairs; ties count as half."""
    _, counts, ups = _merge_value_counts(pieces)
    downs = counts - ups
    totals = {"ups": [int(ups.sum())], "downs": [int(downs.sum())]}
    concordant_pairs = (ups * (downs.cumsum() - downs / 2)).sum()
    group_keys = {name: pieces[name][:1] for name in ("position", "range")}
    return pa.table(group_keys | totals | {"pairs": [concordant_pairs]})


def rank_pieces(pieces: pa.Table) -> pa.Table:
    """Compute twice the global average rank of each value, delta-encoded per slice of a range."""
    slice_indices, counts, _ = _merge_value_counts(pieces)
    doubled_ranks = (
        2 * (pieces["below"].to_numpy().sum() + counts.cumsum()) - counts + 1
    )
    ranks = [
        _pack_integers(np.diff(doubled_ranks[idx], prepend=0)) for idx in slice_indices
    ]
    return pieces.select(["chunk", "position", "range"]).append_column(
        "ranks", pa.array(ranks)
    )


def rank_moments(chunk: pa.Table, pieces: pa.Table) -> pa.Table:
    """Compute the `moments` of a chunk's rank-transformed rows."""
    ranks = [[] for _ in range(len(chunk))]
    for range_slice in pieces.sort_by("range").to_pylist():
        ranks[range_slice["position"]].append(
            _unpack_integers(range_slice["ranks"]).cumsum()
        )
    indices = map(_unpack_integers, chunk.sort_by("position")["places"].to_pylist())
    row_ranks = np.array(
        [np.concatenate(slices)[idx] for slices, idx in zip(ranks, indices)], float
    )
    return pa.table({"moments": [_moments(row_ranks)]})


def add_moments(width: int, first: bytes, second: bytes) -> bytes:
    """Merge the moments of two sets of rows."""
    a, b = (np.frombuffer(buffer).reshape(-1, width) for buffer in (first, second))
    counts, delta = a[0] + b[0], b[1] - a[1]
    comoments = a[2:] + b[2:] + np.outer(delta, delta) * (a[0] * b[0] / counts)
    return np.vstack([counts, a[1] + delta * (b[0] / counts), comoments]).tobytes()


def correlation_matrix(width: int, moments: bytes) -> np.ndarray:
    """Compute the correlation matrix, with NaN for constant inputs."""
    comoments = np.frombuffer(moments).reshape(-1, width)[2:]
    norms = np.sqrt(comoments.diagonal())
    with np.errstate(all="ignore"):
        return (comoments / np.outer(norms, norms)).clip(-1, 1)


def _moments(columns: np.ndarray) -> bytes:
    """Serialize counts, means and co-moments. A constant column's co-moments are exactly 0."""
    centred = columns - columns[:, :1]
    shift = centred.mean(axis=1)
    centred -= shift[:, None]
    counts = np.full(len(columns), columns.shape[1])
    return np.vstack([counts, columns[:, 0] + shift, centred @ centred.T]).tobytes()


def _iter_chunks(batches: Batches, chunk_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in map(pa.table, batches):
        buffer = pa.concat_tables([buffer, batch]) if buffer else batch
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _round_half_away_from_zero(values: np.ndarray) -> np.ndarray:
    """Round to the nearest integer, breaking ties away from zero."""
    nearest = np.rint(values)
    return np.where(
        np.abs(values - nearest) == 0.5, values + np.sign(values) / 2, nearest
    )


def _merge_value_counts(
    pieces: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Merge the value counts of a range's slices.

    Return each slice's indices into the merged distinct values, followed by the row counts and
    positive-label counts of those values.
    """
    values, counts, ups = zip(*map(_unpack_value_counts, pieces["tally"].to_pylist()))
    indices = np.unique(np.concatenate(values), return_inverse=True)[1]
    totals = (np.bincount(indices, np.concatenate(arrays)) for arrays in (counts, ups))
    return np.split(indices, np.cumsum([len(array) for array in values])[:-1]), *totals


def _pack_value_counts(
    values: np.ndarray, counts: np.ndarray, ups: np.ndarray
) -> bytes:
    deltas = np.diff(values.view(np.int64), prepend=0)
    return _pack_integers(np.concatenate([deltas, counts, ups.astype(np.int64)]))


def _unpack_value_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    deltas, counts, ups = np.split(_unpack_integers(packed), 3)
    return deltas.cumsum().view(np.float64), counts, ups


def _pack_integers(integers: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes first for better compression."""
    planes = integers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.copy()
    return planes.size.to_bytes(8, "little") + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.stack(np.split(np.frombuffer(planes, np.uint8), 8), axis=1)
        .ravel()
        .view(np.int64)
    )
