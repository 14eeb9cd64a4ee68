"""NumPy kernels that process the lists of one block of sets in a task; see :mod:`.meetings`.

This module has no imports from the package, so it can be shipped to executors that lack it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COUNTS = "id bigint, other_id bigint, n_listed bigint, headroom bigint"
WEIGHTS = """
    key bigint, via bigint, peers array<bigint>, peer_values array<double>, weights array<double>
"""
HUB_WEIGHTS = """
    key bigint, via bigint, peer bigint, peer_value double, weight double, crowd_weight double
"""
PACKED_LISTS = """
    via bigint, targets struct<met: array<bigint>, asked: array<bigint>, at_hubs: array<bigint>>,
    ratings struct<steps: binary, rest: binary>, details struct<steps: binary, rest: binary>
"""

# A value of fewer than this many half stars is packed into the same integer as its id.
_HALVES = 16


def count_cooccurrences(
    lists: pa.Table, min_shared: int, top_n: int | None, relative: bool
) -> pa.Table:
    """Count co-occurrences in ``lists`` of the block's own sets with others, for candidate pairs.

    ``headroom`` is an upper bound on the hubs that a pair can additionally share. A block with a
    negative id sees only some of its sets' lists, so it does not prune pairs by count.
    """
    ids, first_idx, id_idx = np.unique(
        _flatten_list_column(lists, "id"), return_index=True, return_inverse=True
    )
    own_entries = np.flatnonzero(_flatten_list_column(lists, "is_own"))
    lengths = _list_lengths(lists, "id")
    own_idx, peer_entries = _explode_indices(
        lengths, lengths.cumsum().searchsorted(own_entries, "right")
    )
    x = id_idx[own_entries][own_idx]
    y = id_idx[peer_entries]
    codes = x * len(ids) + y
    codes, counts = np.unique(
        codes[x < y if top_n is None else x != y], return_counts=True
    )
    x, y = np.divmod(codes, len(ids))
    n_hubs = _flatten_list_column(lists, "n_hubs")[first_idx].astype(np.int64)
    headroom = np.minimum(n_hubs[x], n_hubs[y])

    is_complete = lists["block"][0].as_py() >= 0
    is_candidate = counts + headroom >= (min_shared if is_complete else 0)
    if top_n is None:
        is_candidate &= headroom < min_shared
    candidates = np.flatnonzero(is_candidate)
    if top_n and is_complete and len(candidates):
        lower = counts[candidates]
        upper = lower + headroom[candidates]
        lower[lower < min_shared] = 0
        if relative:
            sizes = _flatten_list_column(lists, "size")[first_idx].astype(np.int64)
            size_sums = sizes[x[candidates]] + sizes[y[candidates]]
            lower = lower / (size_sums - lower)
            upper = upper / (size_sums - upper)
        candidates = candidates[
            _top_n_candidate_mask(x[candidates], lower, upper, top_n)
        ]
    ids = ids.astype(np.int64)
    columns = (
        ids[x[candidates]],
        ids[y[candidates]],
        counts[candidates],
        headroom[candidates],
    )
    return pa.table(list(columns), ["id", "other_id", "n_listed", "headroom"])


def pack_lists(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Binary-encode the arrays ``(key, stars, centre, hub_stars)``, keeping ``(via, targets)``.

    ``ratings`` holds the keys and their stars. ``details`` holds their centres and their hub
    ratings, which a block needs only for the keys that it scores as peers.
    """
    lengths = _list_lengths(lists, "key")
    keys = _flatten_list_column(lists, "key")
    list_idx = np.arange(len(lists)).repeat(lengths)
    ranks = (
        np.lexsort((keys, list_idx)).argsort() - (lengths.cumsum() - lengths)[list_idx]
    )
    centres = _flatten_list_column(lists, "centre")
    centred_entries = np.flatnonzero(centres)
    rater_entries, hubs, stars = _flatten_maps(pc.list_flatten(lists["hub_stars"]))
    # Details form a sparse matrix with one column per key: centres in row 0, then one row per hub.
    entries = np.append(centred_entries, rater_entries)
    rows = np.append(np.zeros_like(centred_entries), hubs + 1)
    cells = rows * lengths[list_idx[entries]] + ranks[entries]
    ratings = _pack(list_idx, keys, _flatten_list_column(lists, "stars"), len(lists))
    details = _pack(
        list_idx[entries], cells, np.append(centres[centred_entries], stars), len(lists)
    )
    columns = [lists["via"], lists["targets"], ratings, details]
    return pa.record_batch(columns, ["via", "targets", "ratings", "details"])


def compute_peer_weights(
    requests: pa.Table,
    lists: pa.Table,
    variance_tolerance: float | None,
    exclude_via: bool,
) -> pa.Table:
    """Return each request with arrays of the peers for its ``via`` and their unrounded weights.

    :param requests: the block's ``(key, via, own_value, centre, hub_stars)`` rows.
    :param lists: :func:`pack_lists` output for each ``via`` that the request keys rated or
        requested. Requested ones must include ``details``.
    :param variance_tolerance: None for cosine similarity; for Pearson correlation, the relative
        variance up to which a side is treated as constant.
    :param exclude_via: whether to exclude the request's ``via`` from the comparison.
    """
    block = _UnpackedBlock(requests, lists)
    via_idx = _find_indices(requests["via"], lists["via"].to_numpy())
    request_idx, peer_entries = _explode_indices(block.lengths, via_idx)
    codes = block.code(block.keys[request_idx], block.places[peer_entries])
    selected_codes, pairs = np.unique(codes, return_inverse=True)
    moments = _compute_selected_moments(selected_codes, *block.meetings())[:, pairs]
    if exclude_via:
        rated_idx = np.flatnonzero(
            requests["own_value"].is_valid().to_numpy()[request_idx]
        )
        x = requests["own_value"].to_numpy()[request_idx[rated_idx]]
        y = block.values[peer_entries[rated_idx]]
        moments[:, rated_idx] -= _compute_moments(
            np.arange(len(rated_idx)), x, y, len(rated_idx)
        )
    moments += block.hub_moments(
        *block.hub_meetings(selected_codes), len(selected_codes)
    )[:, pairs]

    offsets = np.append(0, block.lengths[via_idx].cumsum())
    columns = (
        block.ids[block.places[peer_entries]],
        block.values[peer_entries],
        _weights(moments, variance_tolerance),
    )
    arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
    names = ["key", "via", "peers", "peer_values", "weights"]
    return pa.table([requests["key"], requests["via"], *arrays], names)


def compute_hub_peer_weights(
    requests: pa.Table,
    lists: pa.Table,
    variance_tolerance: float | None,
    exclude_via: bool,
) -> pa.Table:
    """Like :func:`compute_peer_weights`, but for requests whose ``via`` is a hub.

    Returns one row for each peer that co-occurs with the key in a list. ``crowd_weight`` is the
    weight computed over hubs only. All ``lists`` must include ``details``.
    """
    block = _UnpackedBlock(requests, lists)
    codes, x, y = block.meetings()
    selected_codes = np.unique(codes[block.n_hubs[codes % len(block.ids)] > 0])
    pairs, key_entries, peer_entries = block.hub_meetings(selected_codes)
    hub_moments = block.hub_moments(
        pairs, key_entries, peer_entries, len(selected_codes)
    )

    keys, peers = np.divmod(selected_codes, len(block.ids))
    request_codes = block.code(requests["via"].to_numpy(), block.keys)
    is_requested = (
        _find_indices(block.code(block.hubs[peer_entries], keys[pairs]), request_codes)
        >= 0
    )
    pairs = pairs[is_requested]
    key_entries = key_entries[is_requested]
    peer_entries = peer_entries[is_requested]
    hub_moments = hub_moments[:, pairs]
    if exclude_via:
        hub_moments -= block.hub_moments(
            np.arange(len(pairs)), key_entries, peer_entries, len(pairs)
        )
    moments = (
        hub_moments + _compute_selected_moments(selected_codes, codes, x, y)[:, pairs]
    )
    return pa.table(
        {
            "key": block.ids[keys[pairs]],
            "via": block.hubs[peer_entries],
            "peer": block.ids[peers[pairs]],
            "peer_value": block.hub_values[peer_entries],
            "weight": _weights(moments, variance_tolerance),
            "crowd_weight": _weights(hub_moments, variance_tolerance),
        }
    )


class _UnpackedBlock:
    """A block's decoded lists. Keys and peers are stored as indices into the sorted ``ids``."""

    def __init__(self, requests: pa.Table, lists: pa.Table):
        list_idx, peers, stars = _unpack(lists["ratings"])
        self.lengths = np.bincount(list_idx, minlength=len(lists))
        ids = np.append(peers, requests["key"].to_numpy())
        self.ids, id_idx = np.unique(ids, return_inverse=True)
        self.places, self.keys = np.split(id_idx, [len(peers)])

        list_idx, cells, details = _unpack(lists["details"])
        rows, ranks = np.divmod(cells, self.lengths[list_idx])
        raters = self.places[(self.lengths.cumsum() - self.lengths)[list_idx] + ranks]
        centres = np.zeros(len(self.ids))
        is_hub = rows > 0
        centres[raters[~is_hub]] = details[~is_hub]
        centres[self.keys] = requests["centre"].to_numpy()
        self.values = stars - centres[self.places]

        request_idx, hubs, stars = _flatten_maps(requests["hub_stars"].combine_chunks())
        raters = np.append(raters[is_hub], self.keys[request_idx])
        hubs = np.append(rows[is_hub] - 1, hubs)
        stars = np.append(details[is_hub], stars)
        unique_idx = np.unique(self.code(hubs, raters), return_index=True)[1]
        unique_idx = unique_idx[raters[unique_idx].argsort(kind="stable")]
        self.holders = raters[unique_idx]
        self.hubs = hubs[unique_idx]
        self.hub_values = stars[unique_idx] - centres[self.holders]
        self.n_hubs = np.bincount(self.holders, minlength=len(self.ids))

    def code(self, prefixes: np.ndarray, id_idx: np.ndarray) -> np.ndarray:
        """Encode each ``(prefix, id index)`` pair as a single integer."""
        return prefixes * len(self.ids) + id_idx

    def meetings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair code and both values for each co-occurrence of a request key and peer."""
        key_entries = np.flatnonzero(np.isin(self.places, self.keys))
        key_idx, peer_entries = _explode_indices(
            self.lengths, self.lengths.cumsum().searchsorted(key_entries, "right")
        )
        key_entries = key_entries[key_idx]
        return (
            self.code(self.places[key_entries], self.places[peer_entries]),
            self.values[key_entries],
            self.values[peer_entries],
        )

    def hub_meetings(
        self, selected_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each hub rating of a selected pair's peer to the key's rating of the same hub.

        Returns the indices of the pair, the key's entry (-1 if missing) and the peer's entry.
        """
        keys, peers = np.divmod(selected_codes, len(self.ids))
        pairs, peer_entries = _explode_indices(self.n_hubs, peers)
        key_entries = _find_indices(
            self.code(self.hubs[peer_entries], keys[pairs]),
            self.code(self.hubs, self.holders),
        )
        return pairs, key_entries, peer_entries

    def hub_moments(
        self,
        pairs: np.ndarray,
        key_entries: np.ndarray,
        peer_entries: np.ndarray,
        n_pairs: int,
    ) -> np.ndarray:
        """Compute each pair's moments over the shared hubs found by :meth:`hub_meetings`."""
        is_shared = key_entries >= 0
        x = self.hub_values[key_entries[is_shared]]
        y = self.hub_values[peer_entries[is_shared]]
        return _compute_moments(pairs[is_shared], x, y, n_pairs)


def _pack(
    list_idx: np.ndarray, ids: np.ndarray, values: np.ndarray, n_lists: int
) -> pa.StructArray:
    """Losslessly encode each list's ids, which must be non-negative, and their values.

    ``steps`` holds the deltas between sorted ids as varints (seven data bits and a continuation
    bit per byte). Whole and half stars are inlined with the deltas; other values go raw in ``rest``.
    """

    def split_by_list(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.append(0, sizes.cumsum())[
            list_idx.searchsorted(np.arange(n_lists + 1))
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), n_lists, buffers).cast(
            pa.binary()
        )

    order = np.lexsort((ids, list_idx))
    list_idx, ids, values = list_idx[order], ids[order], values[order].astype(float)
    is_inline = np.isin(2 * values, np.arange(1, _HALVES))
    deltas = np.where(np.diff(list_idx, prepend=-1) > 0, ids, np.diff(ids, prepend=0))
    packed = deltas * _HALVES + np.where(is_inline, 2 * values, 0).astype(np.int64)
    sizes = (128 ** np.arange(1, 9)).searchsorted(packed, "right") + 1
    shifted = packed.repeat(sizes) >> 7 * _positions_within_runs(sizes)
    varint_bytes = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
    fields = split_by_list(varint_bytes, sizes), split_by_list(
        values[~is_inline], values.itemsize * ~is_inline
    )
    return pa.StructArray.from_arrays(fields, ["steps", "rest"])


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode :func:`_pack` output into list indices, ids and values. Null lists have no entries."""
    varints, raw_values = (
        pc.struct_field(packed, name).fill_null(b"") for name in ("steps", "rest")
    )
    varint_bytes = np.frombuffer(b"".join(varints.to_pylist()), np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(varint_bytes < 128) + 1)
    list_offsets = byte_offsets.searchsorted(
        np.append(0, pc.binary_length(varints).to_numpy().cumsum())
    )
    terms = (varint_bytes & 127).astype(np.int64) << 7 * _positions_within_runs(
        np.diff(byte_offsets)
    )
    deltas, half_stars = np.divmod(np.add.reduceat(terms, byte_offsets[:-1]), _HALVES)
    list_idx = np.arange(len(packed)).repeat(np.diff(list_offsets))
    prefix_sums = np.append(0, deltas.cumsum())
    values = half_stars / 2
    values[half_stars == 0] = np.frombuffer(b"".join(raw_values.to_pylist()))
    return list_idx, prefix_sums[1:] - prefix_sums[list_offsets][list_idx], values


def _compute_selected_moments(
    selected_codes: np.ndarray, codes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute moments for the pairs in ``selected_codes``, in that order."""
    indices = _find_indices(codes, selected_codes)
    matches = np.flatnonzero(indices >= 0)
    return _compute_moments(
        indices[matches], x[matches], y[matches], len(selected_codes)
    )


def _compute_moments(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, n_pairs: int
) -> np.ndarray:
    """Return each pair's count and its sums of x, y, x * x, y * y and x * y, as six rows."""
    terms = None, x, y, x * x, y * y, x * y
    return np.stack([np.bincount(pairs, term, n_pairs) for term in terms], dtype=float)


def _weights(moments: np.ndarray, variance_tolerance: float | None) -> pa.Array:
    """Compute cosine similarities, or Pearson correlations if ``variance_tolerance`` is set.

    A correlation is null if either side is constant. Pairs with no shared ratings get 0.
    """
    n, x, y, xx, yy, xy = moments
    if variance_tolerance is None:
        numerator = xy
        denominator_sq = xx * yy
        is_undefined = None
        is_defined = denominator_sq > 0
    else:
        scaled_var_x = n * xx - x * x
        scaled_var_y = n * yy - y * y
        tolerance = variance_tolerance * n
        is_defined = (
            (n > 1) & (scaled_var_x > tolerance * xx) & (scaled_var_y > tolerance * yy)
        )
        numerator = n * xy - x * y
        denominator_sq = scaled_var_x * scaled_var_y
        is_undefined = (n > 0) & ~is_defined
    weights = np.zeros(len(n))
    weights[is_defined] = numerator[is_defined] / np.sqrt(denominator_sq[is_defined])
    return pa.array(weights, mask=is_undefined)


def _top_n_candidate_mask(
    group_ids: np.ndarray, lower: np.ndarray, upper: np.ndarray, n: int
) -> np.ndarray:
    """Flag rows that could rank in their group's top ``n``, given lower and upper score bounds.

    A row qualifies if fewer than ``n`` rows are certain to outrank it. Ties go to the earlier row.
    """
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    lengths = np.diff(starts, append=len(group_ids))
    remaining = lower.copy()
    for _ in range(min(n, lengths.max() + 1)):
        cutoff = np.maximum.reduceat(remaining, starts).repeat(lengths)
        tied_idx = np.flatnonzero(remaining == cutoff)
        cutoff_idx = tied_idx[tied_idx.searchsorted(starts)]
        remaining[cutoff_idx] = 0
    return (upper > cutoff) | (
        (upper == cutoff) & (np.arange(len(group_ids)) <= cutoff_idx.repeat(lengths))
    )


def _explode_indices(
    lengths: np.ndarray, list_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the selected lists into each entry's position in ``list_idx`` and its flat index."""
    starts = (lengths.cumsum() - lengths)[list_idx]
    counts = lengths[list_idx]
    shifts = (starts - (counts.cumsum() - counts)).repeat(counts)
    return np.arange(len(list_idx)).repeat(counts), np.arange(len(shifts)) + shifts


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive runs of the given ``sizes``."""
    return np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)


def _find_indices(
    codes: np.ndarray | pa.ChunkedArray, value_set: np.ndarray
) -> np.ndarray:
    """Return the index of each code in ``value_set``, or -1 if it is missing."""
    return pc.index_in(codes, pa.array(value_set)).fill_null(-1).to_numpy()


def _flatten_maps(maps: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the map index, key and value of each map entry."""
    offsets = maps.offsets.to_numpy()
    map_idx = np.arange(len(maps)).repeat(np.diff(offsets))
    entry_slice = slice(*offsets[[0, -1]])
    return (
        map_idx,
        maps.keys.to_numpy()[entry_slice],
        maps.items.to_numpy()[entry_slice],
    )


def _flatten_list_column(lists: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(lists[name]).to_numpy()


def _list_lengths(lists: pa.Table, name: str) -> np.ndarray:
    return pc.list_value_length(lists[name]).to_numpy().astype(np.int64)
