"""Suffix and longest common prefix (LCP) arrays by induced sorting with external priority queues.

A suffix is S-type if it is smaller than the next one and L-type otherwise. An S-type suffix after
an L-type one is a leftmost S-type (LMS) suffix, or *seed*. Once the LMS suffixes are sorted, an
ascending pass induces the order of all L-type suffixes and a descending pass that of all S-type
ones: popping a suffix from the queue pushes the suffix one symbol longer. Its LCP with the previous
suffix in its bucket is one more than the minimum LCP popped in between. The LMS suffixes are sorted
by naming (ranking) the LMS substrings and recursively sorting the suffixes of the string of names.

A run of equal symbols would pass through the queue one suffix at a time. To avoid this, each bucket
is split into sub-buckets, or *lanes*, one per repetition count of its symbol. All suffixes of a run
are pushed to their lanes as soon as the suffix after the run is popped.

See Nong, Zhang and Chan (2009) for induced sorting, and Bingmann, Fischer and Osipov (2013) for
inducing LCP values with external-memory queues and for repetition counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimhouse.llm.arrays import concat_ranges, run_offsets
from claimhouse.llm.spill import SuffixQueue, Workspace

_L_TYPE, _S_TYPE = 0, 1


class SortedSuffixes(NamedTuple):
    """A suffix array (``positions``) and its LCP array (``prefixes``).

    ``prefixes[i]`` is the LCP of the suffixes at ``positions[i - 1]`` and ``positions[i]``.
    ``prefixes`` is one entry longer and has 0 at both ends, so it is also valid when reversed.
    """

    positions: np.ndarray
    prefixes: np.ndarray

    def backwards(self) -> SortedSuffixes:
        return SortedSuffixes(self.positions[::-1], self.prefixes[::-1])


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, space: Workspace
) -> SortedSuffixes:
    """Build the suffix and LCP arrays, capping LCP values at ``limit``.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(2, np.int32))
    level = _RecursionLevel(text, alphabet_size, limit, space)
    lms_order = level.seeds_by_substring()
    names, name_count = level.name_substrings(lms_order)
    if name_count < len(names):
        reduced = sort_suffixes(names, name_count, limit, space)
    else:
        reduced = SortedSuffixes(
            lms_order, space.zeros(len(names) + 1, level.prefix_type)
        )
    return level.induce(level.as_seed_suffixes(reduced), with_prefixes=True)


class _RecursionLevel:
    """State for one recursion level. A suffix's bucket is ``2 * first_symbol + type``."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, limit: int, space: Workspace
    ) -> None:
        self.text = text
        self.limit = limit
        self.space = space
        self.index_type = np.int32 if len(text) + alphabet_size < 2**30 else np.int64
        self.prefix_type = np.min_scalar_type(limit + 1)
        self.buckets = space.zeros(len(text), self._type_for(2 * alphabet_size))
        self.lanes, self.runs_before, lane_count = self._find_lanes(
            self._classify(), alphabet_size
        )
        self.lane_sizes = space.zeros(lane_count, np.int64)
        self.rising_sizes = space.zeros(lane_count, np.int64)
        lms_positions = space.zeros(len(text) // 2 + 1, self.index_type)
        lms_count = 0
        for page in space.pages(len(text)):
            page_lms = self._only_seeds(np.arange(page.start, page.stop))
            is_l_type = self.buckets[page] & 1 == _L_TYPE
            np.add.at(self.lane_sizes, self.lanes[page], 1)
            np.add.at(self.rising_sizes, np.compress(is_l_type, self.lanes[page]), 1)
            np.add.at(self.rising_sizes, self.lanes.take(page_lms), 1)
            lms_positions[lms_count : lms_count + len(page_lms)] = page_lms
            lms_count += len(page_lms)
        self.seeds = lms_positions[:lms_count]

    def seeds_by_substring(self) -> np.ndarray:
        """Return indices into ``seeds``, sorted by the substring up to the next LMS position."""
        by_lane = self.space.zeros(len(self.seeds), self.index_type)
        for page in self.space.pages(len(self.seeds)):
            page_lms = self.seeds[page]
            by_lane[page] = page_lms.take(
                self.lanes.take(page_lms).argsort(kind="stable")
            )
        zero_lcps = self.space.zeros(len(self.seeds) + 1, self.prefix_type)
        induced = self.induce(SortedSuffixes(by_lane, zero_lcps), with_prefixes=False)
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_indices = self.space.zeros(len(self.text) // 2 + 1, self.index_type)
        for page in self.space.pages(len(self.seeds)):
            lms_indices[self.seeds[page] // 2] = np.arange(page.start, page.stop)
        lms_order = self.space.zeros(len(self.seeds), self.index_type)
        lms_count = 0
        for page in self.space.pages(len(self.text)):
            page_lms = self._only_seeds(induced.positions[page])
            lms_order[lms_count : lms_count + len(page_lms)] = lms_indices[
                page_lms // 2
            ]
            lms_count += len(page_lms)
        return lms_order

    def name_substrings(self, lms_order: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        names = self.space.zeros(len(lms_order), self.index_type)
        last_name = 0
        for page in self.space.pages(len(lms_order) - 1):
            prev = lms_order[:-1][page]
            curr = lms_order[1:][page]
            starts = self.seeds[curr]
            lengths = self.seeds[curr + 1] - starts + 1
            differs = (
                _common_prefix_lengths(self.buckets, self.seeds[prev], starts, lengths)
                < lengths
            )
            names[curr] = last_name + np.cumsum(differs)
            last_name += int(differs.sum())
        return names, last_name + 1

    def as_seed_suffixes(self, reduced: SortedSuffixes) -> SortedSuffixes:
        """Map the reduced string's sorted suffixes to LMS positions and LCP values in this text."""
        positions = self.space.zeros(len(self.seeds), self.index_type)
        lcps = self.space.zeros(len(self.seeds) + 1, self.prefix_type)
        positions[0] = self.seeds[-1]
        for page in self.space.pages(len(self.seeds) - 1):
            prev = reduced.positions[:-1][page]
            curr = reduced.positions[1:][page]
            reduced_lcps = reduced.prefixes[1:][page]
            starts = self.seeds[curr]
            tails = self.seeds[curr + reduced_lcps]
            page_lcps = np.minimum(tails - starts, self.limit)
            prev_tails = self.seeds[prev + reduced_lcps]
            page_lcps += _common_prefix_lengths(
                self.text, prev_tails, tails, self.limit - page_lcps
            )
            positions[1:][page], lcps[1:][page] = starts, page_lcps
        return SortedSuffixes(positions, lcps)

    def induce(
        self, lms_suffixes: SortedSuffixes, with_prefixes: bool
    ) -> SortedSuffixes:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        slots = self.space.zeros(len(self.lane_sizes) + 1, np.int64)
        np.cumsum(self.rising_sizes, out=slots[1:])
        ascending = self._sweep(
            slots, int(slots[-1]), lms_suffixes, _L_TYPE, with_prefixes
        )

        np.cumsum(self.lane_sizes, out=slots[:-1])
        np.subtract(len(self.text), slots, out=slots)
        descending = self._sweep(
            slots, len(self.text), ascending.backwards(), _S_TYPE, with_prefixes
        )
        # The sentinel was induced from the first suffix, as position -1.
        descending.positions[-1] = len(self.text) - 1
        return descending.backwards()

    def _sweep(
        self,
        slots: np.ndarray,
        size: int,
        known: SortedSuffixes,
        target_type: int,
        with_prefixes: bool,
    ) -> SortedSuffixes:
        """Enqueue the ``known`` suffixes of the other type and induce those of ``target_type``."""
        queue = SuffixQueue(slots, size, len(self.text), self.space)
        for page in self.space.pages(len(known.positions)):
            positions = known.positions[page]
            (selected,) = (self.buckets.take(positions) & 1 != target_type).nonzero()
            positions = positions[selected]
            queue.push(
                self.lanes.take(positions), positions, known.prefixes[page][selected]
            )

        result = SortedSuffixes(
            self.space.zeros(size, self.index_type),
            self.space.zeros(size + 1, self.prefix_type),
        )
        minima = _PrefixMinima(
            self.space.zeros(len(slots), self.index_type), self.limit
        )
        offset = 0
        for positions, lcps in queue.drain():
            popped = slice(offset, offset + len(positions))
            result.positions[popped] = positions
            if with_prefixes:
                self._mend_seams(
                    result.positions[max(offset - 1, 0) : popped.stop], lcps
                )
                result.prefixes[popped] = lcps
            for inducers, induced_positions, lanes in self._induced(
                positions, target_type
            ):
                induced_lcps = positions.take(inducers) - induced_positions
                if with_prefixes:
                    induced_lcps += minima.since(lcps, inducers, lanes)
                queue.push(
                    lanes, induced_positions, np.minimum(induced_lcps, self.limit)
                )
            if with_prefixes:
                minima.advance(lcps)
            offset = popped.stop
        return result

    def _induced(
        self, positions: np.ndarray, target_type: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pages of the suffixes in ``target_type`` runs that end just before ``positions``.

        Each page is a tuple of (inducer indices, positions, lanes), stably sorted by lane.
        """
        runs = self.runs_before.take(positions)
        (inducers,) = ((runs & 1 == target_type) & (runs > 1)).nonzero()
        if len(inducers):
            yield self._by_lane(inducers, positions.take(inducers) - 1)
        depth = 1
        while len(inducers := inducers[runs.take(inducers) >> 1 > depth]):
            max_per_run = self.space.step_items // len(inducers)
            counts = np.minimum((runs.take(inducers) >> 1) - depth, max_per_run)
            induced_positions = concat_ranges(
                positions.take(inducers) - depth - counts, counts
            )
            yield self._by_lane(inducers.repeat(counts), induced_positions)
            depth += max_per_run

    def _by_lane(
        self, inducers: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lanes = self.lanes.take(positions)
        order = lanes.argsort(kind="stable")
        return inducers.take(order), positions.take(order), lanes.take(order)

    def _mend_seams(self, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Fill in LCPs at L/S bucket boundaries by comparing the text, as they are not induced."""
        buckets = self.buckets.take(positions)
        bounds = (buckets[1:] ^ buckets[:-1] == 1).nonzero()[0] + 1
        if len(bounds):
            limits = np.full(len(bounds), self.limit)
            lengths = _common_prefix_lengths(
                self.text, positions[bounds - 1], positions[bounds], limits
            )
            lcps[bounds - len(positions)] = lengths

    def _classify(self) -> np.ndarray:
        """Populate ``buckets`` and return the repetition count of each suffix's first symbol."""
        repeats = self.space.zeros(len(self.text), self.index_type)
        self.buckets[-1], repeats[-1] = _S_TYPE, 1
        for page in reversed(self.space.pages(len(self.text) - 1)):
            symbols = self.text[:-1][page]
            next_symbols = self.text[1:][page]
            self.buckets[page] = 2 * symbols.astype(self.buckets.dtype) + (
                symbols < next_symbols
            )
            repeats[page] = 1
            # All suffixes in a run of equal symbols have the same type as the last one.
            interior = page.start + np.flatnonzero(symbols == next_symbols)
            bounds = run_offsets(interior - np.arange(len(interior)))
            run_ends = np.repeat(interior[bounds[1:] - 1] + 1, np.diff(bounds))
            self.buckets[interior] = self.buckets[run_ends]
            repeats[interior] = repeats[run_ends] + run_ends - interior
        return repeats

    def _find_lanes(
        self, repeats: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each suffix's lane, the run that ends just before it, and the number of lanes.

        A run is encoded as ``2 * length + type``, with length 0 if it continues into the suffix.
        Lanes are numbered in suffix order: a higher repetition count makes an L-type suffix larger
        and an S-type suffix smaller.
        """
        runs = self.space.zeros(len(self.text), self.index_type)
        first_lanes = self.space.zeros(2 * alphabet_size + 1, self.index_type)
        runs[0], first_lanes[1:] = 2 + _S_TYPE, 1
        for page in reversed(self.space.pages(len(self.text) - 1)):
            runs[1:][page] = 2 * (repeats[page] == 1) + (self.buckets[page] & 1)
            interior = page.start + np.flatnonzero(repeats[page] > 1)
            buckets = self.buckets[interior]
            counts = repeats[interior]
            np.maximum.at(runs, interior + counts, 2 * counts + (buckets & 1))
            np.maximum.at(first_lanes[1:], buckets, counts)
        np.cumsum(first_lanes, dtype=first_lanes.dtype, out=first_lanes)

        lanes = self.space.zeros(len(self.text), self._type_for(first_lanes[-1]))
        for page in self.space.pages(len(self.text)):
            buckets = self.buckets[page].astype(self.index_type)
            counts = repeats[page]
            is_s_type = buckets & 1
            offsets = counts - 1 - is_s_type * (2 * counts - 1)
            lanes[page] = first_lanes.take(buckets + is_s_type) + offsets
        return lanes, runs, int(first_lanes[-1])

    def _type_for(self, cardinality: int) -> type[np.integer]:
        """Choose uint16 where possible, because NumPy sorts 16-bit integers in linear time."""
        return np.uint16 if cardinality <= 2**16 else self.index_type

    def _only_seeds(self, positions: np.ndarray) -> np.ndarray:
        is_lms = self.buckets.take(positions) & 1 > self.buckets.take(positions - 1) & 1
        return np.compress(is_lms, positions)


class _PrefixMinima:
    """Tracks the minimum LCP popped from the queue since the last push to each lane.

    Timestamps count popped tuples. ``_last_at_most[v]`` is when an LCP of at most v was last seen,
    so the minimum since any timestamp takes one binary search over ``limit + 1`` entries.
    """

    def __init__(self, last_added: np.ndarray, limit: int) -> None:
        self._last_added = last_added
        self._last_at_most = np.zeros(limit + 1, np.int64)
        self._limit = limit
        self._now = 0

    def since(
        self, lcps: np.ndarray, inducers: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        """Return each inducer's LCP with the previous inducer for that lane, or -1 if none."""
        min_lcps = np.empty(len(inducers), np.int32)
        min_lcps[1:] = np.minimum.reduceat(np.append(lcps, lcps[:1]), inducers + 1)[:-1]
        bounds = run_offsets(lanes)
        starts, ends = bounds[:-1], bounds[1:] - 1
        last_added = self._last_added[lanes[starts]]
        prior_minima = np.where(
            last_added, self._last_at_most.searchsorted(last_added, "right"), -1
        )
        min_lcps[starts] = np.minimum(
            prior_minima, np.minimum.accumulate(lcps)[inducers[starts]]
        )
        self._last_added[lanes[starts]] = self._now + 1 + inducers[ends]
        return min_lcps

    def advance(self, lcps: np.ndarray) -> None:
        """Record the LCPs of popped tuples. Call after they have induced all their suffixes."""
        timestamps = np.arange(self._now + 1, self._now + 1 + len(lcps))
        np.maximum.at(self._last_at_most, lcps, timestamps)
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._now += len(lcps)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at ``limits``."""
    lcps = np.zeros(len(left), np.int32)
    active, length = (limits > 0).nonzero()[0], 0
    while len(active):
        active = active[
            text.take(left[active] + length) == text.take(right[active] + length)
        ]
        length += 1
        lcps[active] = length
        active = active[limits[active] > length]
    return lcps
