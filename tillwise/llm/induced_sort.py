"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if
it is smaller than the next suffix and *L-type* otherwise; an *LMS* (leftmost S-type) suffix is an
S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, two priority queue passes
induce the order of the rest. LMS suffixes are sorted by naming each LMS substring with its rank and
recursing on the reduced text.

No step holds more than a few blocks in memory. Queues and results use sequential I/O; the text needs
random access, which goes through the page cache if it is on disk.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tillwise.llm.spill import SpillQueue, Workspace, concat_and_sort_by_key

# Each queue entry has the key (bucket, rank of the next suffix) and the payload (position, LCP).
_RANK_BITS = 32
_LCP_BITS = 16
# Bucket of the terminating 0, which is S-type but is never induced by another suffix.
_LAST_SUFFIX = 1
_SENTINEL = (1 << 31) - 1
MAX_SYMBOLS = (1 << 30) - 1
MAX_LCP = (1 << _LCP_BITS) - 2

SuffixArrayWithLcp = tuple[np.ndarray, np.ndarray]


def suffix_array(
    text: np.ndarray, max_lcp: int, space: Workspace = Workspace()
) -> SuffixArrayWithLcp:
    """Return the suffix array and the LCP of each suffix with its predecessor in sorted order.

    `text` must contain positive integers followed by a single 0. LCP values are capped at `max_lcp`.
    """
    if len(text) > MAX_SYMBOLS or max_lcp > MAX_LCP:
        raise ValueError(
            f"A shard holds at most {MAX_SYMBOLS} symbols, with prefixes of up to {MAX_LCP}"
        )
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint16)
    level = _RecursionLevel(text, max_lcp, space)
    reduced_text, num_distinct = level.name_stretches()
    if num_distinct < len(reduced_text):
        reduced_sa, reduced_lcp = suffix_array(reduced_text, max_lcp, space)
    else:
        reduced_sa = space.empty(len(reduced_text), np.int32)
        reduced_lcp = np.broadcast_to(0, len(reduced_text))
        for start, end in space.blocks(0, len(reduced_text)):
            reduced_sa[reduced_text[start:end]] = np.arange(start, end)
    return level.induce(level.sorted_valleys(reduced_sa, reduced_lcp), with_lcp=True)


class _RecursionLevel:
    """State for one recursion level. A suffix's bucket is twice its first symbol, plus one if S-type."""

    def __init__(self, text: np.ndarray, max_lcp: int, space: Workspace):
        self._text = text
        self._max_lcp = max_lcp
        self._space = space
        self._buckets, self._repeats = self._classify()
        position_blocks = (
            np.arange(start, end) for start, end in space.blocks(1, len(text))
        )
        self._valleys = self._only_valleys(position_blocks)

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring, in text order, and the number of distinct ranks."""
        space, lms_positions = self._space, self._valleys
        blocks = list(space.blocks(0, len(lms_positions)))
        sa, _ = self.induce(
            ((lms_positions[start:end], 0) for start, end in blocks), with_lcp=False
        )
        sorted_lms = self._only_valleys(
            sa[start:end] for start, end in space.blocks(0, len(sa))
        )

        # LMS positions are never adjacent, so position // 2 is a unique index.
        lengths, ranks = (space.empty(len(sa) // 2 + 1, np.int32) for _ in range(2))
        for start, end in blocks:
            next_lms = lms_positions.take(np.arange(start + 1, end + 1), mode="clip")
            lengths[lms_positions[start:end] >> 1] = (
                next_lms - lms_positions[start:end] + 1
            )
        last_rank = ranks[sorted_lms[0] >> 1] = 0
        for start, end in space.blocks(1, len(sorted_lms)):
            previous = sorted_lms[start - 1 : end - 1]
            current = sorted_lms[start:end]
            length = lengths[current >> 1]
            limits = np.where(length == lengths[previous >> 1], length, 0)
            block_ranks = last_rank + np.cumsum(
                self._common_prefix(previous, current, limits) < length
            )
            ranks[current >> 1], last_rank = block_ranks, block_ranks[-1]
        in_text_order = (ranks[lms_positions[start:end] >> 1] for start, end in blocks)
        return space.concatenate(in_text_order, np.int32), last_rank + 1

    def sorted_valleys(
        self, reduced_sa: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[SuffixArrayWithLcp]:
        """Map the reduced text's suffix and LCP arrays to sorted LMS positions and their LCP values."""
        yield self._valleys[-1:], 0
        for start, end in self._space.blocks(1, len(reduced_sa)):
            previous = reduced_sa[start - 1 : end - 1]
            current = reduced_sa[start:end]
            lcp = reduced_lcp[start:end]
            positions = self._valleys[current]
            resume_positions = self._valleys[current + lcp]
            known_lcp = np.minimum(resume_positions - positions, self._max_lcp)
            extra_lcp = self._common_prefix(
                self._valleys[previous + lcp],
                resume_positions,
                self._max_lcp - known_lcp,
            )
            yield positions, known_lcp + extra_lcp

    def induce(
        self, lms_blocks: Iterable[SuffixArrayWithLcp], with_lcp: bool
    ) -> SuffixArrayWithLcp:
        """Induce L-type suffixes in an ascending pass, then S-type suffixes in a descending pass."""
        sa, lcp = self._sweep(lms_blocks, False, with_lcp)

        def iter_descending_seeds() -> Iterator[SuffixArrayWithLcp]:
            for start, end in reversed(list(self._space.blocks(0, len(sa)))):
                buckets = self._buckets.take(sa[start:end])
                ranks = (
                    start
                    + np.flatnonzero((buckets & 1 == 0) | (buckets == _LAST_SUFFIX))[
                        ::-1
                    ]
                )
                yield sa.take(ranks), lcp.take(ranks + 1)

        reversed_sa, reversed_lcp = self._sweep(iter_descending_seeds(), True, with_lcp)
        return reversed_sa[::-1], reversed_lcp[:0:-1]

    def _sweep(
        self, seeds: Iterable[SuffixArrayWithLcp], descending: bool, with_lcp: bool
    ) -> SuffixArrayWithLcp:
        """Pop suffixes in order, pushing the suffix that starts one symbol earlier if its bucket is even.

        A descending pass flips all bucket bits, which reverses the order and swaps even and odd buckets.
        """
        flip_mask = _SENTINEL * descending
        size = len(self._text)
        queue = SpillQueue(self._space, size)
        num_seeded = 0
        for positions, entry_lcp in seeds:
            ranks = np.arange(num_seeded, num_seeded := num_seeded + len(positions))
            queue.push(
                concat_and_sort_by_key(
                    [
                        _pack_tuples(
                            self._buckets.take(positions) ^ flip_mask,
                            ranks,
                            positions,
                            entry_lcp,
                        )
                    ]
                )
            )

        sa = self._space.empty(size, np.int32)
        lcp = self._space.empty(size + 1, np.uint16)
        minima = (
            _RangeMinima(self._space, int(self._text.max()) + 1) if with_lcp else None
        )
        offset = count = 0
        while len(rows := queue.front(2 * count + 512)):
            buckets = rows[:, 0] >> _RANK_BITS
            targets = self._targets(rows, flip_mask)
            count = _count_safe_to_pop(buckets, targets)
            bucket_exhausted = queue.pop(count) >> _RANK_BITS > buckets[0]
            rows, targets = rows[:count], targets[:count]
            if (
                bucket_exhausted
                and targets[0] == buckets[count - 1]
                and (targets == buckets[0]).all()
            ):
                rows, targets = self._through_runs(rows, flip_mask)
                if with_lcp and len(rows) > count:
                    minima.since[(buckets[0] ^ flip_mask) >> 1] = (
                        offset + len(rows) - count
                    )
                count = len(rows)
            positions = sa[offset : offset + count] = rows[:, 1] >> _LCP_BITS

            sources = np.flatnonzero(targets < _SENTINEL)
            keys = np.sort(
                targets.take(sources).astype(np.int64) << _RANK_BITS | sources
            )
            buckets = keys >> _RANK_BITS
            sources = keys & ((1 << _RANK_BITS) - 1)
            entry_lcp = 0
            if with_lcp:
                lcp[offset : offset + count] = self._settled_lcp(
                    rows, sa[offset - 1] if offset else positions[0]
                )
                min_lcp = minima.advance(
                    lcp[offset : offset + count], (buckets ^ flip_mask) >> 1, sources
                )
                entry_lcp = np.minimum(min_lcp + 1, self._max_lcp)
            queue.push(
                _pack_tuples(
                    buckets, offset + sources, positions.take(sources) - 1, entry_lcp
                )
            )
            offset += count
        lcp[offset] = 0
        return sa[:offset], lcp[: offset + 1]

    def _targets(self, rows: np.ndarray, flip_mask: int) -> np.ndarray:
        """Return the bucket of the suffix each row induces, or `_SENTINEL` if it induces none."""
        positions = rows[:, 1] >> _LCP_BITS
        previous_buckets = self._buckets.take(positions - 1) ^ flip_mask
        return previous_buckets | (previous_buckets & 1 | (positions == 0)) * _SENTINEL

    def _through_runs(
        self, rows: np.ndarray, flip_mask: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append, in bulk, the rows that a whole bucket induces along runs of its repeated symbol.

        Row order is the same at every step, and only the last step pushes to the queue.
        """
        positions = rows[:, 1] >> _LCP_BITS
        run_length = int(self._repeats[positions[0]])
        runs_aligned = run_length == self._repeats[positions[-1]]
        max_steps = (
            min(self._space.block // len(rows), positions.min(), 1_024)
            if runs_aligned
            else 0
        )
        matches = (
            self._text[positions - np.arange(1, max_steps + 1)[:, None]]
            == self._text[positions[0]]
        )
        steps = np.arange(np.logical_and.accumulate(matches.all(axis=1)).sum() + 1)[
            :, None
        ]
        lcp = rows[:, 1].astype(np.uint16) + steps
        lcp[1:, :1] = run_length + steps[:-1]
        expanded_rows = np.tile(rows, (len(steps), 1))
        expanded_rows[:, 1] = (
            (positions - steps) << _LCP_BITS | np.minimum(lcp, self._max_lcp)
        ).ravel()
        targets = np.full(len(expanded_rows), _SENTINEL)
        targets[-len(rows) :] = self._targets(expanded_rows[-len(rows) :], flip_mask)
        return expanded_rows, targets

    def _settled_lcp(self, rows: np.ndarray, last_position: int) -> np.ndarray:
        """Return the final LCP values of popped rows, which follow the suffix at `last_position`.

        Within a bucket, each row already stores its LCP. Across a bucket boundary, the common prefix is
        at most a run of the first symbol, and only if one suffix is L-type and the other S-type.
        """
        lcp = rows[:, 1].astype(np.uint16)
        buckets = rows[:, 0] >> _RANK_BITS
        bucket_starts = np.concatenate(
            [[0], np.flatnonzero(buckets[:-1] != buckets[1:]) + 1]
        )
        current = rows[bucket_starts, 1] >> _LCP_BITS
        previous = rows[bucket_starts - 1, 1] >> _LCP_BITS
        previous[0] = last_position
        changed_bits = self._buckets[previous] ^ self._buckets[current]
        run_lengths = np.minimum(self._repeats[previous], self._repeats[current])
        lcp[bucket_starts] = np.where(
            changed_bits, run_lengths * (changed_bits == 1), lcp[bucket_starts]
        )
        return lcp

    def _classify(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bucket and the run length of its first symbol, capped at `max_lcp`."""
        text = self._text
        buckets = self._space.empty(len(text), np.int32)
        run_lengths = self._space.empty(len(text), np.uint16)
        buckets[-1], run_lengths[-1] = _LAST_SUFFIX, 1
        for start, end in reversed(list(self._space.blocks(0, len(text) - 1))):
            symbols = text[start:end]
            next_symbols = text[start + 1 : end + 1]
            offsets = np.arange(end - start)
            run_end = np.minimum.accumulate(
                np.where(symbols != next_symbols, offsets, len(offsets))[::-1]
            )[::-1]
            is_s_type = np.append(symbols < next_symbols, bool(buckets[end] & 1)).take(
                run_end
            )
            buckets[start:end] = 2 * symbols.astype(np.int32) + is_s_type
            block_run_lengths = (
                run_end
                - offsets
                + np.where(run_end < len(offsets), 1, run_lengths[end])
            )
            run_lengths[start:end] = np.minimum(block_run_lengths, self._max_lcp)
        return buckets, run_lengths

    def _only_valleys(self, position_blocks: Iterable[np.ndarray]) -> np.ndarray:
        get_bucket = self._buckets.take
        lms_blocks = (
            block.compress(get_bucket(block) & ~get_bucket(block - 1) & 1 == 1)
            for block in position_blocks
        )
        return self._space.concatenate(lms_blocks, np.int32)

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at that pair's limit."""
        lcp = np.zeros(len(limits), np.int64)
        active, depth = np.flatnonzero(limits), 0
        while len(active):
            active = active[
                self._text[left[active] + depth] == self._text[right[active] + depth]
            ]
            lcp[active] = depth = depth + 1
            active = active[limits[active] > depth]
        return lcp


class _RangeMinima:
    """Tracks the minimum LCP popped since the last push to each symbol's bucket.

    `since` holds the rank at which each symbol's range starts. Past values are kept in a strictly
    increasing monotonic stack, so there is at most one entry per LCP length.
    """

    def __init__(self, space: Workspace, symbols: int):
        self.since = space.empty(symbols, np.int32)
        self.since[:] = 0
        self._ranks = np.empty(0, np.int64)
        self._values = np.empty(0, np.uint16)
        self._popped = 0

    def advance(
        self, lcp: np.ndarray, symbols: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Record popped LCP values and return each resulting push's range minimum, in (symbol, source) order."""
        values = np.concatenate([self._values, lcp])
        stack_size = len(self._values)
        ranks = np.concatenate(
            [self._ranks, np.arange(self._popped, self._popped + len(lcp))]
        )
        ends = sources + (stack_size + 1)
        starts = np.concatenate([ends[:1], ends[:-1]])
        if len(sources):
            last_indices = np.append(
                np.flatnonzero(symbols[:-1] != symbols[1:]), len(sources) - 1
            )
            first_indices = np.append(0, last_indices[:-1] + 1)
            distinct_symbols = symbols[last_indices]
            starts[first_indices] = ranks.searchsorted(self.since[distinct_symbols])
            self.since[distinct_symbols] = sources[last_indices] + (self._popped + 1)

        keep_mask = np.append(
            values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1], True
        )
        self._ranks, self._values, self._popped = (
            ranks[keep_mask],
            values[keep_mask],
            self._popped + len(lcp),
        )
        return _query_range_minima(values, starts, ends)


def _query_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each half-open range, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        width = 1 << level
        np.minimum(
            table[level, :-width], table[level, width:], out=table[level + 1, :-width]
        )
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _count_safe_to_pop(buckets: np.ndarray, targets: np.ndarray) -> int:
    """Count the leading rows that sort before every suffix they will induce."""
    out_of_order = buckets[1:] > np.minimum.accumulate(targets[:-1])
    return int(out_of_order.searchsorted(True)) + 1


def _pack_tuples(
    buckets: np.ndarray, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty((len(buckets), 2), np.int64)
    rows[:, 0] = buckets.astype(np.int64, copy=False) << _RANK_BITS | ranks
    rows[:, 1] = positions.astype(np.int64, copy=False) << _LCP_BITS | lcp
    return rows
