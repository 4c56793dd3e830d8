import heapq
import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text
from tillwise.llm.induced_sort import suffix_array
from tillwise.llm.spill import SpillQueue, Workspace

repetitive_texts = st.lists(
    st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 14)), max_size=8
)


def build_naive_suffix_array(text: bytes, max_lcp: int) -> tuple[list[int], list[int]]:
    order = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    return order, [0, *lcp]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    repetitive_texts,
    st.sampled_from([1, 5, 400]),
    st.sampled_from([64, 1 << 20]),
    st.sampled_from([3, 50, 999]),
)
def test_suffix_array_and_lcp_match_naive_sort(
    tmp_path_factory, parts, max_lcp, memory_bytes, block_size
):
    text = b"".join(bytes(symbols) * repeats for symbols, repeats in parts) + b"\0"
    workspace = Workspace(str(tmp_path_factory.getbasetemp()), memory_bytes, block_size)
    order, lcp = suffix_array(np.frombuffer(text, np.uint8), max_lcp, workspace)
    assert (order.tolist(), lcp.tolist()) == build_naive_suffix_array(text, max_lcp)


def test_spilling_to_disk_reduces_peak_memory(folder):
    text = np.frombuffer(2 * generate_text(1, 20_000).encode() + b"\0", np.uint8)
    peak_bytes, results = [], []
    for workspace in (
        Workspace(),
        Workspace(folder, memory_bytes=1 << 16, block=1 << 11),
    ):
        tracemalloc.start()
        results.append(suffix_array(text, 400, workspace))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert all(np.array_equal(*pair) for pair in zip(*results))
    assert peak_bytes[1] < peak_bytes[0] / 8
    assert os.listdir(folder) == []


def test_spill_queue_pop_order_matches_heapq(folder):
    rng = np.random.default_rng(0)
    queue = SpillQueue(Workspace(folder, memory_bytes=1_024, block=16), 2_000)
    heap = []
    for keys in [
        *np.split(rng.permutation(2_000), 40),
        *[np.empty(0, np.int64)] * 2_000,
    ]:
        queue.push(np.column_stack([np.sort(keys), -np.sort(keys)]))
        for key in keys.tolist():
            heapq.heappush(heap, [key, -key])
        front = queue.front(10).tolist()
        assert bool(front) == bool(heap)
        assert front == [heapq.heappop(heap) for _ in front]
        queue.pop(len(front))
    assert not heap


def test_max_lcp_above_limit_raises():
    with pytest.raises(ValueError, match="prefixes"):
        suffix_array(np.array([1, 0]), 1 << 16)
