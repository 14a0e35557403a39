from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.suffixes import lcp_array, suffix_array

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 20])
).map(b"".join)


@given(REPETITIVE_BYTES | st.binary())
def test_suffixes_are_sorted(data):
    order = suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@given(st.lists(st.sampled_from([0, 1, 2**61])))
def test_suffix_array_supports_large_symbols(symbols):
    order = suffix_array(np.array(symbols, np.int64), len(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@given(REPETITIVE_BYTES.filter(len), st.integers(1, 70))
def test_lcp_array_is_correct_up_to_sort_depth(data, depth):
    symbols = np.frombuffer(data, np.uint8)
    order = suffix_array(symbols, depth)
    prefixes = [data[i : i + depth] for i in order]
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert lcp_array(symbols, order, depth).tolist() == expected
