"""Sets of word shingles: the lower-cased text's distinct runs of `size` words.

A text with fewer words has its whole word sequence as its only shingle; a
text without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crashwise.llm.words import (WHITE_SPACE, find_words, lower_ascii, run_hashes, text_slices, windows, word_hashes,
                                 word_table)

SEPARATED = word_table(WHITE_SPACE)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct fingerprints of its shingles."""
    for _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends, first_word = find_words(data, offsets, SEPARATED)
        hashes = word_hashes(data, starts, ends)
        begin, first = windows(first_word, size)
        runs = run_hashes(hashes, begin, begin + size)
        short = np.flatnonzero((np.diff(first_word) > 0) & (np.diff(first) == 0))
        whole = dict(zip(short.tolist(), run_hashes(hashes, first_word[short], first_word[short + 1]), strict=True))
        for row in range(len(offsets) - 1):
            if row in whole:
                yield np.array([whole[row]], dtype=np.uint64)
            else:
                yield np.unique(runs[first[row]: first[row + 1]])
