import os

import numpy as np

from postpulse.llm.memory import kept, with_room


def resident() -> int:
    """Bytes of memory that this process holds."""
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def work(pieces: int) -> np.ndarray:
    """Fill memory piece by piece; the last piece, which is returned, keeps the heap from shrinking by itself."""
    return [np.ones(10_000) for _ in range(pieces)][-1]


def test_working_memory_is_given_back_after_a_step():
    kept("encoder", lambda: object())
    before = resident()
    made = with_room(work, 3000)
    assert made.sum() == 10_000 and resident() - before < 60e6
    fresh = object()
    assert kept("encoder", lambda: fresh) is fresh
