import numpy as np

from tillcast.llm.near_dedup import parities


def test_parities_never_overstate_how_much_sets_differ():
    pick = np.random.default_rng(5)
    for size in (0, 1, 20, 5000):
        a = pick.integers(-1 << 63, 1 << 63, size, dtype=np.int64).view(np.uint64)
        b = np.concatenate([a[:size * 4 // 5], pick.integers(0, 1 << 63, 7, dtype=np.uint64)])
        differ = sum(int(x).bit_count() for x in (parities(np.unique(a)) ^ parities(np.unique(b))).view(np.uint64))
        assert 0 < differ <= len(np.setxor1d(a, b))
