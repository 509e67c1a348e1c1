"""Tiles stay small where points are dense, and none near a point is missed."""

import numpy as np

from ordgap.operators.tiles import Tiles


def test_tiles_are_even_in_a_dense_cluster_and_complete_around_a_point():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(5, 0.001, (9000, 2)), rng.random((1000, 2)) * 100, np.full((50, 2), 7.0)])
    tiles = Tiles([x[::2]], [x.std(0)], 50)
    home = tiles.home(np.zeros(len(x), int), x)
    named, sizes = np.unique(home, return_counts=True)
    assert sizes.max() < 200 and tiles.leaves == len(named) > 100
    tiles.bound(named, np.array([x[home == n].min(0) for n in named]), np.array([x[home == n].max(0) for n in named]))
    query, reach = rng.random((20, 2)) * 10, np.linspace(0.01, 3, 20)
    point, tile = tiles.within(0, query, np.ones((20, 2)), reach)
    for i in range(20):
        near = np.hypot(*(x - query[i]).T) <= reach[i]
        assert set(home[near]) <= set(tile[point == i])
        assert len(tile[point == i]) < len(named)
