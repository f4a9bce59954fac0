"""Test that a value's bin index is the number of cut points below it on every code path."""

import numpy as np

from usagerank.learning.binning import Binning

VALUES = np.tile([np.nan, np.inf, -np.inf, -0.0, *np.arange(-2, 70, 0.5)], 30)


def test_binning_with_few_cuts_skips_binary_search(monkeypatch):
    binning = Binning([np.arange(64)])
    expected = np.searchsorted(binning.cuts[0], VALUES)
    monkeypatch.delattr(np, "searchsorted")
    assert np.array_equal(binning.bins_of(VALUES[:, np.newaxis])[:, 0], expected)


def test_edge_case_values_and_cuts_match_searchsorted():
    binning = Binning(
        [[], [0], [1, np.nan], [np.nan], [-np.inf, 3, np.inf], np.arange(300) / 4]
    )
    bins = binning.bins_of(np.column_stack([VALUES] * len(binning.cuts)))
    assert np.array_equal(
        bins.T, [np.searchsorted(cuts, VALUES) for cuts in binning.cuts]
    )
