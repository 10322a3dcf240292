"""Test hyperparameter tuning on small grids and search ranges."""

from dataclasses import replace

import numpy as np
import pytest
from tillwatch.models import presets
from tillwatch.operators.metrics import evaluate


def test_search_ranges_include_both_bounds():
    for bounds in presets.SEARCH_SPACE.values():
        assert (bounds.at(0.0), bounds.at(1.0)) == (
            bounds.low,
            pytest.approx(bounds.high),
        )
        assert type(bounds.at(0.4)) is type(bounds.low)
