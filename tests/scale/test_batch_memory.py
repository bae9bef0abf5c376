"""Tests that workers free each row batch immediately after processing it."""

from __future__ import annotations

import gc
import weakref

import numpy as np
import pytest

from lodgerank.models.shapley import Explainer
from lodgerank.models.trees import RowBatch, Split, Tree

TREE = Tree(
    2, split=Split("site", left_values=(1, 3)), left=Tree(1, 1.0), right=Tree(1, -1.0)
)


@pytest.mark.parametrize(
    "work", [lambda batch: batch.score(TREE), Explainer([TREE], ["site"]).attribute]
)
def test_batch_is_freed_with_gc_disabled(work):
    values = np.arange(4.0)
    values_ref = weakref.ref(values)
    gc.disable()
    try:
        assert work(RowBatch(4, {"site": values})).ravel().tolist() == [-1, 1, -1, 1]
        del values
        assert values_ref() is None
    finally:
        gc.enable()
