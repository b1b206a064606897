"""Changes and held triggers of made-up series, against each row's own frame."""

from __future__ import annotations

import numpy as np

from decoupling.operators.rolling import BothBelow, Change, Values


def test_changes_and_triggers_stay_inside_their_series():
    of, there = np.array([5.0, 1, 9, 9, 9, 1, 9, 9]), np.array([True, True, True, True, False, True, True, True])
    column = Values(of, there, np.array([0, 1, 2, 3, 4, 0, 1, 2]))
    value, known = Change("x", 2, "change").over([column])
    assert known.tolist() == [False, False, True, True, False, False, False, True]
    assert value[known].tolist() == [4.0, 8.0, 8.0]
    held, known = BothBelow((("x", 6.0), ("x", 2.0)), 3, "held").over([column, column])
    assert known.all() and held.tolist() == [0, 1, 1, 1, 0, 1, 1, 1]
    column.there[5] = False
    assert BothBelow((("x", 6.0),), 5, "held").over([column])[0].tolist() == [1, 1, 1, 1, 1, 0, 0, 0]
