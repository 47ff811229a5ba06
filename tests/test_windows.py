"""Window settings: bounds or a trailing frequency, read once."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.operators.window import resolve_window, trailing_bounds


def test_bounds_or_frequency():
    assert resolve_window("2025-03-10 00:00:00", "2025-03-11 00:00:00") == (
        dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11))
    assert resolve_window(frequency_minutes=60, as_of="2025-03-10 12:00:00") == (
        dt.datetime(2025, 3, 10, 11), dt.datetime(2025, 3, 10, 12))
    with pytest.raises(ValueError):
        resolve_window("2025-03-10 00:00:00", "2025-03-11 00:00:00", frequency_minutes=60)
    with pytest.raises(ValueError):
        resolve_window()
    with pytest.raises(ValueError):
        resolve_window("2025-03-10 00:00:00", None)


def test_zero_and_empty_count_as_absent():
    assert resolve_window("2025-03-10 00:00:00", "2025-03-11 00:00:00", frequency_minutes=0)[0] == dt.datetime(2025, 3, 10)
    assert resolve_window("", "", frequency_minutes=30, as_of="2025-03-10 12:00:00")[0] == dt.datetime(2025, 3, 10, 11, 30)


def test_clock_is_read_once():
    before = dt.datetime.now()
    start, end = trailing_bounds(60)
    after = dt.datetime.now()
    assert before <= end <= after and end - start == dt.timedelta(minutes=60)
