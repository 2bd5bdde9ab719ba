"""Prose made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = ["the", "of", "and", "river", "stone", "light", "under", "seven", "walks", "green", "paper", "cold"]


@pytest.fixture()
def prose():
    """A function that gives ``n`` words of the same made-up prose in every run."""
    draw = random.Random(11)
    return lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
