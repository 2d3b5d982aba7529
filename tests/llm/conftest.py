import random

import pytest


@pytest.fixture
def made_up_words():
    """A function that draws words from a seeded random vocabulary, made up for the tests."""

    def draw(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
        r = random.Random(seed)
        return [f"w{r.randrange(vocabulary)}" for _ in range(n)]

    return draw
