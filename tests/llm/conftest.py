import random

import pytest


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose: random syllables, so that no two texts have a passage in common by chance."""
    syllables = ["ka", "lo", "mi", "ru", "te", "son", "var", "den", "pil", "gro"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture()
def rng():
    return random.Random(7)
