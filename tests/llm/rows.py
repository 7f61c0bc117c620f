"""Made-up prose for the tests of the text operators."""

from __future__ import annotations

import random

WORDS = "the of and to in is that for it as with be by on are this from at river stone paper window garden".split()


def prose(seed: int, n: int = 120) -> str:
    """Made-up sentences, different for each seed."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) if rng.random() < 0.5 else f"w{rng.randrange(5000)}x" for _ in range(n)]
    return " ".join(words) + "."
