"""Small invented documents for the tests of document operators, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, words: int) -> str:
    """Made-up prose without meaning."""
    draw = random.Random(seed)
    syllables = "ka lo mi ne ru ta vo shi pe dan".split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def odd_documents() -> list[tuple[int | None, str | None, str | None]]:
    base = prose(1, 200)
    changed = base.split()
    changed[100] = "different"
    return [
        (1, base, "a"), (2, base, "b"), (3, " ".join(changed), "a"), (4, None, "a"), (5, "", None),
        (6, " \n\t ", "a"), (7, "three short words", "b"), (8, "Three  short\nwords", "b"),
        (9, prose(2, 3000), "c"), (10, "aé ß 日本語 <|endoftext|> x\r\n\r\ny" * 3, "c"), (None, prose(3, 80), None),
        (11, prose(4, 60), "a"), (11, prose(4, 60), "a"), (12, "x" * 5000, "c"), (13, "one two one two one two one two " * 20, "a"),
    ]
