"""Small documents made up for the tests, with the odd rows every operator must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "the customs office at the old harbour opens at eight and closes when the last barge has left the quay"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ka", "lo", "mi", "ter", "an", "é", "us", "ро"]) for _ in range(rnd.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    near = prose(1, 300).split(" ")
    texts = [
        prose(1, 300), prose(1, 300), " ".join([*near[:150], "changed", *near[151:]]), prose(2, 120) + " " + PASSAGE + ". " + prose(3, 50),
        PASSAGE.upper(), prose(4, 40) + "\n" + PASSAGE + "\n" + prose(5, 9), None, "", " \t\n", "one", "one", "a b c", "😀 é\u0301 \x00 x\x1cy\x85z",
        "word " * 400, "x" * 5000, prose(6, 20_000), "the same line\n" * 30,
    ]
    return [(i, t, "en" if i % 3 else None, "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
