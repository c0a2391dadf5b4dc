"""Small tables made up for the tests, and plain references to compare with."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table over the given texts, numbered from 0; ``texts`` may also map ids to texts."""
    pairs = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    rows = [(k, text, "en", sources[n] if sources else "web", len(text or "")) for n, (k, text) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, count: int, vocabulary: int = 500) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text) -> list[str]:
    return WORD.findall(text or "")
