"""Small made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, size):
    """Words made up from a seed; other seeds give other words."""
    draw = random.Random(repr(seed))
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(size))


def documents(spark, texts):
    """Documents numbered from 0; a pair gives an id of its own, which may be None."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "test", None if t is None else len(t)) for i, t in rows], SCHEMA)
