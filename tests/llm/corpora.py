"""Small document tables for tests. All text is synthetic."""

import random

import pyarrow as pa

from claimhouse.runtime.scratch import materialize

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *("key", "document", "row", "size", "place", "part", "copies", "spans", "new_text"),
    *("fingerprint", "anchor", "start", "length", "value", "n_words", "draw", "a.b"),
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()


def generate_prose(seed, words=80):
    """Generate text that passes the quality rules and shares no long span with other seeds' text."""
    rng = random.Random(seed)

    def generate_word(pos):
        if pos % 4 == 0:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=3))

    return " ".join(map(generate_word, range(words)))


EDGE_CASE_ROWS = [
    (1, generate_prose(1)),
    (1, generate_prose(1)),
    (1, generate_prose(2)),
    (2, generate_prose(1)),
    (None, generate_prose(3)),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \t\n\r "),
    (6, "Word"),
    (7, "Two WORDS, \U0001f600 İ ß\x00"),
    (-(2**62), generate_prose(4, words=30_000)),
    (2**62, "x" * 3_000 + " " + "la " * 3_000),
]


def documents(spark, rows, partitions=3):
    """Build a materialized DataFrame from (doc_id, text) pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return materialize(spark.createDataFrame(table).repartition(partitions))


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))
