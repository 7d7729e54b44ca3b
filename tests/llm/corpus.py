"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """row doc_key content cut first_windows size words weight target copies rows count col
    score label kept node parent matches secrets kind start end n_words limits partition""".split()


def prose(seed, words=60, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def replace_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding conflicting columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    table = pa.table(
        [[row[i] for row in full_rows] for i in range(5)],
        pa.schema(zip(COLUMNS, types)),
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = "\n".join(prose(seed, 12) for seed in range(10_000, 18_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï çödé 😀  no break\x1c İ K", None, None),
    (9006, LONG_TEXT),
    (9007, prose(9007), None, "web"),
    (9007, prose(9007), None, "web"),
    (9008, prose(9008), "en", None),
    (9008, prose(9009), "en", None),
    (None, prose(9010)),
    (None, None, None, None),
]
