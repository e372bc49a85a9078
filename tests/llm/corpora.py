"""Small synthetic corpora with duplicates, shared passages and edge-case rows."""

import os
import random

from lull.session import create_small_dataframe

DOC_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    "just four short words",
    "Just four\nshort\x0bwords ",
    "É é ß 😀 \x00 İ",
    "x" * 5_000,
    "again " * 300,
    "again " * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_hash n_words spans start end component_id score token owner names row count size
prefix digest original payload findings n_links copies cells""".split()


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(rng, n_words, vocabulary=2_000):
    """Generate ``n_words`` random words, some longer than any block size used for word hashing."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [f"w{'ö' * (n % 23) * (n % 5 == 0)}{n}" for n in word_ids]


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def generate_mixed_corpus(seed):
    """Generate ``(doc_id, text)`` rows with shuffled ids.

    Includes near-duplicate clusters, a chain of successive edits, shared passages and edge cases.
    """
    rng = random.Random(seed)
    passage = generate_words(rng, 70)
    docs = [generate_words(rng, rng.randrange(1, 200)) for _ in range(30)]
    for _ in range(6):
        original = generate_words(rng, rng.randrange(30, 300))
        docs += [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(10)]
    for _ in range(25):
        docs.append(apply_random_edits(rng, docs[-1], 3))
    for _ in range(60):
        docs.append(
            generate_words(rng, rng.randrange(15))
            + passage
            + generate_words(rng, rng.randrange(15))
        )
    docs += [generate_words(rng, 120, vocabulary=2) for _ in range(10)]
    long_doc = generate_words(rng, 120_000)
    docs += [long_doc, apply_random_edits(rng, long_doc[-3_000:], 20)]
    texts = [" ".join(words) for words in docs] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))


def frame(spark, rows, schema=DOC_SCHEMA):
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = (f"7 AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_small_dataframe(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def collect_by_id(df, *columns):
    """Collect ``columns`` keyed by the first column, asserting that rows with the same id match."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert all(values_by_id[row[0]] == tuple(row[1:]) for row in rows)
    return values_by_id
