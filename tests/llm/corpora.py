"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "a b c a b c\na b c a b c\n\n \n \nx\r\nx",
    "É\N{NO-BREAK SPACE}é ΣΑΣ İ 😀 #*$%&|<> 中文 \x00 \x1c \x85",
    "same same same same",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(seed, n_words=120, syllables="an ble ed en er ha in nd on or re st th ti"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    )


def junk(seed, n_words=120):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed, n_words).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def make_documents(texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df("doc_id long, text string", enumerate(texts))


def make_empty_labels():
    return make_df("doc_id long, quality int, toxic int, domain string", [])


def with_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return docs.withColumns(dict.fromkeys([*names, "a.b c"], lit("mine")))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
