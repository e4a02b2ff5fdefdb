"""Texts made up for the tests: invented words in two invented languages, and odd rows."""

import random

#: Syllables of two languages that do not exist.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te", "sa"], "bb": ["schw", "ung", "pfe", "rtz", "ein", "öch"]}

ODD_TEXTS = [None, "", " \t\n", "word", "ÉÀ ı İ ß", "a\u2028b\x85c\xa0d\x1ce", "…!?", "12 ½ ²", "x" * 5000, "日本語 текст"]


def sentence(random_: random.Random, language: str = "aa", words: int = 40) -> str:
    syllables = SYLLABLES[language]
    return " ".join("".join(random_.choices(syllables, k=random_.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    """A table with the given (doc_id, text) rows and columns that share names with intermediate ones."""
    wide = [(i, t, "k", 1, 2.0, "w") for i, t in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, `key` string, n int, digest double, words string")
