"""A small invented corpus with copies, passages, sources and odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, mix string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def texts(seed=1, n=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(300)]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 120))) for _ in range(n)]
    for i in range(0, n, 6):  # near copies with one word changed, and exact ones
        words = made[i].split()
        words[rng.randrange(len(words))] = "changed"
        made += [" ".join(words), made[i], made[i].upper()]
    made += [f"Intro, {PASSAGE}! end", f"{PASSAGE} {PASSAGE}", "one two", "naïve Σ ＇x ½   <|endoftext|> it's", "a\x0bb\tc\r\nd"]
    return made


def documents(spark):
    rows = [(i, t, ("web", "books", "é", None)[i % 4], "x") for i, t in enumerate(texts())]
    rows += [(1000, None, "web", None), (1001, "", None, None), (1002, " \n\t ", "web", None), (1003, "long " * 30_000, "books", None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
