import os

import pytest

from moodtick.llm.tokens import default_tokenizer

WORDS = "the river runs past old stone houses where quiet people mend nets and talk about weather until evening comes".split()


def prose(seed: int, words: int) -> str:
    """Made-up text: the same words in another order for each seed."""
    state, out = seed * 7919 + 13, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 8) % len(WORDS)] + str((state >> 16) % 40))
    return " ".join(out)


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with null, empty and long texts, copies, a null source and columns named like internal ones."""
    long_text = "\n".join(prose(100 + i, 60) for i in range(60))
    texts = [None, "", "  \n ", "one", prose(1, 300), prose(1, 300), prose(1, 299) + " end", prose(2, 80) + "\n" + prose(3, 70),
             "A new start\n" + prose(3, 70) + "\nshort end", long_text, long_text + "\nA last line", "É. Ünï, code! <|endoftext|>"]
    texts += [prose(20 + i, 20 + 9 * i) for i in range(30)]
    rows = [(i, t, None if i % 7 == 6 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, n_links long").repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizer():
    assert os.environ["TOKENIZER_DIR"]
    return default_tokenizer()
