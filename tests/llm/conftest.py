import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

#: Made-up texts with odd rows: null, empty, one word, exact and near copies, a shared passage, a null key.
WORDS = "river stone lantern maple copper window garden thunder velvet orchid meadow falcon ember harbor willow saddle".split()


def sentence(seed: int, size: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str((seed * i) % 11) for i in range(size))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    passage = sentence(99, 20)
    rows = [(i, sentence(i, 40 + i), i) for i in range(1, 12)]
    rows += [(20, None, 0), (21, "", 0), (22, "word", 0), (23, "word", 0), (24, sentence(3, 43), 0),
             (25, sentence(4, 44) + " end", 0), (26, "Über " + passage + "\tnew", 0), (27, passage + " été", 0),
             (28, "the " * 300, 0), (29, "the " * 200 + "x", 0), (None, sentence(3, 43), 0), (30, sentence(5, 2000), 0)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Extra columns have names that the operators use inside."""
    return spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, id int, chunk string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
