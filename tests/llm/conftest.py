import os

import pytest

#: Texts made up for the tests: nulls, empty texts, copies, long and non-Latin ones.
PROSE = ("the river carried small boats past seven quiet mills while farmers counted sacks of grain "
         "and children raced along the muddy bank until evening bells called everyone home for soup "
         "bread cheese apples stories songs and a long night of rain that filled every barrel beside "
         "the old stone barn where two grey horses slept under warm woollen blankets near the door").split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    passage = " ".join(PROSE[3:60])
    rows = [
        (1, " ".join(PROSE), "a"), (2, " ".join(PROSE), "a"), (3, "intro words " + passage + " outro", None),
        (4, None, "b"), (5, "", "b"), (6, " \n\t ", None), (7, "Kurz", "c"), (8, "Ünï çödé 漢字 テスト", "c"),
        (9, "x " * 3000, "a"), (10, "new " + " ".join(PROSE[5:58]) + "\n\nend " + passage, "a"),
        (11, " ".join(PROSE[::-1]), "a"), (12, " ".join(PROSE[:-1] + ["gate"]), "a"),
    ]
    return spark.createDataFrame([(i, t, s, -1, "clash") for i, t, s in rows],
                                 "doc_id long, text string, source string, n_words long, digest string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
