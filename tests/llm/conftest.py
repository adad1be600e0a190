import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, size int"


def frame(spark, texts, ids=None):
    """Documents with columns whose names clash with those that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, (None, "en")[n % 5 > 0], (None, "a", "b")[n % 3], len(t or ""), -1, "key", 3)
            for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose of invented words, copies, shared passages and odd cases."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    near = prose[0] + " extra"
    return [None, "", " ", "one", *prose, prose[1], prose[1], near, prose[2] + "\n" + passage, passage + "\t" + prose[3],
            "x " * 5000 + passage, "Ünï code words ▁ marked  twice\r\nand\x0bfar  ", "a\x00b", passage.upper(),
            "same line here now\nsame line here now\n" * 20, "#$% " * 40, None, ""]
