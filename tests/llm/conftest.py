"""Made-up texts with the oddities that a corpus brings."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, node long, row_key long, score double, weight double, copy string"

@pytest.fixture(scope="session")
def texts():
    rng = random.Random(3)
    vocabulary = {"en": "the of and house water river stone light under every".split(), "fr": "les des une maison rivière pierre lumière sous chaque être".split()}
    make = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) + str(rng.randrange(9)) * (rng.random() < 0.5) for _ in range(n))
    passage = make("en", 60)
    out = [(make(lang, rng.randrange(40, 200)), lang) for lang in ("en", "fr") for _ in range(12)]
    base = make("en", 150)
    for i in range(6):
        words = base.split()
        words[i * 20] = "changed"
        out.append((" ".join(words), "en"))
    out += [(f"{make('en', 90)} {passage}\t{make('en', 80)}", "en") for _ in range(3)]
    out += [(base, "en"), (base, "en"), ("  " + base.upper() + "\n", "en"), ("same " * 120, "en"), (make("fr", 9000), "fr")]
    out += [(t, None) for t in (None, "", " \n\t ", "123 !?", "ß", "one two", "One  two", "a b c d e")]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, lang, None if i % 5 == 0 else f"src{i % 3}", len(t or ""), 1, 2, 3, 0.5, 1.5, "x") for i, (t, lang) in enumerate(texts)]
    rows += [rows[0], rows[0], (None, *rows[1][1:]), (None, None, *rows[1][2:])]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
