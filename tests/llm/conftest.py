import pytest

DOCS = "doc_id long, text string, source string, extra string"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "s", "x") for r in rows], DOCS)

    return build


@pytest.fixture(scope="session")
def sentences():
    """Seeded made-up sentences of words that hardly ever repeat in pairs."""
    import random

    rng = random.Random(5)
    words = [a + b for a in "ka lo mi nu pe ra so ti vu we".split() for b in "bam dor fel gun hix jop lam".split()]

    def make(n):
        return [rng.choice(words) for _ in range(n)]

    return make
