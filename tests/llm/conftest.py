"""Snapshot fixtures for the corpus query tests."""

import random
from itertools import cycle

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, insulting, prose, write_snapshot


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *map(prose, range(60)),
        *map(insulting, range(60, 90)),
    ]
    labels = [(doc_id, int(doc_id >= len(texts) - 30)) for doc_id in range(len(texts))]
    rng = random.Random(1)
    vectors = [
        [rng.choice((-0.3, -0.001, 0, 0.5)) for _ in range(3)] for _ in range(160)
    ]
    invalid_vectors = [None, [1, None, 1], [float("nan"), 1, 1], [1, float("inf"), 1]]
    return write_snapshot(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=zip(
            range(len(texts)), texts, cycle(["b", "B", None, "", "é", "b", "😀", "ｚ"])
        ),
        labels=[*labels[1:], (0, None), (999, 1)],
        embeddings=[
            *zip(range(-50, 110), vectors),
            *zip(range(150, 350, 50), invalid_vectors),
        ],
    )


@pytest.fixture(params=["sample", "odd_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
