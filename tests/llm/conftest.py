"""Corpus tests run on small rows that each test builds; the texts are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    def make(texts, **more):
        rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)]))
    return make
