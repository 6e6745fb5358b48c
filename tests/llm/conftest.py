import pytest

from blockframe.llm import questions


@pytest.fixture(params=["many shards", "one shard"])
def shards(request, monkeypatch):
    """Small texts would all lie in one shard; deal them into many as well."""
    if request.param == "many shards":
        monkeypatch.setattr(questions, "LEAST_BYTES", 1)
