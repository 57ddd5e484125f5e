"""Fixtures for the corpus operators."""

from __future__ import annotations

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer

from tunetie.llm import words
from tunetie.llm.tokenizer import Tokenizer


class IsolatedWorker(pickle.Unpickler):
    """Unpickler that simulates an executor without this package installed."""

    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "tunetie"
        ), f"executors would have to import {module}.{name}"
        # Stub out broadcast variables, which can only be loaded inside a running task.
        return (
            int if module.endswith(".broadcast") else super().find_class(module, name)
        )


@pytest.fixture(autouse=True, scope="package")
def tasks_carry_their_code():
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        IsolatedWorker(io.BytesIO(pickled := original_dumps(serializer, task))).load()
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        yield


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the block size so every task processes many blocks."""
    monkeypatch.setattr(words, "BLOCK_BYTES", 2000)
