"""Fixtures for the corpus tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from runledger.llm.tokens import DEFAULT_TOKENIZER
from runledger.sources import scratch


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))


@pytest.fixture
def jvm_only(monkeypatch) -> Iterator[None]:
    """Fail the test if an intermediate plan runs Python on the executors or uses a Cartesian or nested loop join."""
    plans, write_table = [], scratch.write_table

    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", capture_plan_and_write)
    yield
    assert plans
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]
