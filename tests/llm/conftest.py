import pytest

from groundstop.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test twice: with broadcast lookups, and with every lookup forced over the broadcast threshold."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "LOOKUP_BYTES", -1)
