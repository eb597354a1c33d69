import pytest


@pytest.fixture(scope="session")
def samples(data_root) -> str:
    """Return the directory containing the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")
