import pytest

from tests.support import data_folder


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to the smallest dataset with enough toxic documents for model evaluation."""
    return data_folder("sf0.1")
