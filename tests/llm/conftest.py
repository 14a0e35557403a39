import pytest

from tests.llm.corpus import make_edge_case_rows, read_rows


@pytest.fixture(params=["stored and odd", "empty"])
def rows(request: pytest.FixtureRequest, small_data: str) -> list[tuple]:
    """Return ``(doc_id, text)`` rows that every document operator must handle."""
    if request.param == "empty":
        return []
    return read_rows(small_data, "documents", "doc_id", "text") + make_edge_case_rows()
