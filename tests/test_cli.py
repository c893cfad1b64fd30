import pytest

from eventide.__main__ import resolve
from eventide.jobs import trips


def test_resolve_names_a_job():
    assert resolve("trips.commuter_routes") is trips.commuter_routes


@pytest.mark.parametrize("name", ["commuter_routes", "trips._trips", "trips.nothing_here"])
def test_resolve_rejects_bad_names(name):
    with pytest.raises(SystemExit):
        resolve(name)
