"""Check that jobs limit data movement when matches far outnumber input rows."""

import pytest

from placelink.files import StoragePath
from placelink.operators import skew
from placelink.plans import matching
from placelink.workspace import clone_session
from tests import made_up
from tests.helpers import row_multiset

SIZE = 200
N_MATCHES = SIZE**2


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic catalogues in which every name matches every other name."""
    names = [(n, f"Neustadt {n:03}") for n in range(SIZE)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowded"),
        dnb_meta=[(n, f"{n}-1", name) for n, name in names],
        dnb_name=[(n, n, name) for n, name in names],
        gaz_meta=[(n - 70, n, name) for n, name in names],
        gaz_name=[(n - 70, n, name) for n, name in names],
        gaz_ident_gnd=[(n, n, f"{n}-1") for n in range(SIZE) if n % 50],
    )


@pytest.fixture(scope="module")
def matched(session, crowded_dir):
    return matching.build_matched_store(session, crowded_dir, None, *matching.KINDS)


def test_stored_matches_use_under_three_bytes_each(spark, matched):
    total_bytes = sum(
        StoragePath(spark, path).size() for path in matched.paths_of("fuzzy_name")
    )
    assert total_bytes < 3 * N_MATCHES


def test_bloom_prefilter_stays_selective_when_keys_saturate_bitmap(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    filtered_rows = row_multiset(
        skew.bloom_prefilter(spark.range(100_000), spark.range(1000))
    )
    assert (
        all(filtered_rows[n,] == 1 for n in range(1000))
        and filtered_rows.total() < 1200
    )
