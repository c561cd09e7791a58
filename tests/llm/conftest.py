import pytest

from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, setting):
    """Run a test twice: with default settings, and with broadcasting disabled to force shuffle joins."""
    if request.param == "shuffled":
        setting(MAX_BROADCAST_BYTES_KEY, "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
