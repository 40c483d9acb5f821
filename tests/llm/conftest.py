import pytest

from bestiary.settings import SHUFFLE_PARTITIONS


@pytest.fixture(scope="session")
def spark(spark):
    """Create a session with fewer shuffle partitions, since these operators run many small Python tasks."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "3")
    return session
