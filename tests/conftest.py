from functools import partial

import pytest

from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import FEED_SCHEMAS
from fleetvitals.store.layout import Store
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a feed name or schema, and rows."""
    return partial(support.frame, spark)


@pytest.fixture
def landing(spark, tmp_path):
    """Create a landing directory in which every feed exists and is empty."""
    for feed in FEED_SCHEMAS:
        support.land(tmp_path / "feeds", feed, [])
    return tmp_path / "feeds"


@pytest.fixture
def feeds(spark, landing):
    return Feeds(spark, str(landing))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
