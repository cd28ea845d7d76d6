"""Names in the catalog, read from sessions that did not publish them."""

from collections import Counter

import pytest
from edital.plans.build import build_models
from edital.plans.catalog import publish_names
from edital.session import new_folder
from edital.sources.notices import read_stored
from edital.sources.store import NoticeStore

DAY = "2025-06-30"


def bag(frame):
    return Counter(map(str, frame.collect()))


@pytest.fixture
def published(spark, odd):
    import datetime as dt

    store, marts = NoticeStore(spark, new_folder(spark, "test-store")), new_folder(spark, "test-marts")
    store.replace(read_stored(spark, odd + "/notice_raw.parquet"))
    build_models(spark, store.read(), marts, DAY)

    def publish():
        return publish_names(spark, store, marts, dt.date.fromisoformat(DAY), database="test_names")

    publish()
    return store, marts, publish


def test_a_lone_file_cannot_be_named(spark, odd):
    store = NoticeStore(spark, new_folder(spark, "test-store"))
    store.adopt(odd + "/notice_raw.parquet")
    with pytest.raises(ValueError, match="is a file"):
        store.name("default.lone_file")
