"""Jobs over tables that exist but hold no rows, as before a feed's first response."""

from __future__ import annotations

import pytest

from feedlens.plans import archive, ingest, service, trends
from feedlens.schemas import TABLES


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        ingest.incremental_poll_ingest,
        ingest.producer_outages,
        archive.log_archive,
        archive.field_drift,
        trends.author_reach,
        trends.common_subjects,
        trends.entity_associations,
        trends.relabel_history,
        trends.rising_posts,
    ],
)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_connected_stages_without_posts_append_nothing(spark, empty):
    assert service.run_connected_stages(spark, empty, days=2).count() == 0
