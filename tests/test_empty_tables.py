"""Every batch job gives a defined, empty result on tables without rows. (Streams: see test_streams.)"""

import inspect

import pytest

from pulsegrid import catalog
from pulsegrid.operators.csvlines import NoCsvFiles
from pulsegrid.sources.tables import DECLARED

_STREAMS = ("stream_", "live_", "ingest_", "alert_feed_history")
JOBS = [n for n, f in vars(catalog).items()
        if inspect.isfunction(f) and f.__module__ == catalog.__name__ and not n.startswith(("_", *_STREAMS))]
ROWS = {"alert_summary": 1, "approx_location_count": 1}  # reports that always have a line
NEED_FILES = ["read_csv_folder", "export_published_json", "export_avg_temperature_json", "export_max_speed_json", "verify_published_tables"]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in DECLARED.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty, name):
    if name in NEED_FILES:
        with pytest.raises(NoCsvFiles):
            getattr(catalog, name)(spark, empty)
    else:
        assert getattr(catalog, name)(spark, empty).count() == ROWS.get(name, 0)
