from pathlib import Path

import pytest


@pytest.fixture
def shuffled_mb(spark, configured):
    """Disable auto-broadcast joins and yield a callable returning the test's shuffle write in MB."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def get_shuffle_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            try:
                sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    baseline = get_shuffle_sizes()
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: sum(
            size for path, size in get_shuffle_sizes().items() if path not in baseline
        ) / 1e6
