"""What intermediate tables leave on disk."""

import time

from tillcast.session import SHUFFLE_CLEANUP_CONF, materialize


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    table = materialize(spark.range(1000).repartition(7).groupBy("id").count())
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting
