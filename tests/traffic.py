"""Measure a computation's I/O using the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import DataFrame, SparkSession

from trendloom.settings import BROADCAST_THRESHOLD_BYTES_KEY

NO_BROADCAST_CONF = {
    BROADCAST_THRESHOLD_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def measure_io_bytes(
    spark: SparkSession, scratch_dir: Path, build_df: Callable[[], DataFrame]
) -> int:
    """Return the total bytes shuffled, spilled and written while building and fully evaluating a DataFrame."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=scratch_dir))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        build_df().write.format("noop").mode("overwrite").save()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return sum(
        task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task_metrics["Disk Bytes Spilled"]
        + task_metrics["Output Metrics"]["Bytes Written"]
        for event in events
        if (task_metrics := event.get("Task Metrics"))
    )
