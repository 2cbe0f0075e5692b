"""Count the rows that Spark's tasks read from storage."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_input_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run `action` with Spark event logging to `log_dir` and return the total rows read by its tasks."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / log_name).open(encoding="utf-8") as log_file:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
