"""The whole chain over stored raw tables: publish messages, then fill tables from the topics alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import checkpoint_dir
from shopstream.sources import read_app_logs, read_change_entries
from shopstream.streaming import jobs, topics


def fill_tables(spark: SparkSession, log_topics: str, change_topics: str, root: str,
                max_files_per_trigger: int | None = None) -> None:
    """Run the job of every topic side by side over the messages not read so far, then stop."""
    running = [topics.topic_stream(spark, path, topic, root, max_files_per_trigger, available_now=True)
               for path, names in ((log_topics, topics.LOG_TOPICS), (change_topics, topics.CHANGE_TOPICS)) for topic in names]
    for query in running:
        query.awaitTermination()


def tables_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and publishing date, how many messages were published, rejected, stored and superseded
    when the device, event, order and user tables are filled from the published topics."""
    root = f"{checkpoint_dir(spark)}/topics-{uuid.uuid4().hex}"
    paths = jobs.scratch_paths(root)
    jobs.log_collector_batch(read_app_logs(spark, folder), 0, paths["archive"], paths["log_topics"], paths["log_rejects"])
    jobs.change_capture_batch(read_change_entries(spark, folder), 0, paths["change_topics"], any_update_to_user=False)
    fill_tables(spark, paths["log_topics"], paths["change_topics"], root)
    return topics.message_account(spark, paths["log_topics"], paths["change_topics"], root)
