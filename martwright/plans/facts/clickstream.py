"""Session fact table built from web clickstream events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from martwright.functions.calendar import seconds_between
from martwright.operators.facts import sessionize_events
from martwright.plans.job import job
from martwright.sources.tables import Sources


@job(
    """user_id bigint, session_no bigint, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint,
    purchase_count bigint, entry_type string, exit_type string, seconds_to_purchase bigint""",
    key="user_id, session_no",
)
def clickstream_session_fact(
    spark: SparkSession, source_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than ``gap_minutes`` of inactivity.

    Returns one row per session, with its entry and exit event types and time to first purchase.
    """
    events = Sources(spark, source_dir).read("events").dropna(subset=["user_id", "ts"])
    event = struct("ts", "event_id", "event_type")
    purchased_at = expr("IF(event_type = 'purchase', ts, NULL)")
    sessions = sessionize_events(
        events, "user_id", "ts", timedelta(minutes=gap_minutes)
    ).groupBy("user_id", "session_no")
    return sessions.agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("event_count"),
        count(purchased_at).alias("purchase_count"),
        F.min(event)["event_type"].alias("entry_type"),
        F.max(event)["event_type"].alias("exit_type"),
        seconds_between(F.min("ts"), F.min(purchased_at)).alias("seconds_to_purchase"),
    )
