"""Who could read what, and when: table reads held against the grants of their time.

A grant holds from its event to the next event of the same principal, table and
privilege, and a group membership likewise.  Reads and events form one timeline
per principal and table, so a read finds the last event before it without being
paired with the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.time import utc_day
from creditlake.operators.governance import PUBLIC, membership_events, privilege_events

READ_ACTION = "getTable"


def _moment() -> Column:
    return F.struct("timestamp", "event_id")


def _held_then(asked: DataFrame, candidates: DataFrame, events: DataFrame, keys: list[str], holds: str) -> DataFrame:
    """Rows of ``asked`` for which ``holds`` is true in the newest event of the same ``keys`` before them.

    What holds is carried from day to day, so that a key with very many rows is
    spread over tasks.  ``candidates`` has the keys and times of at least the rows of
    ``asked``; days are taken from it, which spares working out ``asked`` twice.
    """
    day = utc_day("timestamp").alias("day")
    closing = events.groupBy(*keys, day).agg(F.max_by(holds, _moment()).alias("closing"))
    days = closing.unionByName(candidates.select(*keys, day).distinct(), allowMissingColumns=True).groupBy(*keys, "day").agg(
        F.max("closing").alias("closing"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Without a time, these come first in their day.
    openings = days.select(*keys, "day", F.last("closing", ignorenulls=True).over(earlier).alias(holds)).filter(holds)
    line = asked.select("*", day).unionByName(events.select(*keys, "timestamp", "event_id", holds, day), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "day").orderBy("timestamp", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.last(holds, ignorenulls=True).over(so_far)
    return line.unionByName(openings, allowMissingColumns=True).withColumn("held", newest).filter(
        F.col(holds).isNull() & F.col("held")).select(*asked.columns)


def table_reads(audit: DataFrame) -> DataFrame:
    """Successful reads with a user and a table."""
    return audit.filter((F.col("action_name") == READ_ACTION) & (F.col("response_status") == 200)).filter(
        F.col("user_email").isNotNull() & F.col("object_name").isNotNull()
    ).select("event_id", "timestamp", "user_email", "object_name")


def reads_without_grant(audit: DataFrame, privilege: str = "SELECT") -> DataFrame:
    """(event_id, timestamp, user_email, object_name) of reads whose user did not hold ``privilege`` at that moment.

    Own grants, those of the groups a user belonged to then, and PUBLIC's count.
    """
    reads = table_reads(audit)
    grants = privilege_events(audit).filter(F.col("privilege") == privilege)
    members = membership_events(audit).withColumnsRenamed({"group_name": "principal", "member": "user_email"})
    always = reads.select("*", F.explode(F.array("user_email", F.lit(PUBLIC))).alias("principal"))
    grouped = reads.join(members.select("user_email", "principal").distinct(), "user_email")
    belonged = _held_then(grouped, grouped, members, ["principal", "user_email"], "is_member")
    excused = _held_then(
        always.unionByName(belonged), always.unionByName(grouped), grants, ["principal", "object_name"], "is_grant")
    return reads.join(excused.select("timestamp", "event_id"), ["timestamp", "event_id"], "left_anti").select(*reads.columns)
