"""Detection of sender rings connected by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskframe.operators.graph import connected_components
from riskframe.operators.relational import join_aggregate, project, union_by_name
from riskframe.plans.features.signals import login_succeeded
from riskframe.schemas import LOGIN_EVENTS, TRANSFERS
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_raw


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group senders into rings: connected components over the devices used for transfers or successful logins."""
    logins = read_raw(spark, data_dir, LOGIN_EVENTS).filter(login_succeeded())
    return find_device_rings(
        union_by_name([read_raw(spark, data_dir, TRANSFERS), logins])
    )


def find_device_rings(events: DataFrame) -> DataFrame:
    """Return ``(user_id, ring_id, n_users, n_devices)`` for rings of two or more users.

    ``ring_id`` is the ring's minimum user ID. Each device's users are linked to its owner, defined as its
    minimum user ID, instead of pairwise. This gives the same components with one edge per user-device pair,
    and counts every device in exactly one ring.
    """
    user_devices = materialize(
        events.select("user_id", "device_id").dropna().distinct()
    )
    device_owners = user_devices.groupBy("device_id").agg(
        F.min("user_id").alias("owner")
    )
    edges = project(
        join_aggregate(user_devices, device_owners, "device_id"),
        {"a": "user_id", "b": "owner"},
    )
    members = project(
        connected_components(edges), {"user_id": "node", "ring_id": "component"}
    )

    device_counts = device_owners.groupBy(col("owner").alias("user_id")).count()
    ring_stats = members.join(device_counts, "user_id", "left").groupBy("ring_id")
    ring_stats = ring_stats.agg(
        count("*").alias("n_users"), F.sum("count").alias("n_devices")
    )
    return join_aggregate(members, ring_stats, "ring_id").select(
        "user_id", "ring_id", "n_users", "n_devices"
    )
