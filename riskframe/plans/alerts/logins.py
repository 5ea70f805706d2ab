"""Jobs that detect attacks in login events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskframe.functions.times import HOUR, period_start
from riskframe.operators.relational import project
from riskframe.operators.timeline import with_previous_event
from riskframe.plans.features.signals import login_failed, login_succeeded
from riskframe.schemas import LOGIN_EVENTS
from riskframe.sources.tables import read_table


def credential_stuffing_addresses(
    spark: SparkSession, data_dir: str, *, min_users: int = 5
) -> DataFrame:
    """Find IP addresses with failed logins on many accounts in a clock hour, and count the accounts they accessed."""
    group_keys = ["ip_address", "hour_epoch"]
    return (
        read_table(spark, data_dir, LOGIN_EVENTS)
        .withColumn("hour_epoch", period_start("login_epoch", HOUR))
        .dropna(subset=[*group_keys, "user_id"])
        .groupBy(*group_keys, "user_id")
        .agg(
            count("*").alias("attempts"),
            count_if(login_failed()).alias("failures"),
            count_if(login_succeeded()).alias("successes"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("attempts").alias("n_attempts"),
            F.sum("failures").alias("n_failed"),
            count_if(col("failures") > 0).alias("users_failed"),
            count_if(col("successes") > 0).alias("users_entered"),
        )
        .filter(col("users_failed") >= min_users)
    )


def login_country_hops(
    spark: SparkSession, data_dir: str, *, within: int = HOUR
) -> DataFrame:
    """Find a user's consecutive successful logins from different countries, at most ``within`` seconds apart."""
    successful_logins = read_table(spark, data_dir, LOGIN_EVENTS).filter(
        login_succeeded() & col("ip_address").isNotNull()
    )
    login_pairs = with_previous_event(
        successful_logins, "user_id", "login_epoch", "ip_country", within
    )
    output_columns = {
        "user_id": "user_id",
        "from_epoch": "previous.login_epoch",
        "from_country": "previous.ip_country",
        "to_epoch": "login_epoch",
        "to_country": "ip_country",
    }
    return project(login_pairs, output_columns).filter(
        col("from_country") != col("to_country")
    )
