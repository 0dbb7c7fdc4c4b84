"""Spark session settings that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

TIME_ZONE_KEY = "spark.sql.session.timeZone"
UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def build_session(
    name: str = "ledgergate", master: str | None = None, **settings
) -> SparkSession:
    """Build a UTC session with the Spark UI disabled. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={"spark.ui.enabled": False, **settings}
    )
    if master:
        builder = builder.master(master)
    return use_utc(builder.getOrCreate())


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which is assumed for dates, hours and naive timestamps."""
    spark.conf.set(TIME_ZONE_KEY, "UTC")
    return spark


def require_utc(spark: SparkSession) -> SparkSession:
    """Raise if the session is not in UTC, rather than change a setting that the caller relies on."""
    zone = spark.conf.get(TIME_ZONE_KEY)
    if zone not in UTC_NAMES:
        raise ValueError(
            f"{TIME_ZONE_KEY} is {zone}; set it to UTC, or call session.use_utc"
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def using_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like `using`, but without overriding settings that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    return using(spark, {key: settings[key] for key in unset_keys})
