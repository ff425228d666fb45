"""Fixtures for the shared Spark session and the sample table folders."""

import os

import pytest

from barlytics.session import get_session, get_local_settings

TEST_SETTINGS = {
    # Retry a failed task once, to mimic a cluster.
    "spark.master": "local[4, 2]",
    # Use a zone with daylight saving time to expose any accidental dependence on the session time zone.
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.driver.memory": "4g",
    # Tests run thousands of tiny jobs, which finish faster with only the JVM's C1 compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(get_local_settings(4) | TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
