import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: each costs a Python task, and three still split related rows across partitions."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
