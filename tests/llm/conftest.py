import pytest

from reelgate.session import override_conf


@pytest.fixture(scope="package", autouse=True)
def small_shuffles(spark):
    """Use few shuffle partitions and disable coalescing, since a single partition would hide row order dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, conf):
        yield
