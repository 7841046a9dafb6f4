"""Option building of the parallel database copy (no database needed)."""

from paylens.sources.jdbc import partitioned_read_options


def test_partitions_cover_the_id_range():
    opts = partitioned_read_options("employees", "employee_id", 10, 1000, 8)
    assert opts == {"dbtable": "employees", "partitionColumn": "employee_id",
                    "lowerBound": "10", "upperBound": "1001",
                    "numPartitions": "8"}


def test_small_range_uses_fewer_partitions():
    opts = partitioned_read_options("employees", "employee_id", 5, 7, 64)
    assert opts["numPartitions"] == "3"


def test_empty_table():
    opts = partitioned_read_options("employee_ratings", "rating_id", 0, 0, 64)
    assert opts["numPartitions"] == "1"
