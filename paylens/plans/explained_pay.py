"""The job that explains pay and stores the factors it found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.pay_factors import (explained_pay, fit_factors,
                                           pay_groups)
from paylens.plans.storage import write_table
from paylens.sources.tables import HRTables


def explain_pay(hr: HRTables, out: str) -> DataFrame:
    """Write ``pay_factors`` (one row per role, location and band) and return
    typical and expected pay per group."""
    groups = write_table(pay_groups(hr), f"{out}/pay_groups")
    factors = write_table(
        fit_factors(groups).withColumn("factor", F.exp("log_factor")),
        f"{out}/pay_factors")
    return explained_pay(groups, factors)
