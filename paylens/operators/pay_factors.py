"""Pay explained by role, location and experience band.

Expected pay is a role factor times a location factor times a band factor,
fitted by least squares on the logarithm of pay. Employees are first summed per
role, location and band. The equations for the bands, of which free text may hold
any number, are solved in place by Spark; what is left has one unknown per role
and location.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.roster import roster
from paylens.sources.tables import HRTables

GROUP = ["role_id", "location_id", "years_of_experience"]


def pay_groups(hr: HRTables) -> DataFrame:
    """Active employees with pay per role, location and band: how many, and the
    sum of the natural logarithms of their pay."""
    paid = roster(hr).where(F.col("active") & (F.col("current_comp_inr") > 0))
    return (paid.groupBy(*GROUP, "role_name", "location_name")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.sum(F.log(F.col("current_comp_inr").cast("double")))
                 .alias("log_pay")))


def _solve(sums: list, pairs: list) -> dict[tuple[str, int], float]:
    """Role and location terms from the sums of their equations. Terms that the
    equations leave open are chosen as small as possible."""
    terms = sorted((row.kind, row.id) for row in sums)
    place = {term: i for i, term in enumerate(terms)}
    matrix, right = np.zeros((len(terms), len(terms))), np.zeros(len(terms))
    size = np.zeros(len(terms))
    for row in sums:
        right[place[row.kind, row.id]] = row.log_pay
        size[place[row.kind, row.id]] = row.employees
    for row in pairs:
        matrix[place[row.kind, row.id],
               place[row.other_kind, row.other_id]] = row.employees
    scale = 1 / np.sqrt(size)
    solved = scale * np.linalg.lstsq(matrix * np.outer(scale, scale),
                                     right * scale, rcond=1e-12)[0]
    return dict(zip(terms, solved.tolist()))


def fit_factors(groups: DataFrame) -> DataFrame:
    """``kind`` (role, location or band), ``id`` of a role or location, ``band``
    label and ``log_factor``. ``groups`` are those of ``pay_groups``, stored: they
    are read several times."""
    spark = groups.sparkSession
    band = F.col("years_of_experience")
    bands = (groups.groupBy(band.alias("_band"))
             .agg(F.sum("employees").alias("_size"),
                  (F.sum("log_pay") / F.sum("employees")).alias("_mean")))
    centred = groups.join(bands, band.eqNullSafe(F.col("_band")))
    terms = F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
        for kind in ("role", "location")]))
    sums = (centred.select(
                "employees", (F.col("log_pay") - F.col("employees")
                              * F.col("_mean")).alias("log_pay"), terms)
            .groupBy("kind", "id")
            .agg(F.sum("log_pay").alias("log_pay"),
                 F.sum("employees").alias("employees")).collect())
    if not sums:
        return spark.createDataFrame(
            [], "kind string, id int, band string, log_factor double")
    # Employees that two terms share, less what the bands account for.
    together = (groups.select("employees", "role_id", "location_id", terms)
                .select("employees", F.col("kind").alias("other_kind"),
                        F.col("id").alias("other_id"), F.inline(F.array(*[
                            F.struct(F.lit(kind).alias("kind"),
                                     F.col(f"{kind}_id").alias("id"))
                            for kind in ("role", "location")])))
                .withColumn("employees", F.col("employees").cast("double")))
    in_band = (centred.select("_band", "_size", "employees", terms)
               .groupBy("_band", "_size", "kind", "id")
               .agg(F.sum("employees").alias("employees")))
    other = in_band.select(F.col("_band").alias("_other_band"),
                           F.col("kind").alias("other_kind"),
                           F.col("id").alias("other_id"),
                           F.col("employees").alias("others"))
    explained = (in_band.join(other, F.col("_band").eqNullSafe(
                     F.col("_other_band")))
                 .select((-F.col("employees") * F.col("others")
                          / F.col("_size")).alias("employees"),
                         "other_kind", "other_id", "kind", "id"))
    pairs = (together.unionByName(explained)
             .groupBy("kind", "id", "other_kind", "other_id")
             .agg(F.sum("employees").alias("employees")).collect())
    factors = spark.createDataFrame(
        [(kind, id_, None, value)
         for (kind, id_), value in _solve(sums, pairs).items()],
        "kind string, id int, band string, log_factor double")
    left = (with_terms(groups, factors)
            .groupBy(band.alias("band"))
            .agg((F.sum(F.col("log_pay") - F.col("employees")
                        * (F.col("log_role") + F.col("log_location")))
                  / F.sum("employees")).alias("log_factor")))
    return factors.unionByName(left.select(
        F.lit("band").alias("kind"), F.lit(None).cast("int").alias("id"),
        "band", "log_factor"))


def with_terms(groups: DataFrame, factors: DataFrame) -> DataFrame:
    """``groups`` with the terms of their role and location."""
    for kind in ("role", "location"):
        groups = groups.join(
            factors.where(F.col("kind") == kind)
            .select(F.col("id").alias(f"{kind}_id"),
                    F.col("log_factor").alias(f"log_{kind}")), f"{kind}_id")
    return groups


def explained_pay(groups: DataFrame, factors: DataFrame) -> DataFrame:
    """Typical (geometric mean) beside expected pay of every group, and their
    ratio: above 1 where pay is higher than role, location and band explain."""
    bands = factors.where("kind = 'band'").select(
        F.col("band"), F.col("log_factor").alias("log_band"))
    typical = F.col("log_pay") / F.col("employees")
    expected = F.col("log_role") + F.col("log_location") + F.col("log_band")
    return (with_terms(groups, factors)
            .join(bands, F.col("years_of_experience").eqNullSafe(
                F.col("band")))
            .select(*GROUP, "role_name", "location_name", "employees",
                    F.exp(typical).alias("typical_pay"),
                    F.exp(expected).alias("expected_pay"),
                    F.exp(typical - expected).alias("pay_ratio")))
