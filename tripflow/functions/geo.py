"""Geodesic distance on the WGS-84 ellipsoid as a DataFrame operator.

Vincenty's inverse formula (Survey Review 23, 1975) written as Spark
arithmetic.  Each iteration is its own projection with named columns, so the
expression tree stays linear in the number of iterations and the whole
computation runs inside whole-stage codegen.  Points on the equator and
coincident points are guarded; a pair whose longitude iteration has not
settled (near-antipodal points) gives null rather than a wrong distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

ITERATIONS = 4
CONVERGED = 1e-10  # radians of longitude change allowed in the last iteration

_TMP = "__geo_"


def _c(name: str) -> Column:
    return F.col(_TMP + name)


def _safe_div(num: Column, den: Column, when_zero: float = 0.0) -> Column:
    return F.when(den == 0, F.lit(when_zero)).otherwise(num / den)


def _iteration_stages() -> list[dict[str, str]]:
    """SQL text of one Vincenty iteration as three small stages.

    Each stage only refers to columns of the previous one, so no subterm is
    written twice and the generated code stays small.
    """
    f = repr(WGS84_F)
    t = _TMP
    su1, cu1, su2, cu2, big_l, lam = (f"`{t}{n}`" for n in ("sinU1", "cosU1", "sinU2", "cosU2", "L", "lam"))
    first = {
        "sinS": f"sqrt(pow({cu2} * sin({lam}), 2) + pow({cu1} * {su2} - {su1} * {cu2} * cos({lam}), 2))",
        "cosS": f"{su1} * {su2} + {cu1} * {cu2} * cos({lam})",
        "sinLam": f"sin({lam})",
    }
    sin_s, cos_s = f"`{t}sinS`", f"`{t}cosS`"
    second = {
        "sigma": f"atan2({sin_s}, {cos_s})",
        "sinA": f"CASE WHEN {sin_s} = 0 THEN 0D ELSE {cu1} * {cu2} * `{t}sinLam` / {sin_s} END",
    }
    sin_a = f"`{t}sinA`"
    cos2_a = f"(1D - {sin_a} * {sin_a})"
    third = {
        "cos2A": cos2_a,
        "cos2Sm": f"{cos_s} - CASE WHEN {cos2_a} = 0 THEN 0D ELSE 2D * {su1} * {su2} / {cos2_a} END",
        "C": f"{f} / 16D * {cos2_a} * (4D + {f} * (4D - 3D * {cos2_a}))",
    }
    c, c2sm, sigma = f"`{t}C`", f"`{t}cos2Sm`", f"`{t}sigma`"
    fourth = {
        "newLam": f"{big_l} + (1D - {c}) * {f} * {sin_a} * ({sigma} + {c} * {sin_s} * ({c2sm} + {c} * {cos_s} * (-1D + 2D * {c2sm} * {c2sm})))"
    }
    return [first, second, third, fourth]


def with_geodesic_km(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "km",
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Add column ``out``: kilometres between two points given in degrees.

    Null when any coordinate is null or the iteration did not converge.
    Checkpoint or persist the result before filtering on ``out``: a filter
    pushed down through the staged iterations would inline them and grow
    exponentially.
    """
    f = WGS84_F
    rad = math.pi / 180.0
    cols = df.columns
    fixed = ["L", "sinU1", "cosU1", "sinU2", "cosU2"]
    # Longitude difference normalised to [-180, 180) so lines across the
    # antimeridian take the short way.
    dlon = F.pmod(F.col(lon2) - F.col(lon1) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    u1 = F.atan(F.lit(1 - f) * F.tan(F.col(lat1) * F.lit(rad)))
    u2 = F.atan(F.lit(1 - f) * F.tan(F.col(lat2) * F.lit(rad)))
    staged = df.select(
        *cols,
        (dlon * F.lit(rad)).alias(_TMP + "L"),
        F.sin(u1).alias(_TMP + "sinU1"),
        F.cos(u1).alias(_TMP + "cosU1"),
        F.sin(u2).alias(_TMP + "sinU2"),
        F.cos(u2).alias(_TMP + "cosU2"),
        (dlon * F.lit(rad)).alias(_TMP + "lam"),
    )
    carried = [*cols, *[_TMP + n for n in fixed]]
    stages = _iteration_stages()
    for i in range(iterations + 1):
        kept = [*carried, _TMP + "lam"]
        for stage in stages:
            staged = staged.select(*kept, *[F.expr(text).alias(_TMP + name) for name, text in stage.items()])
            kept = kept + [_TMP + name for name in stage]
        last = i == iterations
        # The extra, last iteration keeps its terms; its change of lambda tells convergence.
        if last:
            staged = staged.select(
                *cols,
                *[_TMP + n for n in ("sinS", "cosS", "sigma", "cos2A", "cos2Sm")],
                F.abs(_c("newLam") - _c("lam")).alias(_TMP + "delta"),
            )
        else:
            staged = staged.select(*carried, _c("newLam").alias(_TMP + "lam"))
    usq = _c("cos2A") * F.lit((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
    big_a = F.lit(1.0) + usq / F.lit(16384.0) * (
        F.lit(4096.0) + usq * (F.lit(-768.0) + usq * (F.lit(320.0) - F.lit(175.0) * usq))
    )
    big_b = usq / F.lit(1024.0) * (F.lit(256.0) + usq * (F.lit(-128.0) + usq * (F.lit(74.0) - F.lit(47.0) * usq)))
    c2 = _c("cos2Sm")
    dsigma = big_b * _c("sinS") * (
        c2
        + big_b
        / F.lit(4.0)
        * (
            _c("cosS") * (F.lit(-1.0) + F.lit(2.0) * c2 * c2)
            - big_b / F.lit(6.0) * c2 * (F.lit(-3.0) + F.lit(4.0) * _c("sinS") * _c("sinS")) * (F.lit(-3.0) + F.lit(4.0) * c2 * c2)
        )
    )
    metres = F.lit(WGS84_B) * big_a * (_c("sigma") - dsigma)
    km = F.when(_c("sinS") == 0, F.lit(0.0)).otherwise(metres / F.lit(1000.0))
    any_null = F.col(lat1).isNull() | F.col(lon1).isNull() | F.col(lat2).isNull() | F.col(lon2).isNull()
    result = F.when(any_null | (_c("delta") > F.lit(CONVERGED)), F.lit(None).cast("double")).otherwise(km)
    return staged.select(*cols, result.alias(out))
