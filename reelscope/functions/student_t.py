"""Student's t distribution in Spark SQL expressions (no Python at run time).

Spark has no t distribution.  The two-sided p-value and the quantile are
built here from built-in SQL expressions, so they run in the JVM:

* ``ln Gamma`` -- the Lanczos approximation (g = 7, nine terms);
* the regularized incomplete beta function ``I_x(a, b)`` -- its continued
  fraction evaluated by the modified Lentz method, unrolled as an
  ``aggregate`` over a fixed number of steps;
* the quantile -- Newton steps on the upper tail from a Cornish-Fisher
  start (exact closed forms for one and two degrees of freedom).

Every stage is SQL text over named columns and is added as columns of its
own before later stages use it several times, so expressions stay small and
cheap to build.  The functions add columns to a DataFrame of per-group
statistics (one row per fitted line); inputs are given by column name.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lanczos approximation coefficients for g = 7, n = 9.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = [
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
]
# Steps of the continued fraction: at most 57 are needed to reach double
# precision for 1 to 1e6 degrees of freedom, so this leaves a wide margin.
CONTINUED_FRACTION_STEPS = 128
# Newton steps from the Cornish-Fisher start: the start is within 1% for
# three or more degrees of freedom and each step squares the relative error,
# so three steps reach double precision.
NEWTON_STEPS = 3
_NEG_INF = "CAST('-Infinity' AS DOUBLE)"


def _c(name: str) -> str:
    return f"`{name}`"


def _d(value: float) -> str:
    return f"CAST({value!r} AS DOUBLE)"


def log_gamma_sql(x: str) -> str:
    """SQL for ln Gamma(x) with x >= 0.5 (NULL below); ``x`` is SQL text."""
    z = f"(CASE WHEN ({x}) >= 0.5D THEN ({x}) - 1.0D END)"
    series = " + ".join([_d(LANCZOS_COEFFICIENTS[0])]
                        + [f"{_d(c)} / ({z} + {i}.0D)" for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1)])
    t = f"({z} + {_d(LANCZOS_G + 0.5)})"
    return f"({_d(0.5 * math.log(2 * math.pi))} + ({z} + 0.5D) * ln({t}) - {t} + ln({series}))"


def _t_beta_parts(prefix: str, t: str, nu: str) -> dict[str, str]:
    """SQL of the inputs of I_x(nu/2, 1/2) with x = nu / (nu + t^2), as named parts."""
    t2 = f"({_c(t)} * {_c(t)})"
    valid = f"({t2} IS NOT NULL AND {_c(nu)} IS NOT NULL AND NOT isnan({t2}))"
    # ln x = -ln(1 + t^2/nu) and ln(1 - x) = ln(t^2) - ln(nu + t^2).
    lx = f"(CASE WHEN {valid} THEN -log1p({t2} / {_c(nu)}) END)"
    l1x = f"(CASE WHEN {valid} THEN CASE WHEN {t2} = 0 THEN {_NEG_INF} ELSE ln({t2}) - ln({_c(nu)} + {t2}) END END)"
    a, b = f"({_c(nu)} / 2.0D)", "0.5D"
    x = f"exp({lx})"
    direct = f"({x} < ({a} + 1.0D) / ({a} + {b} + 2.0D))"
    return {
        prefix + "valid": valid,
        prefix + "direct": direct,
        prefix + "a": a,
        prefix + "b": b,
        prefix + "aa": f"CASE WHEN {direct} THEN {a} ELSE {b} END",
        prefix + "bb": f"CASE WHEN {direct} THEN {b} ELSE {a} END",
        prefix + "xx": f"CASE WHEN {direct} THEN {x} ELSE exp({l1x}) END",
        prefix + "front": (f"exp({log_gamma_sql(f'{a} + {b}')} - {log_gamma_sql(a)} - {log_gamma_sql(b)}"
                           f" + {a} * {lx} + {b} * {l1x})"),
        prefix + "edge": f"CASE WHEN {l1x} = {_NEG_INF} THEN 1.0D WHEN {lx} = {_NEG_INF} THEN 0.0D END",
    }


def _continued_fraction_sql(prefix: str, steps: int = CONTINUED_FRACTION_STEPS) -> str:
    """SQL of the Lentz evaluation over the parts ``aa``, ``bb``, ``xx``.

    The 2 * ``steps`` partial numerators are computed once into an array,
    then folded; each fold step only updates (c, d, h) from one coefficient.
    """
    a, b, x = _c(prefix + "aa"), _c(prefix + "bb"), _c(prefix + "xx")
    m = "CAST((k + 1) DIV 2 AS DOUBLE)"
    even = f"({m} * ({b} - {m}) * {x} / (({a} - 1.0D + 2.0D * {m}) * ({a} + 2.0D * {m})))"
    odd = f"(-({a} + {m}) * ({a} + {b} + {m}) * {x} / (({a} + 2.0D * {m}) * ({a} + 1.0D + 2.0D * {m})))"
    numerators = f"transform(sequence(1, {2 * steps}), k -> CASE WHEN k % 2 = 1 THEN {even} ELSE {odd} END)"
    d0 = f"try_divide(1.0D, 1.0D - ({a} + {b}) * {x} / ({a} + 1.0D))"
    d = "try_divide(1.0D, 1.0D + e * acc.d)"
    c = "(1.0D + try_divide(e, acc.c))"
    return (f"aggregate({numerators}, named_struct('c', 1.0D, 'd', {d0}, 'h', {d0}), "
            f"(acc, e) -> named_struct('c', {c}, 'd', {d}, 'h', acc.h * {d} * {c})).h")


def _beta_value_sql(prefix: str) -> str:
    """SQL of I_x(a, b) from the parts and the continued fraction ``cf``."""
    p = {k: _c(prefix + k) for k in ("direct", "front", "cf", "a", "b", "edge")}
    value = (f"CASE WHEN {p['direct']} THEN {p['front']} * {p['cf']} / {p['a']} "
             f"ELSE 1.0D - {p['front']} * {p['cf']} / {p['b']} END")
    return f"coalesce({p['edge']}, least(greatest({value}, 0.0D), 1.0D))"


def _exprs(parts: dict[str, str]) -> dict:
    return {name: F.expr(sql) for name, sql in parts.items()}


def _temporaries(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def with_two_sided_p(df: DataFrame, t: str, dof: str, out: str) -> DataFrame:
    """Add ``out`` = P(|T| >= |t|) under Student's t with ``dof`` > 0 degrees of freedom."""
    return with_two_sided_ps(df, {out: t}, dof)


def with_two_sided_ps(df: DataFrame, tests: dict[str, str], dof: str) -> DataFrame:
    """Add a two-sided p-value per entry of ``tests`` (output name -> t column).

    All share ``dof``; NULL t or dof <= 0 gives NULL.  Four projections
    whatever the number of tests.
    """
    prefix = "_" + "_".join(tests) + "_p_"
    nu = prefix + "nu"
    df = df.withColumn(nu, F.expr(f"CASE WHEN {_c(dof)} > 0 THEN CAST({_c(dof)} AS DOUBLE) END"))
    parts, fractions, results = {}, {}, {}
    for i, (out, t) in enumerate(tests.items()):
        step = f"{prefix}{i}_"
        parts.update(_t_beta_parts(step, t, nu))
        fractions[step + "cf"] = _continued_fraction_sql(step)
        results[out] = f"CASE WHEN {_c(step + 'valid')} THEN {_beta_value_sql(step)} END"
    df = df.withColumns(_exprs(parts)).withColumns(_exprs(fractions)).withColumns(_exprs(results))
    return df.drop(*_temporaries(df, prefix))


def with_quantile(df: DataFrame, prob: float, dof: str, out: str, steps: int = NEWTON_STEPS) -> DataFrame:
    """Add ``out``, the ``prob`` quantile (0.5 < prob < 1) of Student's t with ``dof`` degrees of freedom."""
    if not 0.5 < prob < 1:
        raise ValueError("prob must lie strictly between 0.5 and 1")
    z = NormalDist().inv_cdf(prob)
    prefix = f"_{out}_q_"
    nu, t = prefix + "nu", prefix + "t"
    df = df.withColumn(nu, F.expr(f"CASE WHEN {_c(dof)} > 0 THEN CAST({_c(dof)} AS DOUBLE) END"))
    n = _c(nu)
    # Cornish-Fisher expansion around the normal quantile.
    expansion = (f"({_d(z)} + {_d(z ** 3 + z)} / (4.0D * {n}) + {_d(5 * z ** 5 + 16 * z ** 3 + 3 * z)} / (96.0D * {n} * {n})"
                 f" + {_d(3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z)} / (384.0D * {n} * {n} * {n}))")
    cauchy = math.tan(math.pi * (prob - 0.5))
    two = (2 * prob - 1) / math.sqrt(2 * prob * (1 - prob))
    start = (f"CASE WHEN {n} IS NULL THEN NULL WHEN {n} = 1 THEN {_d(cauchy)} WHEN {n} = 2 THEN {_d(two)} "
             f"ELSE greatest({expansion}, {_d(z)}) END")
    df = df.withColumn(t, F.expr(start))
    tc = _c(t)
    log_density = (f"({log_gamma_sql(f'({n} + 1.0D) / 2.0D')} - {log_gamma_sql(f'{n} / 2.0D')}"
                   f" - ln({n} * {_d(math.pi)}) / 2.0D - ({n} + 1.0D) / 2.0D * log1p({tc} * {tc} / {n}))")
    for k in range(steps):
        step = f"{prefix}{k}_"
        moved = f"({tc} + ({_beta_value_sql(step)} / 2.0D - {_d(1.0 - prob)}) / exp({log_density}))"
        nxt = f"CASE WHEN {n} IS NULL THEN NULL WHEN {moved} > 0 THEN {moved} ELSE {tc} / 2.0D END"
        df = (df.withColumns(_exprs(_t_beta_parts(step, t, nu)))
              .withColumn(step + "cf", F.expr(_continued_fraction_sql(step)))
              .withColumn(t, F.expr(nxt)))
    df = df.withColumn(out, F.col(t))
    return df.drop(*_temporaries(df, prefix))
