"""SGP4 propagation of catalog records over a UTC grid, as Spark column expressions.

The model is the revised SGP4 of Vallado, Crawford, Hujsak and Kelso, *Revisiting Spacetrack
Report #3* (AIAA 2006-6753), with WGS-72 constants; output is in the TEME frame, km and km/s.

Plan shape: the per-record initialisation is a handful of projections over the catalog (one row
per record); the catalog is then spread over ``partitions`` tasks and expanded with
``explode(sequence(...))`` to one row per record and grid instant, and the per-sample equations
run as a chain of projections, all JVM-side inside generated code. Kepler's equation is solved
with the model's ten guarded Newton steps, unrolled.

Every step is its own projection, and samples are dropped with a generator that emits zero or one
row rather than with a filter: a filter would be pushed down through the whole chain and have
every column's definition substituted into it, which grows without bound. The chain is cut with
:func:`closepass.operators.deepspace.compiled`, so that Java compiles all of it.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.config import shared_dir
from closepass.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from closepass.operators import deepspace
from closepass.operators.coverage import DEFAULT_DAYS, DEFAULT_GRID_START, DEFAULT_STEP_MINUTES, grid_size
from closepass.operators.deepspace import compiled
from closepass.operators.states import EARTH_RADIUS_KM, STATE_COLUMNS
from closepass.operators.tle import elements

# WGS-72 constants, as the model's default gravity set.
MU = 398600.8
RADIUS_EARTH_KM = 6378.135
XKE = 60.0 / math.sqrt(RADIUS_EARTH_KM ** 3 / MU)
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597
J3OJ2 = J3 / J2
TWO_PI = 2.0 * math.pi
X2O3 = 2.0 / 3.0
DEEP_SPACE_PERIOD_MIN = 225.0
VKMPERSEC = RADIUS_EARTH_KM * XKE / 60.0
# Julian date of the Unix epoch, and of the model's time origin (1949 December 31 00:00 UT).
JD_UNIX = 2440587.5
JD_1950 = 2433281.5

C = F.col
L = F.lit


def _add(df: DataFrame, **cols: Column) -> DataFrame:
    """One projection step: keep every column and add (or replace) the given ones."""
    return df.withColumns(cols)


def _div(a: Column, b: Column) -> Column:
    # Null instead of an error on a zero divisor; a null state is dropped as not finite.
    return F.try_divide(a, b)


def _fmod(a: Column, b: float) -> Column:
    """C ``fmod``: remainder with the sign of the dividend."""
    return a - F.when(a >= 0, F.floor(a / L(b))).otherwise(F.ceil(a / L(b))) * L(b)


def mean_elements(el: DataFrame) -> DataFrame:
    """Model inputs in model units from decoded elements: radians, radians per minute, days
    since 1950."""
    deg = math.pi / 180.0
    return _add(
        el,
        no_kozai=C("mean_motion_rev_day") * L(TWO_PI / 1440.0),
        ecco=C("eccentricity"),
        inclo=C("inclination_deg") * L(deg),
        nodeo=C("raan_deg") * L(deg),
        argpo=C("arg_perigee_deg") * L(deg),
        mo=C("mean_anomaly_deg") * L(deg),
        epoch_1950=C("epoch_us") / L(float(MICROS_PER_DAY)) + L(JD_UNIX - JD_1950),
    )


def initialise(el: DataFrame) -> DataFrame:
    """Per-record constants of the model (``sgp4init``), one row per catalog record.

    ``deep`` marks records whose recovered period is 225 minutes or more; they also need the lunar-solar
    and resonance constants of :mod:`closepass.operators.deepspace`. Sub-terms used once are written
    inline; a term read by several later ones is its own column.
    """
    one = L(1.0)
    d = mean_elements(el)
    d = _add(d, cosio=F.cos(C("inclo")), sinio=F.sin(C("inclo")), eccsq=C("ecco") * C("ecco"),
             omeosq=one - C("ecco") * C("ecco"),
             ak=F.pow(_div(L(XKE), C("no_kozai")), L(X2O3)))
    cosio2 = C("cosio") * C("cosio")
    d = _add(d, cosio2=cosio2,
             d1=L(0.75 * J2) * (L(3.0) * cosio2 - one) / (F.sqrt(C("omeosq")) * C("omeosq")))
    del1 = C("d1") / (C("ak") * C("ak"))
    adel = C("ak") * (one - del1 * del1 - del1 * (L(1.0 / 3.0) + L(134.0) * del1 * del1 / L(81.0)))
    d = _add(d, no=C("no_kozai") / (one + C("d1") / (adel * adel)))
    con42 = one - L(5.0) * C("cosio2")
    d = _add(d, ao=F.pow(L(XKE) / C("no"), L(X2O3)), rteosq=F.sqrt(C("omeosq")), con42=con42,
             con41=-con42 - C("cosio2") - C("cosio2"), x1mth2=one - C("cosio2"),
             cosio4=C("cosio2") * C("cosio2"), deep=F.coalesce((L(TWO_PI) / C("no")) >= L(DEEP_SPACE_PERIOD_MIN), L(True)))
    rp = C("ao") * (one - C("ecco"))
    perige = (rp - one) * L(RADIUS_EARTH_KM)
    ss = 78.0 / RADIUS_EARTH_KM + 1.0
    qzms2t = ((120.0 - 78.0) / RADIUS_EARTH_KM) ** 4
    sfour_km = F.when(perige < 98.0, L(20.0)).otherwise(perige - L(78.0))
    po = C("ao") * C("omeosq")
    d = _add(d, pinvsq=one / (po * po),
             isimp=(rp < L(220.0 / RADIUS_EARTH_KM + 1.0)) | C("deep"),
             sfour=F.when(perige < 156.0, sfour_km / L(RADIUS_EARTH_KM) + one).otherwise(L(ss)),
             qzms24=F.when(perige < 156.0, F.pow((L(120.0) - sfour_km) / L(RADIUS_EARTH_KM), L(4.0)))
             .otherwise(L(qzms2t)))
    d = _add(d, tsi=_div(one, C("ao") - C("sfour")))
    eta = C("ao") * C("ecco") * C("tsi")
    d = _add(d, eta=eta, etasq=eta * eta, eeta=C("ecco") * eta, psisq=F.abs(one - eta * eta),
             coef=C("qzms24") * F.pow(C("tsi"), L(4.0)))
    d = _add(d, coef1=_div(C("coef"), F.pow(C("psisq"), L(3.5))))
    temp1 = L(1.5 * J2) * C("pinvsq") * C("no")
    d = _add(d,
             cc2=C("coef1") * C("no") * (
                 C("ao") * (one + L(1.5) * C("etasq") + C("eeta") * (L(4.0) + C("etasq")))
                 + L(0.375 * J2) * C("tsi") / C("psisq") * C("con41")
                 * (L(8.0) + L(3.0) * C("etasq") * (L(8.0) + C("etasq")))),
             cc3=F.when(C("ecco") > 1.0e-4,
                        _div(L(-2.0) * C("coef") * C("tsi") * L(J3OJ2) * C("no") * C("sinio"), C("ecco")))
             .otherwise(L(0.0)),
             cc4=L(2.0) * C("no") * C("coef1") * C("ao") * C("omeosq") * (
                 C("eta") * (L(2.0) + L(0.5) * C("etasq")) + C("ecco") * (L(0.5) + L(2.0) * C("etasq"))
                 - L(J2) * C("tsi") / (C("ao") * C("psisq")) * (
                     L(-3.0) * C("con41") * (one - L(2.0) * C("eeta") + C("etasq") * (L(1.5) - L(0.5) * C("eeta")))
                     + L(0.75) * C("x1mth2") * (L(2.0) * C("etasq") - C("eeta") * (one + C("etasq")))
                     * F.cos(L(2.0) * C("argpo")))),
             cc5=L(2.0) * C("coef1") * C("ao") * C("omeosq") * (
                 one + L(2.75) * (C("etasq") + C("eeta")) + C("eeta") * C("etasq")),
             temp1=temp1,
             temp2=L(0.5) * temp1 * L(J2) * C("pinvsq"),
             temp3=L(-0.46875 * J4) * C("pinvsq") * C("pinvsq") * C("no"))
    xhdot1 = -C("temp1") * C("cosio")
    cc1 = C("bstar") * C("cc2")
    d = _add(d,
             cc1=cc1,
             mdot=C("no") + L(0.5) * C("temp1") * C("rteosq") * C("con41")
             + L(0.0625) * C("temp2") * C("rteosq") * (L(13.0) - L(78.0) * C("cosio2") + L(137.0) * C("cosio4")),
             argpdot=L(-0.5) * C("temp1") * C("con42")
             + L(0.0625) * C("temp2") * (L(7.0) - L(114.0) * C("cosio2") + L(395.0) * C("cosio4"))
             + C("temp3") * (L(3.0) - L(36.0) * C("cosio2") + L(49.0) * C("cosio4")),
             nodedot=xhdot1 + (L(0.5) * C("temp2") * (L(4.0) - L(19.0) * C("cosio2"))
                               + L(2.0) * C("temp3") * (L(3.0) - L(7.0) * C("cosio2"))) * C("cosio"),
             omgcof=C("bstar") * C("cc3") * F.cos(C("argpo")),
             xmcof=F.when(C("ecco") > 1.0e-4, _div(L(-X2O3) * C("coef") * C("bstar"), C("eeta"))).otherwise(L(0.0)),
             nodecf=L(3.5) * C("omeosq") * xhdot1 * cc1,
             t2cof=L(1.5) * cc1,
             xlcof=L(-0.25 * J3OJ2) * C("sinio") * (L(3.0) + L(5.0) * C("cosio"))
             / F.when(F.abs(C("cosio") + one) > 1.5e-12, one + C("cosio")).otherwise(L(1.5e-12)),
             aycof=L(-0.5 * J3OJ2) * C("sinio"),
             delmo=F.pow(one + C("eta") * F.cos(C("mo")), L(3.0)),
             sinmao=F.sin(C("mo")),
             x7thm1=L(7.0) * C("cosio2") - one)
    cc1sq = C("cc1") * C("cc1")
    d2 = L(4.0) * C("ao") * C("tsi") * cc1sq
    d = _add(d, cc1sq=cc1sq, d2=d2, d3tmp=d2 * C("tsi") * C("cc1") / L(3.0))
    d3 = (L(17.0) * C("ao") + C("sfour")) * C("d3tmp")
    d4 = L(0.5) * C("d3tmp") * C("ao") * C("tsi") * (L(221.0) * C("ao") + L(31.0) * C("sfour")) * C("cc1")
    d = _add(d, d3=d3, d4=d4, t3cof=C("d2") + L(2.0) * C("cc1sq"))
    return _add(d, t4cof=L(0.25) * (L(3.0) * C("d3") + C("cc1") * (L(12.0) * C("d2") + L(10.0) * C("cc1sq"))),
             t5cof=L(0.2) * (L(3.0) * C("d4") + L(12.0) * C("cc1") * C("d3") + L(6.0) * C("d2") * C("d2")
                             + L(15.0) * C("cc1sq") * (L(2.0) * C("d2") + C("cc1sq"))))


# Per-record columns that the per-sample chain and the deep-space constants read.
INIT_COLUMNS = [
    "no", "ecco", "inclo", "nodeo", "argpo", "mo", "bstar", "isimp", "deep", "mdot", "argpdot", "nodedot",
    "nodecf", "cc1", "cc4", "cc5", "t2cof", "omgcof", "eta", "xmcof", "delmo", "d2", "d3", "d4", "sinmao",
    "t3cof", "t4cof", "t5cof", "aycof", "xlcof", "con41", "x1mth2", "x7thm1", "sinio", "cosio",
    "eccsq", "epoch_1950",
]


def propagate_samples(d: DataFrame, deep: bool) -> DataFrame:
    """The per-sample model (``sgp4``) on rows carrying the per-record constants and ``t``, the
    time since the element epoch in minutes. ``deep`` says whether the rows are deep-space
    records (all of them) or near-Earth ones. Adds x_km ... vz_km_s and ``error`` (0 when the
    sample is good; 1 eccentricity out of range, 2 mean motion not positive, 3 perturbed
    eccentricity out of range, 4 semi-latus rectum negative, 6 orbit decayed)."""
    one = L(1.0)
    t = C("t")
    # Deep-space records never have the higher drag terms, so their columns need not be carried.
    simple = L(True) if deep else C("isimp")
    t2 = t * t
    xmdf = C("mo") + C("mdot") * t
    delomg = C("omgcof") * t
    delm = C("xmcof") * (F.pow(one + C("eta") * F.cos(xmdf), L(3.0)) - C("delmo"))
    d = _add(d, xmdf=xmdf, argpdf=C("argpo") + C("argpdot") * t, nodem=C("nodeo") + C("nodedot") * t
             + C("nodecf") * t2, dcorr=F.when(simple, L(0.0)).otherwise(delomg + delm))
    mm = C("xmdf") + C("dcorr")
    t3 = t2 * t
    t4 = t3 * t
    d = _add(d, mm=mm, argpm=C("argpdf") - C("dcorr"),
             tempa=one - C("cc1") * t - F.when(simple, L(0.0)).otherwise(
                 C("d2") * t2 + C("d3") * t3 + C("d4") * t4),
             tempe=C("bstar") * C("cc4") * t + F.when(simple, L(0.0)).otherwise(
                 C("bstar") * C("cc5") * (F.sin(mm) - C("sinmao"))),
             templ=C("t2cof") * t2 + F.when(simple, L(0.0)).otherwise(
                 C("t3cof") * t3 + t4 * (C("t4cof") + t * C("t5cof"))),
             nm=C("no"), em=C("ecco"), inclm=C("inclo"))
    d = compiled(d)
    if deep:
        d = compiled(deepspace.secular(d))
    am = F.pow(_div(L(XKE), C("nm")), L(X2O3)) * C("tempa") * C("tempa")
    d = _add(d, err2=F.coalesce(C("nm") <= 0.0, L(True)), am=am, em=C("em") - C("tempe"), mm=C("mm") + C("no") * C("templ"))
    d = _add(d, nm=_div(L(XKE), F.pow(C("am"), L(1.5))), err1=~F.isnan("em") & ((C("em") >= 1.0) | (C("em") < -0.001)),
             em=F.when(C("em") < 1.0e-6, L(1.0e-6)).otherwise(C("em")),
             nodem=_fmod(C("nodem"), TWO_PI), argpm=_fmod(C("argpm"), TWO_PI),
             xlm=_fmod(C("mm") + C("argpm") + C("nodem"), TWO_PI))
    d = _add(d, mp=_fmod(C("xlm") - C("argpm") - C("nodem"), TWO_PI),
             ep=C("em"), xincp=C("inclm"), argpp=C("argpm"), nodep=C("nodem"))
    if deep:
        d = compiled(deepspace.periodics(compiled(d)))
    else:
        d = _add(d, sinip=C("sinio"), cosip=C("cosio"), err3=L(False))
    axnl = C("ep") * F.cos(C("argpp"))
    tmp = _div(one, C("am") * (one - C("ep") * C("ep")))
    d = _add(d, axnl=axnl, aynl=C("ep") * F.sin(C("argpp")) + tmp * C("aycof"),
             u=_fmod(C("mp") + C("argpp") + C("nodep") + tmp * C("xlcof") * axnl - C("nodep"), TWO_PI))
    d = _add(d, eo1=C("u"), tem5=L(9999.9))
    for i in range(10):
        if i % 5 == 0:
            d = compiled(d)
        sin_e, cos_e = F.sin(C("eo1")), F.cos(C("eo1"))
        raw = ((C("u") - C("aynl") * cos_e + C("axnl") * sin_e - C("eo1"))
               / (one - cos_e * C("axnl") - sin_e * C("aynl")))
        d = _add(d, active=F.abs(C("tem5")) >= 1.0e-12, raw=raw)
        step = F.greatest(F.least(C("raw"), L(0.95)), L(-0.95))
        d = _add(d, eo1=F.when(C("active"), C("eo1") + step).otherwise(C("eo1")),
                 tem5=F.when(C("active"), step).otherwise(C("tem5")))
    d = _add(compiled(d), sineo1=F.sin(C("eo1")), coseo1=F.cos(C("eo1")))
    ecose = C("axnl") * C("coseo1") + C("aynl") * C("sineo1")
    el2 = C("axnl") * C("axnl") + C("aynl") * C("aynl")
    d = _add(d, esine=C("axnl") * C("sineo1") - C("aynl") * C("coseo1"), el2=el2,
             pl=C("am") * (one - el2), rl=C("am") * (one - ecose))
    betal = F.sqrt(one - C("el2"))
    d = _add(d, err4=C("pl") < 0.0, rdotl=_div(F.sqrt(C("am")) * C("esine"), C("rl")),
             rvdotl=_div(F.sqrt(C("pl")), C("rl")), betal=betal, tmp=C("esine") / (one + betal),
             amr=_div(C("am"), C("rl")))
    sinu = C("amr") * (C("sineo1") - C("aynl") - C("axnl") * C("tmp"))
    cosu = C("amr") * (C("coseo1") - C("axnl") + C("aynl") * C("tmp"))
    d = _add(d, sinu=sinu, cosu=cosu)
    invpl = _div(one, C("pl"))
    d = _add(d, su=F.atan2(C("sinu"), C("cosu")), sin2u=(C("cosu") + C("cosu")) * C("sinu"),
             cos2u=one - L(2.0) * C("sinu") * C("sinu"), tp1=L(0.5 * J2) * invpl,
             tp2=L(0.5 * J2) * invpl * invpl)
    if deep:
        d = deepspace.short_period_terms(d)
    d = _add(compiled(d),
             mrt=C("rl") * (one - L(1.5) * C("tp2") * C("betal") * C("con41"))
             + L(0.5) * C("tp1") * C("x1mth2") * C("cos2u"),
             su=C("su") - L(0.25) * C("tp2") * C("x7thm1") * C("sin2u"),
             xnode=C("nodep") + L(1.5) * C("tp2") * C("cosip") * C("sin2u"),
             xinc=C("xincp") + L(1.5) * C("tp2") * C("cosip") * C("sinip") * C("cos2u"),
             mvt=C("rdotl") - C("nm") * C("tp1") * C("x1mth2") * C("sin2u") / L(XKE),
             rvdot=C("rvdotl") + C("nm") * C("tp1") * (C("x1mth2") * C("cos2u") + L(1.5) * C("con41")) / L(XKE))
    d = _add(d, sinsu=F.sin(C("su")), cossu=F.cos(C("su")), snod=F.sin(C("xnode")), cnod=F.cos(C("xnode")),
             sini=F.sin(C("xinc")), cosi=F.cos(C("xinc")))
    xmx = -C("snod") * C("cosi")
    xmy = C("cnod") * C("cosi")
    d = _add(d, ux=xmx * C("sinsu") + C("cnod") * C("cossu"), uy=xmy * C("sinsu") + C("snod") * C("cossu"),
             uz=C("sini") * C("sinsu"), vx=xmx * C("cossu") - C("cnod") * C("sinsu"),
             vy=xmy * C("cossu") - C("snod") * C("sinsu"), vz=C("sini") * C("cossu"))
    return _add(d,
                x_km=C("mrt") * C("ux") * L(RADIUS_EARTH_KM), y_km=C("mrt") * C("uy") * L(RADIUS_EARTH_KM),
                z_km=C("mrt") * C("uz") * L(RADIUS_EARTH_KM),
                vx_km_s=(C("mvt") * C("ux") + C("rvdot") * C("vx")) * L(VKMPERSEC),
                vy_km_s=(C("mvt") * C("uy") + C("rvdot") * C("vy")) * L(VKMPERSEC),
                vz_km_s=(C("mvt") * C("uz") + C("rvdot") * C("vz")) * L(VKMPERSEC),
                error=F.when(C("err1"), L(1)).when(C("err2"), L(2)).when(C("err3"), L(3)).when(C("err4"), L(4))
                .when(C("mrt") < 1.0, L(6)).otherwise(L(0)))


def _fate(min_radius_km: float) -> Column:
    """``kept``, or why a sample is dropped: the first of ``model_error``, ``decayed`` and ``not_finite`` that holds."""
    finite = L(True)
    for c in STATE_COLUMNS:
        finite = finite & F.coalesce(F.abs(C(c)) < L(float("inf")), L(False))
    radius = F.sqrt(C("x_km") * C("x_km") + C("y_km") * C("y_km") + C("z_km") * C("z_km"))
    return (F.when(C("error") == DECAYED, L("decayed")).when(C("error") != 0, L("model_error"))
            .when(~finite, L("not_finite")).when(radius < L(min_radius_km), L("decayed")).otherwise(L("kept")))


# The model's error code of an orbit that has decayed.
DECAYED = 6
# Samples one task produces at most by default: about 1,000,000 output rows of 80 bytes.
SAMPLES_PER_TASK = 1_000_000


def samples(catalog: DataFrame, instants: Column, per_record: int, carry: tuple[str, ...], orbits: str = "all",
            partitions: int | None = None, min_radius_km: float = EARTH_RADIUS_KM, by_object: bool = False,
            span: tuple[Column, Column] | None = None) -> list[DataFrame]:
    """Every sample of the catalog rows, good or not, as one frame per orbit class.

    ``instants`` is an array of instants in microseconds since 1970, the same for all rows or made of their ``carry``
    columns; ``per_record`` says how many it holds at most, and ``span`` may give its least and greatest. Columns: ``carry``, ``deep``, ``epoch_us``, ``ts_us``,
    the six state columns, and ``fate``: ``kept``, ``model_error``, ``decayed`` or ``not_finite``.

    The catalog is small and the expansion multiplies it, so the stored record rows are dealt over
    ``partitions`` tasks before they are expanded: every sample of one record comes from one task, in time order,
    and the expanded rows are never shuffled. They are dealt round-robin or, with ``by_object``, as ranges of
    (``satnum``, record), so that each task has a narrow range of objects. Either way one object with many
    repeated records is spread over tasks. By default there are at least the session's shuffle partitions, and more
    when there are over ``SAMPLES_PER_TASK`` samples per task.
    """
    if orbits not in ("all", "near", "deep"):
        raise ValueError("orbits must be 'all', 'near' or 'deep'")
    kept = [*carry, *({"epoch_us"} - set(carry)), *INIT_COLUMNS]
    init = initialise(elements(catalog)).select(*kept)
    spark = catalog.sparkSession
    shared_dir(spark)
    # One row per record: cut the lineage here, so the split by orbit class below is a plain
    # filter on stored rows and the records are initialised once.
    init = init.checkpoint()
    classes = (False,) if orbits == "near" else (True,) if orbits == "deep" else (False, True)
    # Records per orbit class: one small job over the stored rows, at most two result rows.
    counts = {r["deep"]: r["count"] for r in init.groupBy("deep").count().collect()}
    records = sum(counts.get(deep, 0) for deep in classes)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          -(-records * per_record // SAMPLES_PER_TASK))
    # A class with no records needs no plan. With none at all, the (cheaper) near-Earth plan over
    # no rows gives the result its schema; both plans have the same output columns.
    chains = [(deep, init.filter(C("deep") == deep)) for deep in classes
              if counts.get(deep, 0)] or [(False, init.filter(L(False)))]
    parts = []
    for deep, part in chains:
        if deep:
            part = deepspace.initialise(part).select(*kept, *deepspace.INIT_COLUMNS)
        if by_object:
            part = part.withColumn("record", F.monotonically_increasing_id()).repartitionByRange(n, "satnum", "record")
        else:
            part = part.repartition(n)
        if deep:
            least, most = span or (F.array_min(instants), F.array_max(instants))
            part = deepspace.resonance_states(part, _minutes(least), _minutes(most))
        grid = part.select("*", F.explode(instants).alias("ts_us"))
        out = propagate_samples(_add(grid, t=_minutes(C("ts_us"))), deep)
        out = _add(out, fate=_fate(min_radius_km))
        parts.append(out.select(*carry, "deep", *({"epoch_us"} - set(carry)), "ts_us", *STATE_COLUMNS, "fate"))
    return parts


def _minutes(us: Column) -> Column:
    """Minutes from the record's epoch to an instant."""
    return (us - C("epoch_us")).cast("double") / L(float(MICROS_PER_MINUTE))


def grid_instants(start: dt.datetime = DEFAULT_GRID_START, days: float = DEFAULT_DAYS,
                  step_minutes: float = DEFAULT_STEP_MINUTES) -> Column:
    """The grid's instants as an array of microseconds since 1970."""
    step, first = int(round(step_minutes * MICROS_PER_MINUTE)), epoch_micros(start)
    return F.transform(F.sequence(L(0), L(grid_size(days, step_minutes) - 1)), lambda k: L(first) + k.cast("long") * L(step))


def propagate(catalog: DataFrame, start: dt.datetime = DEFAULT_GRID_START, days: float = DEFAULT_DAYS,
              step_minutes: float = DEFAULT_STEP_MINUTES, partitions: int | None = None,
              carry: tuple[str, ...] = ("satnum", "name", "object_type"),
              min_radius_km: float = EARTH_RADIUS_KM, orbits: str = "all", by_object: bool = False) -> DataFrame:
    """Positions and velocities of every catalog row at every grid instant.

    ``catalog`` holds catalog rows (name, satnum, object_type, line1, line2); repeats are
    propagated too. Samples with a model error, a non-finite component or a distance from the
    Earth's centre under ``min_radius_km`` are dropped; the record's other samples stay.
    Output: the ``carry`` columns, ``timestamp`` and the six state columns. ``orbits`` keeps
    ``"all"`` records, only ``"near"`` (period under 225 minutes) or only ``"deep"`` ones.
    How the work is spread is told in :func:`samples`.
    """
    parts = samples(catalog, grid_instants(start, days, step_minutes), grid_size(days, step_minutes), carry, orbits,
                    partitions, min_radius_km, by_object)
    return kept_states(parts, {**{c: C(c) for c in carry}, "timestamp": F.timestamp_micros(C("ts_us"))})


def kept_states(parts: list[DataFrame], columns: dict[str, Column]) -> DataFrame:
    """The usable samples of :func:`samples`, with the given columns before the state columns."""
    state = F.struct(*[column.alias(name) for name, column in columns.items()], *[C(c) for c in STATE_COLUMNS])
    kept = [part.select(F.inline(F.when(C("fate") == "kept", F.array(state)))) for part in parts]
    return reduce(DataFrame.unionByName, kept)
