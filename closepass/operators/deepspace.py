"""Deep-space terms of SGP4 for periods of 225 minutes or more (Vallado et al., 2006).

* ``initialise``: lunar and solar perturbation coefficients (``dscom``), secular rates and
  resonance constants (``dsinit``), per record.
* ``secular``: secular lunar-solar drift and, for 12-hour and 24-hour resonant orbits, the
  model's fixed-step (720 minute) integration of the resonance from the epoch (``dspace``).
  ``resonance_states`` takes all the steps once per record; each sample then goes on from the last
  step before it.
* ``periodics``: lunar-solar periodics (``dpper``), with the Lyddane form under 0.2 rad.
* ``short_period_terms``: the inclination-dependent factors from the perturbed inclination.

Near-Earth rows pass through unchanged: every term is guarded by the per-record ``deep`` flag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col
L = F.lit
TWO_PI = 2.0 * math.pi
PI = math.pi
XKE = 60.0 / math.sqrt(6378.135 ** 3 / 398600.8)
J3OJ2 = -0.00000253881 / 0.001082616

# Lunar-solar constants of the model.
ZES, ZEL = 0.01675, 0.05490
C1SS, C1L = 2.9864797e-6, 4.7968065e-7
ZSINIS, ZCOSIS = 0.39785416, 0.91744867
ZCOSGS, ZSINGS = 0.1945905, -0.98088458
ZNS, ZNL = 1.19459e-5, 1.5835218e-4
# Resonance constants of the model.
Q22, Q31, Q33 = 1.7891679e-6, 2.1460748e-6, 2.2123015e-7
ROOT22, ROOT44, ROOT54 = 1.7891679e-6, 7.3636953e-9, 2.1765803e-9
ROOT32, ROOT52 = 3.7393792e-7, 1.1428639e-7
RPTIM = 4.37526908801129966e-3
FASX2, FASX4, FASX6 = 0.13130908, 2.8843198, 0.37448087
G22, G32, G44, G52, G54 = 5.7686396, 0.95240898, 1.8014998, 1.0508330, 4.4108898
STEPP, STEP2 = 720.0, 259200.0

_PERIODIC = ["e3", "ee2", "se2", "se3", "sgh2", "sgh3", "sgh4", "sh2", "sh3", "si2", "si3", "sl2", "sl3", "sl4",
             "xgh2", "xgh3", "xgh4", "xh2", "xh3", "xi2", "xi3", "xl2", "xl3", "xl4", "zmol", "zmos"]
_RESONANCE = ["irez", "d2201", "d2211", "d3210", "d3222", "d4410", "d4422", "d5220", "d5232", "d5421", "d5433",
              "dedt", "didt", "dmdt", "dnodt", "domdt", "del1r", "del2r", "del3r", "xfact", "xlamo", "gsto"]
INIT_COLUMNS = _PERIODIC + _RESONANCE


def _add(df: DataFrame, **cols: Column) -> DataFrame:
    return df.withColumns(cols)


def compiled(df: DataFrame) -> DataFrame:
    """The same rows; Spark generates one function for the steps before this point and another for those after it.

    Java never compiles a function of over 8,000 bytes of bytecode, and interpreting it takes several times as long. A long
    chain of steps on many rows is therefore cut into shorter ones.
    """
    return df.select("*", F.explode(F.array(L(0))).alias("_once")).drop("_once")


def _fmod(a: Column, b: float) -> Column:
    return a - F.when(a >= 0, F.floor(a / L(b))).otherwise(F.ceil(a / L(b))) * L(b)


def _deep(value: Column, otherwise: Column | float = 0.0) -> Column:
    other = otherwise if isinstance(otherwise, Column) else L(float(otherwise))
    return F.when(C("deep"), value).otherwise(other)


def _gstime(jd_ut1: Column) -> Column:
    """Greenwich sidereal angle (IAU 1982), radians in [0, 2 pi)."""
    tut1 = (jd_ut1 - L(2451545.0)) / L(36525.0)
    secs = (L(-6.2e-6) * tut1 * tut1 * tut1 + L(0.093104) * tut1 * tut1
            + L(876600.0 * 3600 + 8640184.812866) * tut1 + L(67310.54841))
    g = _fmod(secs * L(math.pi / 180.0) / L(240.0), TWO_PI)
    return F.when(g < 0, g + L(TWO_PI)).otherwise(g)


def _orientation(prefix: str, zcosg, zsing, zcosi, zsini, zcosh, zsinh) -> dict:
    """The ``a`` terms of ``dscom``: the perturbing body's orbit seen from the object's orbit."""
    cosim, sinim = C("cosio"), C("sinio")
    a1 = zcosg * zcosh + zsing * zcosi * zsinh
    a3 = -zsing * zcosh + zcosg * zcosi * zsinh
    a7 = -zcosg * zsinh + zsing * zcosi * zcosh
    a8 = zsing * zsini
    a9 = zsing * zsinh + zcosg * zcosi * zcosh
    a10 = zcosg * zsini
    a2 = cosim * a7 + sinim * a8
    a4 = cosim * a9 + sinim * a10
    a5 = -sinim * a7 + cosim * a8
    a6 = -sinim * a9 + cosim * a10
    return {f"{prefix}a{i}": a for i, a in enumerate((a1, a2, a3, a4, a5, a6), 1)}


def _perigee_terms(prefix: str) -> dict:
    """The ``x`` terms of ``dscom``, from the columns that ``_orientation`` gave."""
    a1, a2, a3, a4, a5, a6 = (C(f"{prefix}a{i}") for i in range(1, 7))
    cosomm, sinomm = F.cos(C("argpo")), F.sin(C("argpo"))
    x1 = a1 * cosomm + a2 * sinomm
    x2 = a3 * cosomm + a4 * sinomm
    x3 = -a1 * sinomm + a2 * cosomm
    x4 = -a3 * sinomm + a4 * cosomm
    x5, x6, x7, x8 = a5 * sinomm, a6 * sinomm, a5 * cosomm, a6 * cosomm
    return {f"{prefix}x{i}": x for i, x in enumerate((x1, x2, x3, x4, x5, x6, x7, x8), 1)}


def _third_body(prefix: str, cc: float) -> dict:
    """The ``dscom`` coefficients of one perturbing body (solar or lunar), from its ``a`` and ``x`` columns."""
    a1, a2, a3, a4, a5, a6 = (C(f"{prefix}a{i}") for i in range(1, 7))
    x1, x2, x3, x4, x5, x6, x7, x8 = (C(f"{prefix}x{i}") for i in range(1, 9))
    emsq = C("eccsq")
    betasq = L(1.0) - emsq
    rtemsq = F.sqrt(betasq)
    z31 = L(12.0) * x1 * x1 - L(3.0) * x3 * x3
    z32 = L(24.0) * x1 * x2 - L(6.0) * x3 * x4
    z33 = L(12.0) * x2 * x2 - L(3.0) * x4 * x4
    z1 = L(3.0) * (a1 * a1 + a2 * a2) + z31 * emsq
    z2 = L(6.0) * (a1 * a3 + a2 * a4) + z32 * emsq
    z3 = L(3.0) * (a3 * a3 + a4 * a4) + z33 * emsq
    z11 = L(-6.0) * a1 * a5 + emsq * (L(-24.0) * x1 * x7 - L(6.0) * x3 * x5)
    z12 = L(-6.0) * (a1 * a6 + a3 * a5) + emsq * (L(-24.0) * (x2 * x7 + x1 * x8) - L(6.0) * (x3 * x6 + x4 * x5))
    z13 = L(-6.0) * a3 * a6 + emsq * (L(-24.0) * x2 * x8 - L(6.0) * x4 * x6)
    z21 = L(6.0) * a2 * a5 + emsq * (L(24.0) * x1 * x5 - L(6.0) * x3 * x7)
    z22 = L(6.0) * (a4 * a5 + a2 * a6) + emsq * (L(24.0) * (x2 * x5 + x1 * x6) - L(6.0) * (x4 * x7 + x3 * x8))
    z23 = L(6.0) * a4 * a6 + emsq * (L(24.0) * x2 * x6 - L(6.0) * x4 * x8)
    z1 = z1 + z1 + betasq * z31
    z2 = z2 + z2 + betasq * z32
    z3 = z3 + z3 + betasq * z33
    s3 = L(cc) / C("no")
    s2 = L(-0.5) * s3 / rtemsq
    s4 = s3 * rtemsq
    s1 = L(-15.0) * C("ecco") * s4
    vals = {"s1": s1, "s2": s2, "s3": s3, "s4": s4, "s5": x1 * x3 + x2 * x4, "s6": x2 * x3 + x1 * x4,
            "s7": x2 * x4 - x1 * x3, "z1": z1, "z2": z2, "z3": z3, "z11": z11, "z12": z12, "z13": z13,
            "z21": z21, "z22": z22, "z23": z23, "z31": z31, "z32": z32, "z33": z33}
    return {f"{prefix}{k}": _deep(v) for k, v in vals.items()}


def initialise(d: DataFrame) -> DataFrame:
    """Per-record lunar-solar coefficients and resonance constants (zero for near-Earth)."""
    one = L(1.0)
    d = _add(d, argpdot=C("argpdot"), xpidot=C("argpdot") + C("nodedot"),
             day=C("epoch_1950") + L(18261.5))
    xnodce = _fmod(L(4.5236020) - L(9.2422029e-4) * C("day"), TWO_PI)
    d = _add(d, stem=F.sin(xnodce), ctem=F.cos(xnodce), xnodce=xnodce)
    zcosil = L(0.91375164) - L(0.03568096) * C("ctem")
    d = _add(d, zcosil=zcosil, zsinil=F.sqrt(one - zcosil * zcosil))
    zsinhl = L(0.089683511) * C("stem") / C("zsinil")
    gam = L(5.8351514) + L(0.0019443680) * C("day")
    d = _add(d, zsinhl=zsinhl, zcoshl=F.sqrt(one - zsinhl * zsinhl), gam=gam)
    zx = F.atan2(L(0.39785416) * C("stem") / C("zsinil"),
                 C("zcoshl") * C("ctem") + L(0.91744867) * C("zsinhl") * C("stem"))
    zx = C("gam") + zx - C("xnodce")
    d = _add(d, zcosgl=F.cos(zx), zsingl=F.sin(zx))
    cnodm, snodm = F.cos(C("nodeo")), F.sin(C("nodeo"))
    solar = _orientation("ss", L(ZCOSGS), L(ZSINGS), L(ZCOSIS), L(ZSINIS), cnodm, snodm)
    lunar = _orientation("l", C("zcosgl"), C("zsingl"), C("zcosil"), C("zsinil"),
                         C("zcoshl") * cnodm + C("zsinhl") * snodm, snodm * C("zcoshl") - cnodm * C("zsinhl"))
    d = _add(d, **solar, **lunar)
    d = _add(d, **_perigee_terms("ss"), **_perigee_terms("l"))
    d = _add(d, **_third_body("ss", C1SS), **_third_body("l", C1L))
    emsq = C("eccsq")
    s, lu = (lambda k: C("ss" + k)), (lambda k: C("l" + k))
    d = _add(
        d,
        zmol=_deep(_fmod(L(4.7199672) + L(0.22997150) * C("day") - C("gam"), TWO_PI)),
        zmos=_deep(_fmod(L(6.2565837) + L(0.017201977) * C("day"), TWO_PI)),
        se2=L(2.0) * s("s1") * s("s6"), se3=L(2.0) * s("s1") * s("s7"),
        si2=L(2.0) * s("s2") * s("z12"), si3=L(2.0) * s("s2") * (s("z13") - s("z11")),
        sl2=L(-2.0) * s("s3") * s("z2"), sl3=L(-2.0) * s("s3") * (s("z3") - s("z1")),
        sl4=L(-2.0) * s("s3") * (L(-21.0) - L(9.0) * emsq) * L(ZES),
        sgh2=L(2.0) * s("s4") * s("z32"), sgh3=L(2.0) * s("s4") * (s("z33") - s("z31")),
        sgh4=L(-18.0) * s("s4") * L(ZES),
        sh2=L(-2.0) * s("s2") * s("z22"), sh3=L(-2.0) * s("s2") * (s("z23") - s("z21")),
        ee2=L(2.0) * lu("s1") * lu("s6"), e3=L(2.0) * lu("s1") * lu("s7"),
        xi2=L(2.0) * lu("s2") * lu("z12"), xi3=L(2.0) * lu("s2") * (lu("z13") - lu("z11")),
        xl2=L(-2.0) * lu("s3") * lu("z2"), xl3=L(-2.0) * lu("s3") * (lu("z3") - lu("z1")),
        xl4=L(-2.0) * lu("s3") * (L(-21.0) - L(9.0) * emsq) * L(ZEL),
        xgh2=L(2.0) * lu("s4") * lu("z32"), xgh3=L(2.0) * lu("s4") * (lu("z33") - lu("z31")),
        xgh4=L(-18.0) * lu("s4") * L(ZEL),
        xh2=L(-2.0) * lu("s2") * lu("z22"), xh3=L(-2.0) * lu("s2") * (lu("z23") - lu("z21")),
        gsto=_gstime(C("epoch_1950") + L(2433281.5)),
    )
    # Secular lunar-solar rates (dsinit).
    cosim, sinim = C("cosio"), C("sinio")
    polar = (C("inclo") < 5.2359877e-2) | (C("inclo") > PI - 5.2359877e-2)
    shs = F.when(polar, L(0.0)).otherwise(L(-ZNS) * s("s2") * (s("z21") + s("z23")))
    shs = F.when(sinim != 0, shs / sinim).otherwise(shs)
    shll = F.when(polar, L(0.0)).otherwise(L(-ZNL) * lu("s2") * (lu("z21") + lu("z23")))
    sgs = s("s4") * L(ZNS) * (s("z31") + s("z33") - L(6.0)) - cosim * shs
    sghl = lu("s4") * L(ZNL) * (lu("z31") + lu("z33") - L(6.0))
    nm = C("no")
    irez = (F.when((nm < 0.0052359877) & (nm > 0.0034906585), L(1))
            .when((nm >= 8.26e-3) & (nm <= 9.24e-3) & (C("ecco") >= 0.5), L(2)).otherwise(L(0)))
    d = _add(
        d,
        irez=_deep(irez, L(0)).cast("int"),
        dedt=_deep(s("s1") * L(ZNS) * s("s5") + lu("s1") * L(ZNL) * lu("s5")),
        didt=_deep(s("s2") * L(ZNS) * (s("z11") + s("z13")) + lu("s2") * L(ZNL) * (lu("z11") + lu("z13"))),
        dmdt=_deep(L(-ZNS) * s("s3") * (s("z1") + s("z3") - L(14.0) - L(6.0) * emsq)
                   - L(ZNL) * lu("s3") * (lu("z1") + lu("z3") - L(14.0) - L(6.0) * emsq)),
        domdt=_deep(F.when(sinim != 0, sgs + sghl - cosim / sinim * shll).otherwise(sgs + sghl)),
        dnodt=_deep(F.when(sinim != 0, shs + shll / sinim).otherwise(shs)),
        aonv=F.pow(nm / L(XKE), L(2.0 / 3.0)),
        theta=_fmod(C("gsto"), TWO_PI),
    )
    return _resonance(d)


def _resonance(d: DataFrame) -> DataFrame:
    """Resonance constants: 24-hour (``irez`` 1) and 12-hour (``irez`` 2) orbits."""
    one = L(1.0)
    em, emsq, eoc = C("ecco"), C("eccsq"), C("ecco") * C("eccsq")
    cosim, sinim = C("cosio"), C("sinio")
    cosisq = cosim * cosim

    def poly(*cs):
        out = L(cs[0])
        for p, c in zip((em, emsq, eoc), cs[1:]):
            out = out + L(c) * p
        return out

    low = em <= 0.65
    g201 = L(-0.306) - (em - L(0.64)) * L(0.440)
    g211 = F.when(low, poly(3.616, -13.2470, 16.2900)).otherwise(poly(-72.099, 331.819, -508.738, 266.724))
    g310 = F.when(low, poly(-19.302, 117.3900, -228.4190, 156.5910)).otherwise(
        poly(-346.844, 1582.851, -2415.925, 1246.113))
    g322 = F.when(low, poly(-18.9068, 109.7927, -214.6334, 146.5816)).otherwise(
        poly(-342.585, 1554.908, -2366.899, 1215.972))
    g410 = F.when(low, poly(-41.122, 242.6940, -471.0940, 313.9530)).otherwise(
        poly(-1052.797, 4758.686, -7193.992, 3651.957))
    g422 = F.when(low, poly(-146.407, 841.8800, -1629.014, 1083.4350)).otherwise(
        poly(-3581.690, 16178.110, -24462.770, 12422.520))
    g520 = F.when(low, poly(-532.114, 3017.977, -5740.032, 3708.2760)).otherwise(
        F.when(em > 0.715, poly(-5149.66, 29936.92, -54087.36, 31324.56)).otherwise(poly(1464.74, -4664.75, 3763.64)))
    below = em < 0.7
    g533 = F.when(below, poly(-919.22770, 4988.6100, -9064.7700, 5542.21)).otherwise(
        poly(-37995.780, 161616.52, -229838.20, 109377.94))
    g521 = F.when(below, poly(-822.71072, 4568.6173, -8491.4146, 5337.524)).otherwise(
        poly(-51752.104, 218913.95, -309468.16, 146349.42))
    g532 = F.when(below, poly(-853.66600, 4690.2500, -8624.7700, 5341.4)).otherwise(
        poly(-40023.880, 170470.89, -242699.48, 115605.82))
    sini2 = sinim * sinim
    f220 = L(0.75) * (one + L(2.0) * cosim + cosisq)
    f221 = L(1.5) * sini2
    f321 = L(1.875) * sinim * (one - L(2.0) * cosim - L(3.0) * cosisq)
    f322 = L(-1.875) * sinim * (one + L(2.0) * cosim - L(3.0) * cosisq)
    f441 = L(35.0) * sini2 * f220
    f442 = L(39.3750) * sini2 * sini2
    f522 = L(9.84375) * sinim * (sini2 * (one - L(2.0) * cosim - L(5.0) * cosisq)
                                 + L(0.33333333) * (L(-2.0) + L(4.0) * cosim + L(6.0) * cosisq))
    f523 = sinim * (L(4.92187512) * sini2 * (L(-2.0) - L(4.0) * cosim + L(10.0) * cosisq)
                    + L(6.56250012) * (one + L(2.0) * cosim - L(3.0) * cosisq))
    f542 = L(29.53125) * sinim * (L(2.0) - L(8.0) * cosim + cosisq * (L(-12.0) + L(8.0) * cosim + L(10.0) * cosisq))
    f543 = L(29.53125) * sinim * (L(-2.0) - L(8.0) * cosim + cosisq * (L(12.0) + L(8.0) * cosim - L(10.0) * cosisq))
    t1 = L(3.0) * C("no") * C("no") * C("aonv") * C("aonv")
    t1b = t1 * C("aonv")
    t1c = t1b * C("aonv")
    t1d = t1c * C("aonv")
    half = C("irez") == 2
    sync = C("irez") == 1

    def h(v):
        return F.when(half, v).otherwise(L(0.0))

    g200 = one + emsq * (L(-2.5) + L(0.8125) * emsq)
    g310s = one + L(2.0) * emsq
    g300 = one + emsq * (L(-6.0) + L(6.60937) * emsq)
    f220s = L(0.75) * (one + cosim) * (one + cosim)
    f311 = L(0.9375) * sinim * sinim * (one + L(3.0) * cosim) - L(0.75) * (one + cosim)
    f330 = L(1.875) * (one + cosim) * (one + cosim) * (one + cosim)
    del1 = L(3.0) * C("no") * C("no") * C("aonv") * C("aonv")
    theta = C("theta")
    return _add(
        d,
        d2201=h(t1 * L(ROOT22) * f220 * g201), d2211=h(t1 * L(ROOT22) * f221 * g211),
        d3210=h(t1b * L(ROOT32) * f321 * g310), d3222=h(t1b * L(ROOT32) * f322 * g322),
        d4410=h(L(2.0) * t1c * L(ROOT44) * f441 * g410), d4422=h(L(2.0) * t1c * L(ROOT44) * f442 * g422),
        d5220=h(t1d * L(ROOT52) * f522 * g520), d5232=h(t1d * L(ROOT52) * f523 * g532),
        d5421=h(L(2.0) * t1d * L(ROOT54) * f542 * g521), d5433=h(L(2.0) * t1d * L(ROOT54) * f543 * g533),
        del1r=F.when(sync, del1 * f311 * g310s * L(Q31) * C("aonv")).otherwise(L(0.0)),
        del2r=F.when(sync, L(2.0) * del1 * f220s * g200 * L(Q22)).otherwise(L(0.0)),
        del3r=F.when(sync, L(3.0) * del1 * f330 * g300 * L(Q33) * C("aonv")).otherwise(L(0.0)),
        xlamo=F.when(half, _fmod(C("mo") + C("nodeo") + C("nodeo") - theta - theta, TWO_PI))
        .when(sync, _fmod(C("mo") + C("nodeo") + C("argpo") - theta, TWO_PI)).otherwise(L(0.0)),
        xfact=F.when(half, C("mdot") + C("dmdt") + L(2.0) * (C("nodedot") + C("dnodt") - L(RPTIM)) - C("no"))
        .when(sync, C("mdot") + C("xpidot") - L(RPTIM) + C("dmdt") + C("domdt") + C("dnodt") - C("no"))
        .otherwise(L(0.0)),
    )


def _dots(xli: Column, xni: Column, atime: Column) -> tuple[Column, Column, Column]:
    """Resonance rates (xndt, xldot, xnddt) at a state of the integration."""
    half = C("irez") == 2
    xldot = xni + C("xfact")
    s_ndt = (C("del1r") * F.sin(xli - L(FASX2)) + C("del2r") * F.sin(L(2.0) * (xli - L(FASX4)))
             + C("del3r") * F.sin(L(3.0) * (xli - L(FASX6))))
    s_nddt = (C("del1r") * F.cos(xli - L(FASX2)) + L(2.0) * C("del2r") * F.cos(L(2.0) * (xli - L(FASX4)))
              + L(3.0) * C("del3r") * F.cos(L(3.0) * (xli - L(FASX6))))
    xomi = C("argpo") + C("argpdot") * atime
    x2omi, x2li = xomi + xomi, xli + xli
    h_ndt = (C("d2201") * F.sin(x2omi + xli - L(G22)) + C("d2211") * F.sin(xli - L(G22))
             + C("d3210") * F.sin(xomi + xli - L(G32)) + C("d3222") * F.sin(-xomi + xli - L(G32))
             + C("d4410") * F.sin(x2omi + x2li - L(G44)) + C("d4422") * F.sin(x2li - L(G44))
             + C("d5220") * F.sin(xomi + xli - L(G52)) + C("d5232") * F.sin(-xomi + xli - L(G52))
             + C("d5421") * F.sin(xomi + x2li - L(G54)) + C("d5433") * F.sin(-xomi + x2li - L(G54)))
    h_nddt = (C("d2201") * F.cos(x2omi + xli - L(G22)) + C("d2211") * F.cos(xli - L(G22))
              + C("d3210") * F.cos(xomi + xli - L(G32)) + C("d3222") * F.cos(-xomi + xli - L(G32))
              + C("d5220") * F.cos(xomi + xli - L(G52)) + C("d5232") * F.cos(-xomi + xli - L(G52))
              + L(2.0) * (C("d4410") * F.cos(x2omi + x2li - L(G44)) + C("d4422") * F.cos(x2li - L(G44))
                          + C("d5421") * F.cos(xomi + x2li - L(G54)) + C("d5433") * F.cos(-xomi + x2li - L(G54))))
    xndt = F.when(half, h_ndt).otherwise(s_ndt)
    xnddt = F.when(half, h_nddt).otherwise(s_nddt) * xldot
    return xndt, xldot, xnddt


def resonance_states(d: DataFrame, first: Column, last: Column) -> DataFrame:
    """Add ``ahead`` and ``back``: a resonant record's states at every 720 minutes from its epoch, towards ``last``
    and towards ``first`` (minutes since the epoch). Both start with the state at the epoch; other records have none."""
    def leg(step_minutes: float, until: Column) -> Column:
        start = F.struct(C("xlamo").alias("xli"), C("no").alias("xni"), L(0.0).alias("atime"))

        def step(states, _):
            at = F.element_at(states, -1)
            xndt, xldot, xnddt = _dots(at["xli"], at["xni"], at["atime"])
            following = F.struct((at["xli"] + xldot * L(step_minutes) + xndt * L(STEP2)).alias("xli"),
                                 (at["xni"] + xndt * L(step_minutes) + xnddt * L(STEP2)).alias("xni"),
                                 (at["atime"] + L(step_minutes)).alias("atime"))
            return F.concat(states, F.array(following))

        steps = F.greatest(F.floor(until / L(step_minutes)), L(0)).cast("int")
        return F.when(C("irez") != 0, F.aggregate(F.array_repeat(L(0), steps), F.array(start), step))

    return _add(d, ahead=leg(STEPP, last), back=leg(-STEPP, first))


def secular(d: DataFrame) -> DataFrame:
    """Deep-space secular drift and resonance (``dspace``) at time ``t``, from the record's resonance states."""
    t = C("t")
    d = _add(d,
             em=C("em") + C("dedt") * t, inclm=C("inclm") + C("didt") * t, argpm=C("argpm") + C("domdt") * t,
             nodem=C("nodem") + C("dnodt") * t, mm=C("mm") + C("dmdt") * t,
             dtheta=_fmod(C("gsto") + t * L(RPTIM), TWO_PI),
             res=F.get(F.when(t > 0, C("ahead")).otherwise(C("back")), F.floor(F.abs(t) / L(STEPP)).cast("int")))
    d = compiled(d)
    xli, xni, atime = C("res.xli"), C("res.xni"), C("res.atime")
    xndt, xldot, xnddt = _dots(xli, xni, atime)
    d = _add(compiled(_add(d, rxndt=xndt, rxldot=xldot, ft=t - atime)), rxnddt=xnddt)
    ft = C("ft")
    nm_res = C("res.xni") + C("rxndt") * ft + C("rxnddt") * ft * ft * L(0.5)
    xl = C("res.xli") + C("rxldot") * ft + C("rxndt") * ft * ft * L(0.5)
    resonant = C("irez") != 0
    mm_res = F.when(C("irez") != 1, xl - L(2.0) * C("nodem") + L(2.0) * C("dtheta")).otherwise(
        xl - C("nodem") - C("argpm") + C("dtheta"))
    d = _add(d, nm=F.when(resonant, nm_res).otherwise(C("nm")), mm=F.when(resonant, mm_res).otherwise(C("mm")))
    return d.drop("res", "rxndt", "rxldot", "rxnddt", "ft", "dtheta", "ahead", "back")


def periodics(d: DataFrame) -> DataFrame:
    """Lunar-solar periodics (``dpper``) for deep records; near-Earth rows keep their values."""
    t = C("t")

    def body(zm, zx, x2, x3, e2, e3c, i2, i3, l2, l3, l4, g2, g3, g4, h2, h3):
        zf = zm + L(2.0 * zx) * F.sin(zm)
        sinzf = F.sin(zf)
        f2 = L(0.5) * sinzf * sinzf - L(0.25)
        f3 = L(-0.5) * sinzf * F.cos(zf)
        return (C(e2) * f2 + C(e3c) * f3, C(i2) * f2 + C(i3) * f3, C(l2) * f2 + C(l3) * f3 + C(l4) * sinzf,
                C(g2) * f2 + C(g3) * f3 + C(g4) * sinzf, C(h2) * f2 + C(h3) * f3)

    sol = body(C("zmos") + L(ZNS) * t, ZES, None, None, "se2", "se3", "si2", "si3", "sl2", "sl3", "sl4",
               "sgh2", "sgh3", "sgh4", "sh2", "sh3")
    lun = body(C("zmol") + L(ZNL) * t, ZEL, None, None, "ee2", "e3", "xi2", "xi3", "xl2", "xl3", "xl4",
               "xgh2", "xgh3", "xgh4", "xh2", "xh3")
    d = _add(d, pe=sol[0] + lun[0], pinc=sol[1] + lun[1], pl=sol[2] + lun[2], pgh=sol[3] + lun[3],
             ph=sol[4] + lun[4])
    inclp = C("xincp") + C("pinc")
    d = _add(compiled(d), inclp=inclp, ep_d=C("ep") + C("pe"))
    d = _add(d, sinip_d=F.sin(C("inclp")), cosip_d=F.cos(C("inclp")))
    sinip, cosip = C("sinip_d"), C("cosip_d")
    # Direct form at 0.2 rad or more.
    ph_direct = C("ph") / sinip
    direct_argp = C("argpp") + C("pgh") - cosip * ph_direct
    direct_node = C("nodep") + ph_direct
    # Lyddane form below 0.2 rad.
    sinop, cosop = F.sin(C("nodep")), F.cos(C("nodep"))
    alfdp = sinip * sinop + C("ph") * cosop + C("pinc") * cosip * sinop
    betdp = sinip * cosop - C("ph") * sinop + C("pinc") * cosip * cosop
    d = _add(d, alfdp=alfdp, betdp=betdp, node_m=_fmod(C("nodep"), TWO_PI))
    xls = (C("mp") + C("argpp") + cosip * C("node_m")
           + C("pl") + C("pgh") - C("pinc") * C("node_m") * sinip)
    d = _add(d, xls=xls, node_l=F.atan2(C("alfdp"), C("betdp")))
    jump = F.abs(C("node_m") - C("node_l")) > L(PI)
    node_l = F.when(jump, F.when(C("node_l") < C("node_m"), C("node_l") + L(TWO_PI))
                    .otherwise(C("node_l") - L(TWO_PI))).otherwise(C("node_l"))
    d = _add(d, node_lf=node_l)
    lyddane = C("inclp") < 0.2
    mp_d = C("mp") + C("pl")
    argp_d = F.when(lyddane, C("xls") - mp_d - cosip * C("node_lf")).otherwise(direct_argp)
    node_d = F.when(lyddane, C("node_lf")).otherwise(direct_node)
    deep = C("deep")
    d = _add(compiled(d), ep=F.when(deep, C("ep_d")).otherwise(C("ep")),
             xincp=F.when(deep, C("inclp")).otherwise(C("xincp")),
             argpp=F.when(deep, argp_d).otherwise(C("argpp")),
             nodep=F.when(deep, node_d).otherwise(C("nodep")),
             mp=F.when(deep, mp_d).otherwise(C("mp")))
    neg = deep & (C("xincp") < 0)
    d = _add(d, xincp=F.when(neg, -C("xincp")).otherwise(C("xincp")),
             nodep=F.when(neg, C("nodep") + L(PI)).otherwise(C("nodep")),
             argpp=F.when(neg, C("argpp") - L(PI)).otherwise(C("argpp")),
             err3=deep & ((C("ep") < 0) | (C("ep") > 1)))
    sinip, cosip = F.sin(C("xincp")), F.cos(C("xincp"))
    d = _add(d, sinip=sinip, cosip=cosip)
    xlcof = (L(-0.25 * J3OJ2) * C("sinip") * (L(3.0) + L(5.0) * C("cosip"))
             / F.when(F.abs(C("cosip") + L(1.0)) > 1.5e-12, L(1.0) + C("cosip")).otherwise(L(1.5e-12)))
    d = _add(d, aycof=F.when(deep, L(-0.5 * J3OJ2) * C("sinip")).otherwise(C("aycof")),
             xlcof=F.when(deep, xlcof).otherwise(C("xlcof")))
    return d.drop("pe", "pinc", "pl", "pgh", "ph", "inclp", "ep_d", "sinip_d", "cosip_d", "alfdp", "betdp",
                  "node_m", "xls", "node_l", "node_lf")


def short_period_terms(d: DataFrame) -> DataFrame:
    """For deep records, the short-period factors use the perturbed inclination."""
    cosisq = C("cosip") * C("cosip")
    deep = C("deep")
    return _add(d, con41=F.when(deep, L(3.0) * cosisq - L(1.0)).otherwise(C("con41")),
                x1mth2=F.when(deep, L(1.0) - cosisq).otherwise(C("x1mth2")),
                x7thm1=F.when(deep, L(7.0) * cosisq - L(1.0)).otherwise(C("x7thm1")))
