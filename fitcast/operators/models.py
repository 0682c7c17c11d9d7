"""Per-series model fits used inside the grouped forecast step.

Small NumPy routines, called once per series from ``applyInPandas``:

* ``ets``: exponential smoothing in innovations state-space form (Hyndman,
  Koehler, Snyder and Grose, 2002) over trend N/A/damped and season N/A/M,
  each with additive and multiplicative errors. Smoothing parameters are
  searched on a fixed grid, evaluated for all grid points at once; initial
  states come from a classical decomposition of the first seasons. The model
  with the lowest AICc wins. Backtest origins share one run over the months,
  as each only needs the states that the run has when it passes there.
* ``arima``: seasonal ARIMA following Hyndman and Khandakar (2008):
  seasonal differencing when the seasonal strength exceeds 0.64, first
  differencing when a KPSS test rejects level stationarity, then an order
  search by AICc. Coefficients come from the two-step Hannan-Rissanen
  regression (a conditional least-squares fit); seasonal AR/MA terms enter as
  additive lag-``m`` terms.
* ``seasonal_naive``: the value one season earlier.

Any failed or non-finite fit falls back to seasonal naive and says so in the
returned status.
"""

from __future__ import annotations

import itertools

import numpy as np


def seasonal_naive(y: np.ndarray, h: int, m: int) -> np.ndarray:
    """``yhat(T + k) = y(T + k - m * ceil(k / m))``; a short series repeats what it has."""
    n = len(y)
    if n == 0:
        return np.zeros(h)
    out = np.empty(h)
    for k in range(1, h + 1):
        back = m * int(np.ceil(k / m))
        idx = n - 1 + k - back
        out[k - 1] = y[idx] if idx >= 0 else y[(idx % n)]
    return out


def _aicc(loglik_term: float, k: int, n: int) -> float:
    if n - k - 1 <= 0:
        return np.inf
    return loglik_term + 2 * k + 2 * k * (k + 1) / (n - k - 1)


# Grid of smoothing parameters: alpha, and beta/gamma as fractions of their bounds.
_ALPHAS = np.array([0.05, 0.15, 0.3, 0.5, 0.7, 0.9])
_BETA_FRACTIONS = np.array([0.05, 0.2, 0.5])
_GAMMA_FRACTIONS = np.array([0.05, 0.2, 0.5])
_PHIS = np.array([0.8, 0.9, 0.98])


def _initial_states(y: np.ndarray, trend: bool, season: str, m: int):
    if season != "N":
        first, second = y[:m], y[m:2 * m]
        level = first.mean()
        slope = (second.mean() - first.mean()) / m if trend else 0.0
        if season == "A":
            seas = first - level
        else:
            seas = first / level if level > 0 else np.ones(m)
            seas = seas / seas.mean()
        return level, slope, seas
    level = y[0]
    slope = float(np.mean(np.diff(y[: min(len(y), 4)]))) if trend and len(y) > 1 else 0.0
    return level, slope, np.zeros(0)


def _ets_grid(y: np.ndarray, trend: str, season: str, m: int, sizes: list[int]) -> dict[int, dict]:
    """Run one ETS form for every grid point; per-point objectives and states after each of ``sizes`` months."""
    has_trend = trend != "N"
    grids = [_ALPHAS]
    grids.append(_BETA_FRACTIONS if has_trend else np.array([0.0]))
    grids.append(_GAMMA_FRACTIONS if season != "N" else np.array([0.0]))
    grids.append(_PHIS if trend == "Ad" else np.array([1.0]))
    a, bf, gf, phi = (np.array(v) for v in zip(*itertools.product(*grids)))
    beta, gamma = a * bf, (1 - a) * gf
    k = len(a)
    l0, b0, s0 = _initial_states(y, has_trend, season, m)
    lvl, slope = np.full(k, float(l0)), np.full(k, float(b0))
    seas = np.tile(s0, (k, 1)) if season != "N" else None
    sse = np.zeros(k)
    rel = np.zeros(k)
    logf = np.zeros(k)
    ok = np.ones(k, dtype=bool)
    found = {}
    with np.errstate(all="ignore"):
        for t, yt in enumerate(y[:max(sizes)]):
            base = lvl + phi * slope
            if season == "N":
                fc = base
                e = yt - fc
                lvl, slope = base + a * e, phi * slope + beta * e
            else:
                j = t % m
                s_old = seas[:, j]
                if season == "A":
                    fc = base + s_old
                    e = yt - fc
                    lvl, slope = base + a * e, phi * slope + beta * e
                    seas[:, j] = s_old + gamma * e
                else:
                    fc = base * s_old
                    e = yt - fc
                    lvl = base + a * e / s_old
                    slope = phi * slope + beta * e / s_old
                    seas[:, j] = s_old + gamma * e / base
            sse += e * e
            rel += (e / fc) ** 2
            logf += np.log(np.abs(fc))
            ok &= np.isfinite(fc)
            if t + 1 in sizes:
                found[t + 1] = dict(phi=phi, level=lvl, slope=slope, seas=None if seas is None else seas.copy(),
                                    sse=np.where(ok, sse, np.inf), rel=np.where(ok, rel, np.inf),
                                    logf=np.where(ok, logf, np.inf))
    return found


def _ets_forecast(state: dict, i: int, trend: str, season: str, n: int, h: int, m: int):
    phi = state["phi"][i]
    damp = np.cumsum(phi ** np.arange(1, h + 1)) if trend != "N" else np.zeros(h)
    base = state["level"][i] + damp * state["slope"][i]
    if season == "N":
        return base
    idx = (n + np.arange(h)) % m
    s = state["seas"][i][idx]
    return base + s if season == "A" else base * s


def ets(y: np.ndarray, cuts: list[tuple[int, int]], m: int) -> list[np.ndarray | None]:
    """Forecast of the ETS form with the lowest AICc for each cut ``(months known, steps ahead)``, None without any."""
    best = {n: (np.inf, None) for n, _ in cuts}
    steps = dict(cuts)
    positive = {n: bool(np.all(y[:n] > 0)) for n in best}
    tiny = {n: 1e-12 * max(1.0, float(np.mean(y[:n] * y[:n]))) for n in best}
    for trend in ("N", "A", "Ad"):
        for season in ("N", "A", "M"):
            sizes = [n for n in best if (season == "N" or n >= 2 * m) and (season != "M" or positive[n])]
            # Initial states come from the first four months or two seasons; shorter histories have their own.
            runs = [[n for n in sizes if n >= 4], *([n] for n in sizes if n < 4)]
            states = {n: st for run in runs if run for n, st in _ets_grid(y[:max(run)], trend, season, m, run).items()}
            k = (1 + (trend != "N") + (season != "N") + (trend == "Ad")
                 + 1 + (trend != "N") + ((m - 1) if season != "N" else 0) + 1)
            for n, st in states.items():
                # Additive errors: n log(SSE / n); multiplicative: relative errors plus log|yhat|.
                objectives = [n * np.log(np.maximum(st["sse"], tiny[n]) / n)]
                if positive[n]:
                    objectives.append(n * np.log(np.maximum(st["rel"], 1e-300) / n) + 2 * st["logf"])
                for obj in objectives:
                    i = int(np.argmin(obj))
                    score = _aicc(float(obj[i]), k, n)
                    if score < best[n][0]:
                        best[n] = (score, _ets_forecast(st, i, trend, season, n, steps[n], m))
    return [best[n][1] for n, _ in cuts]


def _kpss_stat(x: np.ndarray) -> float:
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.floor(3 * np.sqrt(n) / 13))
    var = np.sum(e * e) / n
    for lag in range(1, lags + 1):
        w = 1 - lag / (lags + 1)
        var += 2 * w * np.sum(e[lag:] * e[:-lag]) / n
    if var <= 0:
        return 0.0
    return float(np.sum(s * s) / (n * n * var))


def _seasonal_strength(y: np.ndarray, m: int) -> float:
    n = len(y)
    if n < 2 * m + 1:
        return 0.0
    kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, kernel, mode="valid")
    off = m // 2
    detr = y[off: off + len(trend)] - trend
    pos = (np.arange(len(detr)) + off) % m
    means = np.array([detr[pos == p].mean() if np.any(pos == p) else 0.0 for p in range(m)])
    seas = means[pos] - means.mean()
    rem = detr - seas
    denom = np.var(seas + rem)
    return 0.0 if denom <= 0 else max(0.0, 1.0 - np.var(rem) / denom)


def _lag_matrix(x: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - lag: len(x) - lag] for lag in lags]) if lags else \
        np.zeros((len(x) - start, 0))


def _first_fitted(n: int, ar: list[int], ma: list[int]) -> tuple[int, int]:
    """Length of the long AR for innovations, and the first month that an order can fit."""
    long_p = min(max([4] + [lag + 1 for lag in ar + ma]), max(1, n // 3))
    return long_p, max([0] + ar + ma) + (long_p if ma else 0)


def _innovations(x: np.ndarray, long_p: int) -> np.ndarray:
    """Residuals of an AR of order ``long_p``, 0 in the months before it can be fitted."""
    xa = _lag_matrix(x, list(range(1, long_p + 1)), long_p)
    xa = np.column_stack([np.ones(len(xa)), xa])
    coef, *_ = np.linalg.lstsq(xa, x[long_p:], rcond=None)
    innov = np.zeros(len(x))
    innov[long_p:] = x[long_p:] - xa @ coef
    return innov


def _arma_fit(x: np.ndarray, ar: list[int], ma: list[int], const: bool, scored_from: int,
              innovations: dict[int, np.ndarray]):
    """Hannan-Rissanen: long AR for innovations, then least squares on lags and innovations.

    The error variance is taken from month ``scored_from`` on. Orders with a
    long AR of the same length share its ``innovations``.
    """
    n = len(x)
    long_p, start = _first_fitted(n, ar, ma)
    if ma and long_p not in innovations:
        innovations[long_p] = _innovations(x, long_p)
    innov = innovations[long_p] if ma else np.zeros(n)
    cols = [_lag_matrix(x, ar, start), _lag_matrix(innov, ma, start)]
    if const:
        cols.insert(0, np.ones((n - start, 1)))
    design = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(design, x[start:], rcond=None)
    c = beta[0] if const else 0.0
    phi = beta[int(const): int(const) + len(ar)]
    theta = beta[int(const) + len(ar):]
    # Conditional residuals with the fitted coefficients.
    pred = np.full(n, c, dtype=float)
    for coef_, lag in zip(phi, ar):
        pred[lag:] += coef_ * x[:n - lag]
    if ma:
        terms, actual, resid = list(zip(theta.tolist(), ma)), x.tolist(), []
        for t, value in enumerate(pred.tolist()):  # each month needs the residuals before it
            for coef_, lag in terms:
                if t >= lag:
                    value += coef_ * resid[t - lag]
            resid.append(actual[t] - value)
        resid = np.array(resid)
    else:
        resid = x - pred
    used = resid[scored_from:]
    sigma2 = float(np.mean(used * used))
    return c, phi, theta, resid, sigma2, len(used)


def _arma_forecast(x: np.ndarray, resid: np.ndarray, c: float, phi, theta, ar, ma, h: int):
    hist = list(x)
    res = list(resid)
    out = []
    for _ in range(h):
        t = len(hist)
        pred = c
        for coef_, lag in zip(phi, ar):
            pred += coef_ * hist[t - lag]
        for coef_, lag in zip(theta, ma):
            pred += coef_ * res[t - lag]
        hist.append(pred)
        res.append(0.0)
        out.append(pred)
    return np.array(out)


def arima(y: np.ndarray, h: int, m: int) -> np.ndarray:
    """Forecast of the seasonal ARIMA order with the lowest AICc.

    All orders are scored on the same months, those that every one can fit, so
    the choice doesn't depend on the unit of the data.
    """
    n = len(y)
    big_d = 1 if (n >= 2 * m + 1 and _seasonal_strength(y, m) > 0.64) else 0
    w = y[m:] - y[:-m] if big_d else y.copy()
    d = 0
    if len(w) >= 12 and np.ptp(w) > 0 and _kpss_stat(w) > 0.463:
        d = 1
    x = np.diff(w) if d else w
    const = d + big_d <= 1
    best = (np.inf, None)
    seasonal_ok = len(x) >= 2 * m + 8
    seasonal = range(2 if seasonal_ok else 1)
    orders = [(list(range(1, p + 1)) + [m] * sp, list(range(1, q + 1)) + [m] * sq)
              for p, q, sp, sq in itertools.product(range(3), range(3), seasonal, seasonal)]
    orders = [o for o in orders if len(x) - _first_fitted(len(x), *o)[1] >= min(16, len(x) // 2)]
    scored_from = max((_first_fitted(len(x), *o)[1] for o in orders), default=0)
    floor = 1e-12 * np.mean(x * x) + np.finfo(float).tiny
    innovations: dict[int, np.ndarray] = {}
    for ar, ma in orders:
        try:
            c, phi, theta, resid, sigma2, n_used = _arma_fit(x, ar, ma, const, scored_from, innovations)
        except (ValueError, np.linalg.LinAlgError):
            continue
        if not np.isfinite(sigma2):
            continue
        score = _aicc(n_used * np.log(max(sigma2, floor)), len(ar) + len(ma) + int(const) + 1, n_used)
        if score < best[0]:
            best = (score, (c, phi, theta, resid, ar, ma))
    if best[1] is None:
        raise ValueError("no ARIMA order could be fitted")
    c, phi, theta, resid, ar, ma = best[1]
    fx = _arma_forecast(x, resid, c, phi, theta, ar, ma, h)
    fw = np.cumsum(fx) + w[-1] if d else fx
    if not big_d:
        return fw
    hist = list(y)
    for k in range(h):
        hist.append(hist[-m] + fw[k])
    return np.array(hist[n:])


_MODELS = {"seasonal_naive": seasonal_naive, "arima": arima}


def fit_forecasts(model: str, y: np.ndarray, cuts: list[tuple[int, int]], m: int) -> list[tuple[np.ndarray, str]]:
    """Forecast and status for each cut ``(months known, steps ahead)`` of a series, months known differing.

    Where ``model`` fails, the forecast is seasonal naive and the status says
    so. Demand isn't negative, so forecasts below zero become zero.
    """
    y = np.asarray(y, dtype=float)
    ahead = [cut for cut in cuts if cut[1] > 0]
    smoothed = dict(zip(ahead, ets(y, ahead, m))) if model == "ets" and ahead else {}

    def forecast(size: int, h: int) -> tuple[np.ndarray, str]:
        if h <= 0:
            return np.zeros(0), "ok"
        try:
            out = smoothed[size, h] if model == "ets" else np.asarray(_MODELS[model](y[:size], h, m), dtype=float)
            if out is not None and out.shape == (h,) and np.all(np.isfinite(out)):
                return np.maximum(out, 0.0), "ok"
        except (ValueError, FloatingPointError, np.linalg.LinAlgError, ZeroDivisionError):
            pass
        return seasonal_naive(y[:size], h, m), "fallback_seasonal_naive"

    return [forecast(*cut) for cut in cuts]


def fit_forecast(model: str, y: np.ndarray, h: int, m: int) -> tuple[np.ndarray, str]:
    """Forecast ``h`` steps from the whole series, as :func:`fit_forecasts`."""
    return fit_forecasts(model, y, [(len(y), h)], m)[0]
