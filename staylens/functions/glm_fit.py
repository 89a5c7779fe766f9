"""Log-link count GLMs fitted on one group's rows (NumPy), used inside grouped Spark jobs.

Families: Poisson, and negative binomial with a fixed dispersion ``a``. The penalised fit
minimises -loglik/n + (alpha/2)*||beta||^2 on unscaled features, intercept included. The
unpenalised fit maximises the log-likelihood; pseudo-inverse Newton steps from zero keep beta in
the row space of the design, so a rank-deficient design ends at the least-norm maximiser.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRED_FLOOR = 1e-9
_MAX_ETA = 30.0


def _lgamma(v):
    """ln Gamma of each value; counts repeat, so each distinct value is computed once."""
    distinct, place = np.unique(v, return_inverse=True)
    return np.array([math.lgamma(u) for u in distinct.tolist()])[place.reshape(np.shape(v))]


def _mu(X, beta):
    return np.exp(np.clip(X @ beta, -_MAX_ETA, _MAX_ETA))


def loglik(y, mu, family: str, a: float | None = None) -> float:
    """Full log-likelihood, constants included."""
    y = np.asarray(y, float)
    mu = np.maximum(mu, 1e-300)
    if family == "poisson":
        return float(np.sum(y * np.log(mu) - mu - _lgamma(y + 1.0)))
    inv = 1.0 / a
    return float(np.sum(_lgamma(y + inv) - _lgamma(inv) - _lgamma(y + 1.0)
                        + y * np.log(a * mu / (1.0 + a * mu)) - inv * np.log1p(a * mu)))


def unit_deviance(y, mu, family: str, a: float | None = None):
    y = np.asarray(y, float)
    mu = np.maximum(mu, 1e-300)
    ylog = np.where(y > 0, y * np.log(np.where(y > 0, y, 1.0) / mu), 0.0)
    if family == "poisson":
        return 2.0 * (ylog - (y - mu))
    return 2.0 * (ylog - (y + 1.0 / a) * np.log((1.0 + a * y) / (1.0 + a * mu)))


def _score_weights(y, mu, family, a):
    if family == "poisson":
        return y - mu, mu
    return (y - mu) / (1.0 + a * mu), mu / (1.0 + a * mu)


def _row_loss(y, eta, mu, family, a):
    """Negative log-likelihood of each row, without the terms that don't depend on beta."""
    return mu - y * eta if family == "poisson" else (y + 1.0 / a) * np.log1p(a * mu) - y * eta


def _pseudo_inverse(H):
    """``np.linalg.pinv`` of a symmetric matrix; the plain inverse is the same, and cheaper, where no
    singular value is near zero."""
    try:
        inverse = np.linalg.inv(H)
        if np.linalg.norm(H, 1) * np.linalg.norm(inverse, 1) < 1e8:
            return inverse
    except np.linalg.LinAlgError:
        pass
    return np.linalg.pinv(H, rcond=1e-12)


def fit(X, y, family: str, alpha: float = 0.0, a: float | None = None, beta0=None,
        max_iter: int = 400, tol: float = 1e-10):
    """Newton (Fisher scoring) with step halving; returns beta."""
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    n, p = X.shape
    across = np.ascontiguousarray(X.T)

    def at(beta):
        eta = np.clip(beta @ across, -_MAX_ETA, _MAX_ETA)
        mu = np.exp(eta)
        return mu, np.sum(_row_loss(y, eta, mu, family, a)) / n + 0.5 * alpha * float(beta @ beta)

    beta = np.zeros(p) if beta0 is None else np.array(beta0, float)
    mu, obj = at(beta)
    for _ in range(max_iter):
        s, w = _score_weights(y, mu, family, a)
        grad = -(across @ s) / n + alpha * beta
        H = (across * w) @ X / n + alpha * np.eye(p)
        step = -(np.linalg.solve(H, grad) if alpha > 0 else _pseudo_inverse(H) @ grad)
        t = 1.0
        while True:
            cand = beta + t * step
            mu, new = at(cand)
            if new <= obj + 1e-14 or t < 1e-8:
                break
            t *= 0.5
        done = abs(obj - new) <= tol * (1.0 + abs(obj)) and np.max(np.abs(t * step)) < 1e-8
        beta, obj = cand, new
        if done:
            break
    return beta


def fit_each(X, y, train, alpha, family: str, a=None, start=None, max_iter: int = 200, tol: float = 1e-9):
    """Penalised fits that share their rows: fit k uses the rows of column k of ``train``, the
    penalty ``alpha[k]`` and the dispersion ``a[k]``. Returns one column of coefficients per fit.

    ``start`` has the first coefficients of all fits, or a column for each. Fits on the same rows take
    their steps together.
    """
    beta = np.zeros((X.shape[1], train.shape[1]))
    if start is not None:
        beta += start if np.ndim(start) == 2 else np.asarray(start, float)[:, None]
    alike = {}
    for k in range(train.shape[1]):
        alike.setdefault(train[:, k].tobytes(), []).append(k)
    for fits in alike.values():
        rows = train[:, fits[0]]
        beta[:, fits] = _fit_together(X[rows], y[rows], alpha[fits], family, None if a is None else a[fits][:, None],
                                      beta[:, fits].T, max_iter, tol).T
    return beta


def _fit_together(X, y, alpha, family, a, beta, max_iter, tol):
    """Penalised fits on the same rows, one row of ``beta`` per fit.

    All fits take their Newton steps together. The first step uses the middle fit's curvature for all;
    later each fit has its own, which is kept as long as steps shrink fast.
    """
    (n, p), k = X.shape, len(alpha)
    across, ridge = np.ascontiguousarray(X.T), alpha[:, None, None] * np.eye(p)

    def at(beta):
        """The means, what their variance is in terms of them, and the loss."""
        eta = beta @ across
        np.clip(eta, -_MAX_ETA, _MAX_ETA, out=eta)
        mu = np.exp(eta)
        if family == "poisson":
            spread, fixed = 1.0, mu.sum(axis=1)
        else:
            spread = 1.0 + a * mu
            logs = np.log(spread)
            fixed = logs @ y + logs.sum(axis=1) / a[:, 0]
        return mu, spread, (fixed - eta @ y) / n + 0.5 * alpha * np.sum(beta * beta, axis=1)

    def curvature(fits):
        weights = mu if family == "poisson" else mu * (1.0 + a * y) / (spread * spread)
        return np.linalg.inv(np.stack([(across * weights[i]) @ X for i in fits]) / n + ridge)

    mu, spread, loss = at(beta)
    inverse, last = curvature([k // 2]), np.inf
    for turn in range(max_iter):
        step = -(inverse @ (((mu - y) / spread) @ X / n + alpha[:, None] * beta)[:, :, None])[:, :, 0]
        for _ in range(30):
            mu, spread, new = at(beta + step)
            worse = new > loss + 1e-13 * (1.0 + np.abs(loss))
            if not worse.any():
                break
            step = np.where(worse[:, None], 0.5 * step, step)
        beta, loss, size = beta + step, new, np.max(np.abs(step))
        if size < tol or (turn and size < 0.1 * last and size * size / last < 0.1 * tol):  # the next step is smaller still
            break
        if turn == 0 or size > 0.1 * last:
            inverse = curvature(range(k))
        last = size
    return beta


def inference(X, y, beta, family: str, a: float | None = None):
    """Standard errors, two-sided normal p-values and 95% intervals (scale 1)."""
    mu = _mu(X, beta)
    _, w = _score_weights(y, mu, family, a)
    cov = _pseudo_inverse((X.T * w) @ X)
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        z = beta / se
    pvalue = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z])
    return se, pvalue, beta - 1.959964 * se, beta + 1.959964 * se


def diagnostics(X, y, beta, family: str, a: float | None = None) -> dict:
    """Deviance, null deviance, log-likelihoods, rank, pseudo R-squared, AIC and BIC."""
    y = np.asarray(y, float)
    n = len(y)
    mu = _mu(X, beta)
    mu0 = np.full(n, float(np.mean(y)))
    dev = float(np.sum(unit_deviance(y, mu, family, a)))
    dev0 = float(np.sum(unit_deviance(y, mu0, family, a)))
    llf = loglik(y, mu, family, a)
    ll0 = loglik(y, mu0, family, a)
    rank = int(np.linalg.matrix_rank(X))
    return {
        "deviance": dev, "null_deviance": dev0, "llf": llf, "llnull": ll0, "rank": rank,
        "deviance_r2": (1.0 - dev / dev0) if dev0 > 0 else None,
        "mcfadden_r2": (1.0 - llf / ll0) if ll0 != 0 else None,
        "aic": -2.0 * llf + 2.0 * rank,
        "bic": dev - (n - rank) * math.log(n),
    }


def dispersion(y) -> float:
    """Moment estimate of the negative binomial dispersion."""
    y = np.asarray(y, float)
    if len(y) < 2:
        return 1.0
    m = float(np.mean(y))
    if m <= 0:
        return 1.0
    v = float(np.var(y, ddof=1))
    return float(min(max((v - m) / max(m * m, 1e-9), 1e-6), 10.0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of all rows as one matrix, missing entries as NaN."""
    vectors = column.combine_chunks()
    if len(pc.unique(pc.list_value_length(vectors))) != 1:
        raise ValueError("the regressor vectors differ in length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class HotelCases:
    """The rows of one hotel and, for each split, which of them train and test with which regressors."""

    def __init__(self, rows: pa.Table):
        self.y = rows["y"].to_numpy()
        self._vectors, self._x = rows["x"], None
        self._members = {}
        for name in ("train", "test"):
            lists = rows[name].combine_chunks()
            self._members[name] = (pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy())

    def places(self, name: str, split: int) -> np.ndarray:
        row, of_split = self._members[name]
        return row[of_split == split]

    def design(self, places: np.ndarray, columns: list[int] | None) -> np.ndarray:
        """The intercept and the split's regressors (all without ``columns``) of the rows at ``places``."""
        if self._x is None:
            self._x = _matrix(self._vectors)
        x = self._x[places]
        return np.column_stack([np.ones(len(places)), x if columns is None else x[:, columns]])


def _inner_errors(X, y, inner, family: str, alphas, n_folds: int, min_train: int, min_test: int, found: dict) -> list[tuple[int, float, float]]:
    """(inner fold, penalty, MAE on the fold) of fits on the other folds, for folds with enough rows.

    ``found`` keeps the coefficients for the next call with the same regressors, whose fits start there:
    they share most rows."""
    held = [inner == f for f in range(1, n_folds + 1)]
    usable = [f for f, h in enumerate(held) if h.sum() >= min_test and (~h).sum() >= min_train]
    if not usable:
        return []
    test = np.repeat(np.column_stack([held[f] for f in usable]), len(alphas), axis=1)
    a = None if family == "poisson" else np.repeat([dispersion(y[~held[f]]) for f in usable], len(alphas))
    alpha = np.tile(np.asarray(alphas, float), len(usable))
    try:
        start = found.get(len(alpha))
        if start is None:
            start = fit(X, y, family, float(np.median(alphas)), None if a is None else float(np.mean(a)), max_iter=4)
        beta = fit_each(X, y, ~test, alpha, family, a, start)
    except (np.linalg.LinAlgError, ArithmeticError, ValueError):  # these rows give no penalty a score
        return []
    error = np.abs(y[:, None] - np.maximum(np.exp(X @ beta), PRED_FLOOR))
    mae = np.sum(error * test, axis=0) / test.sum(axis=0)
    if np.isfinite(beta).all():
        found[len(alpha)] = beta
    folds = np.repeat(np.array(usable) + 1, len(alphas))
    return [(int(f), float(p), float(m)) for f, p, m in zip(folds, alpha, mae) if np.isfinite(m)]


INNER_ROWS = pa.schema([("hotel_id", pa.string()), ("split_iter", pa.int32()), ("family", pa.string()),
                        ("inner_fold", pa.int32()), ("alpha", pa.float64()), ("mae", pa.float64())])


def inner_grid_task(alphas, n_folds: int, min_train: int, min_test: int):
    """Cogroup function over one hotel's rows and its plan, one row per split and family with the
    inner fold of each day: for each inner fold with enough training and test rows, fit every
    penalty on the other folds and score MAE on the fold."""
    def run(rows: pa.Table, plan: pa.Table) -> pa.Table:
        if not len(rows) or not len(plan):
            return INNER_ROWS.empty_table()
        cases, days, found, starts = HotelCases(rows), rows["day"].to_numpy(), [], {}
        for p in sorted(plan.to_pylist(), key=lambda p: (p["split_iter"], p["family"])):
            train = cases.places("train", p["split_iter"])
            day, fold = np.array(p["days"]), np.array(p["inner_folds"])
            order = np.argsort(day)
            inner = fold[order][np.searchsorted(day[order], days[train])]
            alike = starts.setdefault((p["family"], tuple(p["columns"])), {})
            errors = _inner_errors(cases.design(train, p["columns"]), cases.y[train], inner, p["family"], alphas, n_folds, min_train, min_test, alike)
            found += [(p["hotel_id"], p["split_iter"], p["family"], *error) for error in errors]
        return pa.Table.from_pylist([dict(zip(INNER_ROWS.names, f)) for f in found], INNER_ROWS)
    return run


def final_fit(X, y, te, family: str, alpha: float, a: float | None) -> tuple[np.ndarray, dict, dict]:
    """Test predictions of the penalised fit; coefficients with inference and diagnostics of the
    unpenalised refit."""
    X_train, y_train = X[~te], y[~te]
    pred = np.exp(X[te] @ fit(X_train, y_train, family, alpha, a))
    b0 = fit(X_train, y_train, family, 0.0, a, max_iter=250)
    _, pvalue, low, high = inference(X_train, y_train, b0, family, a)
    coefficients = {"term_index": np.arange(len(b0)), "beta": b0, "pvalue": pvalue, "ci_low": low, "ci_high": high}
    d = diagnostics(X_train, y_train, b0, family, a)
    names = ("deviance", "null_deviance", "deviance_r2", "mcfadden_r2", "aic", "bic")
    return pred, coefficients, {name: [d[name]] for name in names} | {"nobs": [len(y_train)]}


FIT_ROWS = pa.schema([
    ("hotel_id", pa.string()), ("split_iter", pa.int32()), ("family", pa.string()), ("kind", pa.string()),
    ("stay_date", pa.date32()), ("lead_time", pa.int32()), ("y", pa.float64()), ("pred", pa.float64()), ("term_index", pa.int32()),
    *[(name, pa.float64()) for name in ("beta", "pvalue", "ci_low", "ci_high", "deviance", "null_deviance", "deviance_r2",
                                        "mcfadden_r2", "aic", "bic")],
    ("nobs", pa.int64()), ("error", pa.string())])


def _fit_rows(kind: str, fits: list[tuple[dict, dict]]) -> pa.Table:
    """Rows of one kind. Each fit has its key, repeated in all its rows, and its values by column; NaN
    becomes NULL."""
    keys, values = zip(*fits)
    fit = np.repeat(np.arange(len(fits)), [len(next(iter(v.values()))) for v in values])
    columns = []
    for f in FIT_ROWS:
        if f.name in values[0]:
            columns.append(pa.array(np.concatenate([v[f.name] for v in values]), f.type, from_pandas=True))
        elif f.name in keys[0]:
            columns.append(pa.array([k[f.name] for k in keys], f.type).take(pa.array(fit)))
        else:
            columns.append(pa.repeat(pa.scalar(kind if f.name == "kind" else None, f.type), len(fit)))
    return pa.table(columns, schema=FIT_ROWS)


def final_fit_task(rows: pa.Table, plan: pa.Table) -> pa.Table:
    """Cogroup function over one hotel's rows and its plan, one row per split and family: the
    results of ``final_fit`` as rows of one generic table. A fit that fails leaves one row of kind
    ``error`` with its message."""
    if not len(rows) or not len(plan):
        return FIT_ROWS.empty_table()
    cases, parts = HotelCases(rows), {"pred": [], "coef": [], "diag": [], "error": []}
    stays, leads = rows["stay_date"].to_numpy(), rows["lead_time"].to_numpy()
    for p in plan.to_pylist():
        key = {name: p[name] for name in ("hotel_id", "split_iter", "family")}
        try:
            train, test = cases.places("train", p["split_iter"]), cases.places("test", p["split_iter"])
            places = np.concatenate([train, test])
            te = np.arange(len(places)) >= len(train)
            a = p["nb_dispersion"] if p["family"] == "negbin" else None
            pred, coefficients, diag = final_fit(cases.design(places, p["columns"]), cases.y[places], te, p["family"], p["alpha_selected"], a)
        except Exception as error:
            parts["error"].append((key, {"error": [f"{type(error).__name__}: {error}"]}))
            continue
        parts["pred"].append((key, {"stay_date": stays[test], "lead_time": leads[test], "y": cases.y[test], "pred": pred}))
        parts["coef"].append((key, coefficients))
        parts["diag"].append((key, diag))
    return pa.concat_tables([_fit_rows(kind, fits) for kind, fits in parts.items() if fits])
