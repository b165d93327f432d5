"""Column expressions for SAX encoding.

Everything here builds Spark ``Column`` objects; nothing runs Python per row.
Two forms exist:

* unrolled scalar expressions on array elements (``W`` and ``N`` known when
  the plan is built), used for the per-window z-values and PAA columns, which
  whole-stage code generation compiles;
* SQL higher-order functions over the window array, used for words. The
  setting may be literals or columns (a parameter sweep, or a window that
  depends on the series length), the expression stays small whatever ``W``
  is, and it measured faster than the unrolled form once planning is counted.

Both compute the same thing in the same floating-point order:

* ``mean = (x0 + ... + x[W-1]) / W``, ``sd = sqrt(sum((x - mean)^2) / W)``;
* ``z = (x - mean) / (sd + 1e-10)``, or 0 everywhere when the window is flat;
* ``paa[j] = round(sum_i z[i] * overlap(i, j) / W, 9)``, the integer
  ``overlap(i, j) = max(0, min((i+1)N, (j+1)W) - max(iN, jW))`` splitting
  boundary points between bins, so every word has exactly ``N`` letters;
* the level of a value is the number of cut points strictly below it
  (right-closed intervals), and the letter is the alphabet's character there.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import overlap

#: Added to the deviation so a near-flat window does not divide by zero.
EPS = 1e-10
#: PAA values are rounded to this many places before they are compared with cut points.
PAA_DIGITS = 9


def _sum(cols):
    return reduce(operator.add, cols)


# ---------------------------------------------------------------------------
# Literal settings
# ---------------------------------------------------------------------------

def window_items(win: Column, window: int) -> list[Column]:
    return [win.getItem(i) for i in range(window)]


def window_mean_sd(xs: list[Column]) -> tuple[Column, Column]:
    w = len(xs)
    mean = _sum(xs) / F.lit(float(w))
    var = _sum([(x - mean) * (x - mean) for x in xs]) / F.lit(float(w))
    return mean, F.sqrt(var)


def is_flat(xs: list[Column]) -> Column:
    if len(xs) == 1:
        return F.lit(True)
    return F.greatest(*xs) == F.least(*xs)


def znorm_items(xs: list[Column]) -> list[Column]:
    mean, sd = window_mean_sd(xs)
    flat = is_flat(xs)
    return [F.when(flat, F.lit(0.0)).otherwise((x - mean) / (sd + F.lit(EPS))) for x in xs]


def paa_items(zs: list[Column], nbins: int) -> list[Column]:
    w = len(zs)
    out = []
    for j in range(nbins):
        terms = [zs[i] * F.lit(float(overlap(i, j, w, nbins))) for i in range(w) if overlap(i, j, w, nbins) > 0]
        out.append(F.round(_sum(terms) / F.lit(float(w)), PAA_DIGITS))
    return out


def level_of(value: Column, cuts: list[float]) -> Column:
    """Number of cut points strictly below ``value``."""
    return _sum([(value > F.lit(float(c))).cast("int") for c in cuts])


def letter_of(value: Column, cuts: list[float], alphabet: str) -> Column:
    return F.lit(alphabet).substr(level_of(value, cuts) + F.lit(1), F.lit(1))


def sax_word(win: Column, window: int, nbins: int, cuts: list[float], alphabet: str) -> Column:
    """SAX word of a window array of exactly ``window`` finite values (unrolled scalar form)."""
    paa = paa_items(znorm_items(window_items(win, window)), nbins)
    return F.concat(*[letter_of(p, cuts, alphabet) for p in paa])


def window_word(df_col: str, window: int, nbins: int, cuts: list[float], alphabet: str) -> Column:
    """SAX word of the window array in column ``df_col``.

    Uses the compact lambda form: measured faster than the unrolled scalar
    form once planning time is counted, and its size does not grow with ``W``.
    """
    return window_word_expr(df_col, window, nbins, cuts, alphabet)


def window_paa(win: Column, window: int, nbins: int) -> Column:
    return F.array(*paa_items(znorm_items(window_items(win, window)), nbins))


def window_znorm(win: Column, window: int) -> tuple[Column, Column, Column]:
    """``(mean, sd, z array)`` of a window array."""
    xs = window_items(win, window)
    mean, sd = window_mean_sd(xs)
    return mean, sd, F.array(*znorm_items(xs))


# ---------------------------------------------------------------------------
# Column-driven settings (higher-order functions)
# ---------------------------------------------------------------------------

def _q(name: str) -> str:
    return f"`{name}`"


def let(col: Column, fn) -> Column:
    """Evaluate ``col`` once and pass it to ``fn`` as a lambda variable.

    Catalyst may inline a computed column into every reference inside a
    lambda; binding it through a one-element ``transform`` evaluates it once.
    """
    return F.element_at(F.transform(F.array(col), fn), 1)


def let_sql(expr: str, var: str, body: str) -> str:
    """SQL form of :func:`let`: ``body`` sees ``expr`` evaluated once as ``var``."""
    return f"element_at(transform(array({expr}), {var} -> {body}), 1)"






def _word_of_win(W: str, N: str, C: str, AL: str) -> str:
    """SQL for the word of a lambda-bound window array ``win`` (settings as SQL expressions)."""
    z = f"((win[i] - m) / (sqrt(q / {W}) + {EPS}))"
    ov = f"greatest(0, least((i + 1) * {N}, (j + 1) * {W}) - greatest(i * {N}, j * {W}))"
    lo = f"(j * {W}) div {N}"
    hi = f"((j + 1) * {W} + {N} - 1) div {N} - 1"
    paa_j = (
        f"round(aggregate(sequence({lo}, {hi}), CAST(0 AS DOUBLE), (a3, i) -> a3 + {z} * {ov}, a4 -> a4 / {W}), "
        f"{PAA_DIGITS})"
    )
    letter = f"substring({AL}, size(filter({C}, c -> c < p)) + 1, 1)"
    flat_word = f"array_join(array_repeat(substring({AL}, size(filter({C}, c -> c < CAST(0 AS DOUBLE))) + 1, 1), {N}), '')"
    return (
        f"IF(array_max(win) = array_min(win), {flat_word}, "
        f"aggregate(win, CAST(0 AS DOUBLE), (a1, x1) -> a1 + x1, sm -> "
        f"element_at(transform(array(sm / {W}), m -> "
        f"aggregate(win, CAST(0 AS DOUBLE), (a2, x2) -> a2 + (x2 - m) * (x2 - m), q -> "
        f"array_join(transform(sequence(0, {N} - 1), j -> "
        f"element_at(transform(array({paa_j}), p -> {letter}), 1)), ''))), 1)))"
    )


def words_expr(values: str, length: str, w: str, s: str, n: str, cuts: str, alphabet: str) -> Column:
    """Array of the SAX words of every full window of a series, in window order.

    All arguments are column names, so the setting may vary by row.  Each
    window is bound once (``transform`` over a one-element array acts as a
    ``let``), then normalized, reduced to ``N`` bins and quantized.  The whole
    series is encoded inside its own row: no shuffle is needed.
    """
    V, L, W, S, N, C, AL = (_q(x) for x in (values, length, w, s, n, cuts, alphabet))
    nwin = f"IF({L} >= {W}, ({L} - {W}) div {S} + 1, 0)"
    body = (
        f"IF({nwin} > 0, transform(sequence(0, {nwin} - 1), k -> "
        f"element_at(transform(array(slice(vv, k * {S} + 1, {W})), win -> {_word_of_win(W, N, C, AL)}), 1)), "
        f"CAST(array() AS ARRAY<STRING>))"
    )
    return F.expr(let_sql(V, "vv", body))


def window_word_expr(win: str, window: int, nbins: int, cuts: list[float], alphabet: str) -> Column:
    """Word of one window array column with literal settings, as higher-order functions.

    Used for long windows, where the fully unrolled scalar form of
    :func:`sax_word` grows past what code generation can compile.
    """
    cut_arr = "array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cuts) + ")"
    body = _word_of_win(str(window), str(nbins), cut_arr, f"'{alphabet}'")
    return F.expr(let_sql(_q(win), "win", body))


def window_count_expr(length: Column, w: Column, s: Column) -> Column:
    """Number of full windows: ``floor((L - W) / S) + 1``, or 0 when ``L < W``."""
    return F.when(length >= w, F.floor((length - w) / s).cast("int") + 1).otherwise(F.lit(0))


def window_starts(length: Column, w: Column, s: Column) -> Column:
    """Array of window indices ``0 .. count-1`` (empty when there is none)."""
    cnt = window_count_expr(length, w, s)
    return F.when(cnt > 0, F.sequence(F.lit(0), cnt - 1)).otherwise(F.array().cast("array<int>"))


def first_bad_windowed_pos(values: str, length: str, w: str, s: str) -> Column:
    """Smallest windowed position holding a null, NaN or infinity (null when none).

    Position ``p`` is windowed when the last window starting at or before it
    (capped at the last full window) still covers it.
    """
    values, length, w, s = _q(values), _q(length), _q(w), _q(s)
    nwin = f"IF({length} >= {w}, ({length} - {w}) div {s} + 1, 0)"
    bad = "(b.v[p] IS NULL OR isnan(b.v[p]) OR abs(b.v[p]) = double('Infinity'))"
    covered = f"(p - least(p div b.s, b.n - 1) * b.s < b.w)"
    body = (
        "IF(b.n = 0, CAST(NULL AS INT), "
        f"array_min(filter(sequence(0, b.l - 1), p -> {bad} AND {covered})))"
    )
    bound = f"named_struct('v', {values}, 'l', {length}, 'n', {nwin}, 's', {s}, 'w', {w})"
    return F.expr(let_sql(bound, "b", body))


def bad_value_reason(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.isnan(value), F.lit("nan"))
        .when(F.abs(value) == F.lit(float("inf")), F.lit("infinite"))
    )


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def all_finite(values: Column) -> Column:
    """True when every element of the array is finite (the array is evaluated once)."""
    return let(values, lambda v: F.forall(v, is_finite))


# ---------------------------------------------------------------------------
# Hashing and word distances
# ---------------------------------------------------------------------------

def md5_bucket_sign(word: Column, buckets: int = 1 << 20) -> tuple[Column, Column]:
    """Bucket and sign from the first 4 bytes of the word's MD5, big-endian unsigned."""
    h = F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("long")
    bucket = (h % F.lit(buckets)).cast("int")
    sign = F.when(h < F.lit(1 << 31), F.lit(1)).otherwise(F.lit(-1))
    return bucket, sign


def mindist_expr(word1: str, word2: str, alphabet: str, cuts: list[float], scale: float | None = None) -> Column:
    """Symbolic lower-bound distance of two equal-length words over ``alphabet``.

    For levels ``p <= q`` at one position the gap is 0 when ``q - p <= 1``,
    else ``cut[q] - cut[p+1]`` (1-based cuts).  Words of unequal length give null.
    ``scale`` multiplies the result (``sqrt(W / N)`` for the true lower bound).
    """
    cut_arr = "array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cuts) + ")"
    a, b = _q(word1), _q(word2)
    lv = f"(instr('{alphabet}', substring({a}, k, 1)) - 1)"
    lw = f"(instr('{alphabet}', substring({b}, k, 1)) - 1)"
    lo, hi = f"least({lv}, {lw})", f"greatest({lv}, {lw})"
    gap = f"IF({hi} - {lo} <= 1, CAST(0 AS DOUBLE), element_at({cut_arr}, {hi}) - element_at({cut_arr}, {lo} + 1))"
    expr = (
        f"IF(length({a}) <> length({b}), CAST(NULL AS DOUBLE), "
        f"sqrt(aggregate(sequence(1, length({a})), CAST(0 AS DOUBLE), (acc, k) -> acc + {gap} * {gap})))"
    )
    col = F.expr(expr)
    return col * F.lit(scale) if scale is not None else col
