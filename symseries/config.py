"""Encoding settings and the Gaussian alphabet.

A SAX setting is a window ``W`` (points per word), a stride ``S`` (points
between window starts, ``W`` by default), ``N`` letters per word and an
alphabet of ``A`` letters.  Letter ``k`` of the alphabet stands for level
``k``; the levels are the ``A`` equal-probability intervals of the standard
normal distribution, cut at ``round(inverse_cdf(k / A), 2)``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from statistics import NormalDist

#: Default alphabet when neither a size nor letters are given.
DEFAULT_ALPHABET = "ABCDE"
#: Alphabet sizes the Gaussian table supports.
MIN_ALPHABET, MAX_ALPHABET = 3, 20


def cut_points(size: int) -> list[float]:
    """The ``size - 1`` cut points of a Gaussian alphabet, rounded to 2 places."""
    if not MIN_ALPHABET <= size <= MAX_ALPHABET:
        raise ValueError(f"alphabet size {size} is outside {MIN_ALPHABET}..{MAX_ALPHABET}")
    nd = NormalDist()
    return [round(nd.inv_cdf(k / size), 2) + 0.0 for k in range(1, size)]


def level_values(size: int) -> list[float]:
    """Representative value of each level: interval midpoint, outer levels take their cut."""
    cuts = cut_points(size)
    vals = [cuts[0]]
    vals += [(lo + hi) / 2 for lo, hi in zip(cuts, cuts[1:])]
    vals.append(cuts[-1])
    return vals


def overlap(i: int, j: int, window: int, nbins: int) -> int:
    """Integer share of window offset ``i`` in bin ``j`` (in units of 1/N of a point)."""
    return max(0, min((i + 1) * nbins, (j + 1) * window) - max(i * nbins, j * window))




@dataclass(frozen=True)
class SaxConfig:
    """One encoding setting, with stride and alphabet resolved."""

    window: int
    nbins: int
    alphabet: str = DEFAULT_ALPHABET
    stride: int | None = None

    def __post_init__(self):
        if self.stride is None:
            object.__setattr__(self, "stride", self.window)
        reason = check_setting(self.window, self.stride, self.nbins, len(self.alphabet), self.alphabet)
        if reason:
            raise ValueError(f"invalid setting: {reason}")

    @property
    def size(self) -> int:
        return len(self.alphabet)

    @property
    def cuts(self) -> list[float]:
        return cut_points(self.size)

    @classmethod
    def of(cls, window: int, nbins: int, size: int | None = None, alphabet: str | None = None,
           stride: int | None = None) -> "SaxConfig":
        """Resolve a size and/or alphabet the way stored settings do; both must agree."""
        size_, alpha = resolve_alphabet(size, alphabet)
        if size is not None and alphabet is not None and len(alphabet) != size:
            raise ValueError("alphabet size and alphabet disagree")
        return cls(window=window, nbins=nbins, alphabet=alpha, stride=stride)




def resolve_alphabet(size: int | None, alphabet: str | None) -> tuple[int, str]:
    if size is None and alphabet is None:
        return len(DEFAULT_ALPHABET), DEFAULT_ALPHABET
    if alphabet is not None:
        return (size if size is not None else len(alphabet)), alphabet
    return size, string.ascii_uppercase[: max(size, 0)]


def check_setting(window, stride, nbins, size, alphabet, given_size=None) -> str | None:
    """First reason a setting is unusable, or None."""
    if window is None or nbins is None or window < 1 or (stride is not None and stride < 1) or nbins < 1:
        return "bad_window"
    if given_size is not None and alphabet is not None and len(alphabet) != given_size:
        return "size_mismatch"
    if not MIN_ALPHABET <= size <= MAX_ALPHABET:
        return "size_out_of_range"
    if len(set(alphabet)) != len(alphabet):
        return "repeated_letter"
    return None


#: The shipped setting: window 4, stride 4, five letters over ABCDE.
SHIPPED = SaxConfig(window=4, nbins=5, alphabet="ABCDE")
