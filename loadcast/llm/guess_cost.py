"""Estimate the guesses needed to crack a password when patterns are tried before brute force (after Wheeler, 2016).

Costs are log10 guess counts, so they are additive across segments.
"""

import re
from collections.abc import Iterable, Iterator
from math import comb, log10
from string import ascii_lowercase, digits
from typing import NamedTuple

# Well-known weak passwords and their stems, in descending order of frequency.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon secret login master football baseball sunshine princess "
    "shadow superman batman trustno hunter freedom whatever starwars summer winter spring autumn hello root guest "
    "test pass love"
).split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above it.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_NEIGHBOUR_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEYS = {
    key: (row, column, is_shifted)
    for is_shifted, layout in enumerate((_KEY_ROWS, _SHIFTED_ROWS))
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}

# Maps common leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("4@3!10$57", "aaeiiosst"))

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE = re.compile(
    "|".join(
        separator.join(order) for order in _DATE_ORDERS for separator in ("", "[-./]")
    )
)
_FULL_YEAR = re.compile("(?:19|20)[0-9]{2}")
_YEAR_COUNT = 200

# Longer patterns are matched as multiple segments, which keeps the search linear in the password length.
MAX_PATTERN_LENGTH = 64
MAX_REPEAT_UNIT = 12

# At each segment boundary, the attacker must also guess which of the five segment types comes next.
CONCATENATION_COST = log10(5)


class PasswordSegment(NamedTuple):
    """A span of a password and its cost. `kind` is `common`, `word`, `date`, `repeat`, `walk` or `brute`."""

    kind: str
    start: int
    end: int
    cost: float


class _Path(NamedTuple):
    """The lowest-cost segmentation of a prefix so far: its `last` segment and a backpointer, `before`."""

    cost: float
    last: PasswordSegment | None = None
    before: "_Path | None" = None


class GuessCostEstimator:
    """Scores passwords against a ranked dictionary: common passwords, then `words` (lowercase, most frequent first)."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys([*COMMON_PASSWORDS, *words]), start=2
            )
        }
        self._prefixes = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def cheapest(self, password: str) -> tuple[float, list[PasswordSegment]]:
        """Return the cost and segments of the minimum-cost segmentation of `password`. An empty string costs 0.

        Only paths that can still be extended are retained, so a long input needs little more memory than its result.
        """
        cost_per_char = log10(alphabet_size(password))
        paths = {0: _Path(-CONCATENATION_COST)}

        def update_best_path(prefix_path: _Path, segment: PasswordSegment) -> None:
            total_cost = prefix_path.cost + CONCATENATION_COST + segment.cost
            if segment.end not in paths or total_cost < paths[segment.end].cost:
                paths[segment.end] = _Path(total_cost, segment, prefix_path)

        # Brute force has a constant cost per character, so only its best start position so far needs tracking.
        brute_start, brute_prefix = 0, paths[0]
        for start in range(len(password)):
            current_path = paths.pop(start)
            if (
                current_path.cost
                < brute_prefix.cost + (start - brute_start) * cost_per_char
            ):
                brute_start, brute_prefix = start, current_path
            for segment in self.patterns_at(password, start):
                update_best_path(current_path, segment)
            update_best_path(
                brute_prefix,
                PasswordSegment(
                    "brute",
                    brute_start,
                    start + 1,
                    (start + 1 - brute_start) * cost_per_char,
                ),
            )

        segments, path = [], paths[len(password)]
        while path.last:
            segments.append(path.last)
            path = path.before
        return max(paths[len(password)].cost, 0.0), segments[::-1]

    def patterns_at(self, password: str, start: int) -> Iterator[PasswordSegment]:
        """Yield every dictionary word, date, repeat, keyboard walk and sequence that begins at `start`."""
        ahead = password[start : start + MAX_PATTERN_LENGTH]
        for matcher in (
            self._words,
            _match_dates,
            self._repeats,
            _match_keyboard_walks,
            _match_sequences,
        ):
            for kind, length, cost in matcher(ahead):
                yield PasswordSegment(kind, start, start + length, cost)

    def _words(self, ahead: str) -> Iterator[tuple[str, int, float]]:
        word, n_upper, n_leet = "", 0, 0
        for length, character in enumerate(ahead, start=1):
            word += _LEET_SUBSTITUTIONS.get(character, character.lower())
            if word not in self._prefixes:
                return
            n_upper = n_upper + character.isupper()
            n_leet = n_leet + (character in _LEET_SUBSTITUTIONS)
            if word in self._ranks:
                is_common_casing = n_upper == length - n_leet or (
                    n_upper == 1 and ahead[0].isupper()
                )
                case_variants = (
                    2 if n_upper and is_common_casing else comb(length, n_upper)
                )
                kind = "common" if word in COMMON_PASSWORDS else "word"
                yield kind, length, log10(self._ranks[word] * case_variants * 2**n_leet)

    def _repeats(self, ahead: str) -> Iterator[tuple[str, int, float]]:
        for unit_length in range(1, min(MAX_REPEAT_UNIT, len(ahead) // 2) + 1):
            unit = ahead[:unit_length]
            if ahead.startswith(unit, unit_length) and unit not in (unit + unit)[1:-1]:
                unit_cost, n_repeats = self.cheapest(unit)[0], 1
                while ahead.startswith(unit, n_repeats * unit_length):
                    n_repeats += 1
                    yield "repeat", n_repeats * unit_length, unit_cost + log10(
                        n_repeats
                    )


def alphabet_size(password: str) -> int:
    """Return the brute-force alphabet size for the character classes present in `password`."""
    classes = {(c.islower(), c.isupper(), c.isdigit()) for c in set(password)}
    return (
        sum(
            10 if is_digit else 26 if is_lower or is_upper else 33
            for is_lower, is_upper, is_digit in classes
        )
        or 1
    )


def _match_dates(ahead: str) -> Iterator[tuple[str, int, float]]:
    if _FULL_YEAR.match(ahead):
        yield "date", 4, log10(_YEAR_COUNT)
    if _DATE.match(ahead):
        for length in range(6, min(len(ahead), 10) + 1):
            if _DATE.fullmatch(ahead, 0, length):
                yield "date", length, log10(
                    365 * _YEAR_COUNT * (1 if ahead[:length].isdigit() else 3)
                )


def _match_keyboard_walks(ahead: str) -> Iterator[tuple[str, int, float]]:
    """Match runs of adjacent keys. The cost covers the starting key, length, direction changes and Shift toggles."""
    cost, direction = log10(len(_KEYS) / 2), None
    for length in range(2, len(ahead) + 1):
        prev = _KEYS.get(ahead[length - 2])
        curr = _KEYS.get(ahead[length - 1])
        if (
            not prev
            or not curr
            or (step := (curr[0] - prev[0], curr[1] - prev[1])) not in _NEIGHBOUR_STEPS
        ):
            return
        cost += (step != direction) * log10(len(_NEIGHBOUR_STEPS)) + (
            curr[2] != prev[2]
        ) * log10(2)
        direction = step
        if length >= 3:
            yield "walk", length, cost + log10(length)


def _match_sequences(ahead: str) -> Iterator[tuple[str, int, float]]:
    for sequence in (ascii_lowercase, ascii_lowercase[::-1], digits, digits[::-1]):
        length = 3
        while length <= len(ahead) and ahead[:length].lower() in sequence:
            yield "walk", length, log10(2 * len(sequence) * length)
            length += 1
