"""Vectorized candidate generation and feature extraction for sequences of digit groups, using prefix sums.

Numeric tables produce almost one candidate per character, so per-candidate Python loops must be avoided. The
features match those of `candidates.extract_features`.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

from claimsieve.llm.batches import counts_to_offsets
from claimsieve.llm.personal_data.candidates import (
    CONTEXT_CHARS,
    CONTEXT_KEYWORDS,
    character_class,
    match_context_keywords,
)
from claimsieve.llm.personal_data.patterns import PII_KINDS

_IP, _CARD, _PHONE = map(PII_KINDS.index, ("ip", "card", "phone"))
_MAX_GROUPS = 7
_GROUPS_PER_BATCH = 4096
_NON_ASCII = 128
_IS_SEPARATOR = np.array(
    [chr(code_point) in " ()./-" for code_point in range(_NON_ASCII + 1)]
)
_MAY_BE_LETTER = np.array(
    [
        *(chr(code_point) in string.ascii_letters for code_point in range(_NON_ASCII)),
        True,
    ]
)
_ASCII_CLASSES = np.array(
    [character_class(chr(code_point)) for code_point in range(_NON_ASCII + 1)], np.uint8
)
_LUHN_DOUBLED = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)], np.uint8)


def find_number_candidates(
    text: str,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate start offsets, end offsets and features in batches of a few thousand.

    A sequence of up to seven consecutive digit groups is an IP address, card or phone number candidate if its
    digit count fits that kind. `text` must be padded with `CONTEXT_CHARS` newlines at both ends.
    """
    groups = _DigitGroups(text)
    for offset in range(0, len(groups.starts), _GROUPS_PER_BATCH):
        yield groups.describe(
            *groups.propose(
                np.arange(offset, min(offset + _GROUPS_PER_BATCH, len(groups.starts)))
            )
        )


class _DigitGroups:
    """The digit groups in a text, each with the gap that follows it. `*_before` attributes hold prefix sums."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.chars = np.minimum(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), _NON_ASCII
        ).astype(np.uint8)
        is_digit = (self.chars >= ord("0")) & (self.chars <= ord("9"))
        boundaries = np.flatnonzero(is_digit[1:] != is_digit[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.sizes = self.ends - self.starts
        self.digits, self.digits_before = self.chars[is_digit] - ord(
            "0"
        ), counts_to_offsets(self.sizes)
        self.non_separators = counts_to_offsets(~_IS_SEPARATOR[self.chars])
        self.letters = counts_to_offsets(_MAY_BE_LETTER[self.chars])

        gap_widths = np.append(self.starts, len(text))[1:] - self.ends
        gaps = np.stack(
            [
                np.where(gap_widths > offset, self.chars[self.ends + offset], 0)
                for offset in range(3)
            ]
        )
        is_defanged_dot = (gap_widths == 3) & (gaps.T == list(b"[.]")).all(axis=1)
        single_char_gaps = np.where(gap_widths == 1, gaps[0], 0)
        self.goes_on = is_defanged_dot | (gap_widths <= 2) & (
            _IS_SEPARATOR[gaps].sum(axis=0) == gap_widths
        )
        self.marks_before = {
            symbol: counts_to_offsets((gaps == ord(symbol)).sum(axis=0))
            for symbol in " -./[()"
        }
        self.plain_dots_before = counts_to_offsets(
            is_defanged_dot | (single_char_gaps == ord("."))
        )
        self.octets_before = counts_to_offsets(self._are_octets())
        self.dates_before = counts_to_offsets(self._begin_dates(single_char_gaps))
        is_odd = np.arange(len(self.digits)) % 2
        luhn_terms = [
            np.where(is_odd == parity, _LUHN_DOUBLED[self.digits], self.digits)
            for parity in (0, 1)
        ]
        self.luhn_sums = np.stack([counts_to_offsets(terms) for terms in luhn_terms])

    def propose(self, first_idx: np.ndarray) -> list[np.ndarray]:
        """Return the kind, first and last group, and min and max group size of candidates starting at `first_idx`."""
        candidates, last_idx, min_sizes, max_sizes = (
            [],
            first_idx,
            self.sizes[first_idx],
            self.sizes[first_idx],
        )
        for n_groups in range(1, _MAX_GROUPS + 1):
            n_digits = self.digits_before[last_idx + 1] - self.digits_before[first_idx]
            n_dots = (
                self.marks_before["."][last_idx] - self.marks_before["."][first_idx]
            )
            kind_masks = {
                _IP: (n_groups == 4) & (n_digits <= 12) & (n_dots == 3),
                _CARD: (n_digits >= 13) & (n_digits <= 19),
                _PHONE: (n_digits >= 7) & (n_digits <= 15),
            }
            for kind, mask in kind_masks.items():
                candidates.append(
                    [
                        np.full(mask.sum(), kind),
                        *(
                            values[mask]
                            for values in (first_idx, last_idx, min_sizes, max_sizes)
                        ),
                    ]
                )
            can_extend = self.goes_on[last_idx]
            first_idx, last_idx = first_idx[can_extend], last_idx[can_extend] + 1
            min_sizes = np.minimum(min_sizes[can_extend], self.sizes[last_idx])
            max_sizes = np.maximum(max_sizes[can_extend], self.sizes[last_idx])
        return [np.concatenate(column) for column in zip(*candidates)]

    def describe(
        self,
        kinds: np.ndarray,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        *min_max_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, end offsets and feature matrix for the candidates from `propose`."""
        starts, ends, n_groups = (
            self.starts[first_idx],
            self.ends[last_idx],
            last_idx - first_idx + 1,
        )
        symbol_counts = {
            symbol: prefix_sums[last_idx] - prefix_sums[first_idx]
            for symbol, prefix_sums in self.marks_before.items()
        }
        symbol_counts |= {symbol: np.zeros_like(kinds) for symbol in ":@+"}
        extend_left = kinds == _PHONE
        for _ in range(2):
            has_plus, has_paren = (
                extend_left & (self.chars[starts - 1] == ord(symbol)) for symbol in "+("
            )
            extend_left = has_plus | has_paren
            starts, symbol_counts["+"], symbol_counts["("] = (
                starts - extend_left,
                symbol_counts["+"] + has_plus,
                symbol_counts["("] + has_paren,
            )

        digit_starts = self.digits_before[first_idx]
        digit_ends = self.digits_before[last_idx + 1]
        n_octets = self.octets_before[last_idx + 1] - self.octets_before[first_idx]
        n_plain_dots = (
            self.plain_dots_before[last_idx] - self.plain_dots_before[first_idx]
        )
        prev_idx = np.maximum(first_idx - 1, 0)
        next_idx = np.minimum(last_idx + 1, len(self.starts) - 1)
        columns = [
            kinds,
            *(ends - starts, digit_ends - digit_starts, n_groups),
            *(
                self.sizes[first_idx],
                self.sizes[first_idx + n_groups // 2],
                self.sizes[last_idx],
                *min_max_sizes,
            ),
            *(symbol_counts[symbol] for symbol in " -./:[@+("),
            symbol_counts["("] != symbol_counts[")"],
            self.digits[digit_starts],
            (
                self.luhn_sums[digit_ends & 1, digit_ends]
                - self.luhn_sums[digit_ends & 1, digit_starts]
            )
            % 10
            == 0,
            (kinds == _IP) & (n_octets == 4) & (n_plain_dots == 3),
            self.dates_before[np.maximum(last_idx - 1, first_idx)]
            > self.dates_before[first_idx],
            *np.zeros((2, len(kinds)), np.uint8),
            *map(self._classes, (starts - 2, starts - 1, ends, ends + 1)),
            self._visible_digits(prev_idx, self.ends[prev_idx], starts),
            self._visible_digits(next_idx, ends, self.starts[next_idx]),
            *self._cues(kinds, starts),
        ]
        return (
            starts,
            ends,
            np.stack(
                [
                    np.minimum(column, np.uint8(255)).astype(np.uint8)
                    for column in columns
                ]
            ).T,
        )

    def _are_octets(self) -> np.ndarray:
        digit_ends = self.digits_before[1:]
        nonzero_before = counts_to_offsets(self.digits > 0)
        suffix_values = sum(
            np.where(self.sizes > n, self.chars[self.ends - 1 - n] & 15, 0)
            * np.int16(10**n)
            for n in range(3)
        )
        return (suffix_values <= 255) & (
            nonzero_before[digit_ends - np.minimum(self.sizes, 3)]
            == nonzero_before[digit_ends - self.sizes]
        )

    def _begin_dates(self, single_char_gaps: np.ndarray) -> np.ndarray:
        """Return a mask of the groups that start a year-month-day, day-month-year or month-day-year date."""
        first_digit = self.chars[self.starts] & 15
        second_digit = self.chars[self.starts + 1] & 15
        is_year = (self.sizes == 4) & np.isin(10 * first_digit + second_digit, (19, 20))
        is_month, is_day = (
            (self.sizes == 1) | (self.sizes == 2) & (first_digit <= max_digit)
            for max_digit in (1, 3)
        )
        same_separator = np.isin(single_char_gaps, list(b"-./")) & (
            single_char_gaps == np.roll(single_char_gaps, -1)
        )
        year_first = is_year & np.roll(is_month, -1) & np.roll(is_day, -2)
        year_last = is_day & np.roll(is_day, -1) & np.roll(is_year, -2)
        return same_separator & (year_first | year_last)

    def _classes(self, positions: np.ndarray) -> np.ndarray:
        chars = self.chars[positions]
        classes = _ASCII_CLASSES[chars]
        is_non_ascii = chars == _NON_ASCII
        unique_positions, inverse = np.unique(
            positions[is_non_ascii], return_inverse=True
        )
        classes[is_non_ascii] = np.array(
            [
                character_class(self.text[position])
                for position in unique_positions.tolist()
            ],
            np.uint8,
        )[inverse]
        return classes

    def _visible_digits(
        self, adjacent_idx: np.ndarray, gap_starts: np.ndarray, gap_ends: np.ndarray
    ) -> np.ndarray:
        """Count each adjacent group's digits within the context window, or 0 if the gap contains a non-separator."""
        gap_widths = gap_ends - gap_starts
        is_adjacent = (gap_widths >= 0) & (
            self.non_separators[gap_ends] == self.non_separators[gap_starts]
        )
        return (
            np.clip(CONTEXT_CHARS - gap_widths, 0, self.sizes[adjacent_idx])
            * is_adjacent
        )

    def _cues(self, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return two flags per candidate: preceded by a keyword for its kind, and preceded by a non-PII keyword."""
        with_letters = np.flatnonzero(
            self.letters[starts] > self.letters[starts - CONTEXT_CHARS]
        )
        unique_starts, inverse = np.unique(starts[with_letters], return_inverse=True)
        keyword_matches = [
            match_context_keywords(self.text[start - CONTEXT_CHARS : start])
            for start in unique_starts.tolist()
        ]
        match_matrix = np.array(keyword_matches, np.bool_).reshape(
            -1, len(CONTEXT_KEYWORDS)
        )
        keyword_flags = np.zeros((2, len(kinds)), np.bool_)
        keyword_flags[:, with_letters] = (
            match_matrix[inverse, kinds[with_letters]],
            match_matrix[inverse, -1],
        )
        return keyword_flags
