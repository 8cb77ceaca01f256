"""Convert texts to templates with typed placeholders for numbers, names and units, and hash their n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartloom.llm.texts import Tokens, to_list_array, concat_ranges, split_words

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)
PLACEHOLDERS = ["", "<number>", "<unit>", "<name>", "<pronoun>"]
MIN_LITERALS = 2
WINDOWS_SCHEMA = (
    "n_tokens bigint, n_steps bigint, step bigint, start bigint, stop bigint, width bigint, key bigint, "
    "slots array<bigint>, strict boolean"
)

# Variants of each arithmetic operator, and punctuation that ends a sentence even without a trailing space.
_OPERATOR_VARIANTS = ["+", "-−–", "*×·⋅", "/÷", "^", "=", "<", ">", "≤", "≥", "≠"]
_TERMINATORS = "!?。！？："
_SYMBOL_CODES = {
    symbol: ord(variants[0]) for variants in _OPERATOR_VARIANTS for symbol in variants
} | dict.fromkeys(_TERMINATORS, -1)
# A token is a number with its separators, a run of letters, or a unit symbol. Operators and terminators are also
# captured; everything else is dropped.
_TOKEN_PATTERN = (
    r"(?s)(\pN+(?:[.,:/]\pN+)*|[\pL\pM]+|[\p{Sc}%°"
    + "".join(_SYMBOL_CODES).replace("-", r"\-")
    + "])|."
)
_CLAUSE_END_PATTERN = r"[.,;:!?][^\pL\pN]*$"
_SENTENCE_END_PATTERN = r"[.:…][^\pL\pN]*$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Unit names also match with a plural "s".
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram tonne ton ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree volt watt joule newton calorie
""".split()
UNIT_SYMBOLS = """
    mm cm m km inch inches ft foot feet mg g kg oz lb lbs ml l ms sec min h hr hrs
    yen usd eur gbp $ € £ ¥ % percent ° mph kph kw kwh hz kb mb gb
""".split()
# English pronouns that may change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself".split()
# Common first words of English sentences and questions, which are not names even when capitalized.
SENTENCE_STARTERS = """
    a an the this that these those each every all some no i you it we they its their there
    what which who whose when where why how if then so and but or as at after before by for from in of on to with
    is are was were do does did has have can will find calculate compute solve suppose given let
""".split()


class _Steps(NamedTuple):
    """Half-open token ranges ``[start, stop)`` of the steps, in text order. An operator's range is empty."""

    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class Templates:
    """Lowercased tokens for a batch of texts, with the token kind of each vocabulary entry.

    Texts are segmented into *steps*. In verbatim form, each token is one step. In template form, a multi-token
    value ("Mary Ann", "twenty-five", "km/h") is also a single step; ``heads`` marks the first token of each step.

    Both forms also have a *strict* mode, in which each arithmetic operator is its own literal step and values
    never span an operator or line break. ``signs`` holds the code point of the operator before each token, or 0.
    ``breaks`` marks whether a line or sentence boundary precedes each token, with an extra entry for the end.
    """

    tokens: Tokens
    kinds: np.ndarray
    heads: np.ndarray
    signs: np.ndarray
    breaks: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Templates:
        """Build templates. A name is a capitalized word that is not a number, unit, pronoun or sentence starter."""
        tokens, is_clause_start, signs, breaks = _tokenise(texts)
        lower_vocab = pc.utf8_lower(tokens.vocabulary)

        def is_in(words: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(lower_vocab, pa.array(words, lower_vocab.type)))

        is_number = np.asarray(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(lower_vocab, 0, 1))
        ) | is_in(NUMBER_WORDS)
        is_unit = is_in(
            [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
        )
        is_name = np.asarray(pc.utf8_is_title(tokens.vocabulary)) & ~is_in(
            SENTENCE_STARTERS
        )
        kinds = np.select(
            [is_number, is_unit, is_in(PRONOUNS), is_name],
            [NUMBER, UNIT, PRONOUN, NAME],
            LITERAL,
        )
        token_kinds = kinds.astype(np.int8)[tokens.ids]
        heads = (
            (token_kinds == LITERAL)
            | (token_kinds != np.roll(token_kinds, 1))
            | is_clause_start
        )
        # Keep operators only between numbers, units or single letters, and not inside "twenty-five" or "km/h".
        is_operand = (
            is_number | is_unit | (np.asarray(pc.utf8_length(lower_vocab)) == 1)
        )[tokens.ids]
        is_word = np.asarray(pc.utf8_is_alpha(lower_vocab))[tokens.ids]
        is_compound = (
            ~heads
            & is_word
            & np.roll(is_word, 1)
            & ((signs == ord("-")) | (signs == ord("/")))
        )
        signs = signs * (
            is_operand & np.roll(is_operand, 1) & ~is_clause_start & ~is_compound
        )
        # The German sharp s uppercases to "SS", so case-fold it to "ss" to match all-caps copies.
        casefolded_vocab = pc.replace_substring(lower_vocab, "ß", "ss")
        return cls(
            Tokens(casefolded_vocab, tokens.ids, tokens.owners, tokens.n_texts),
            kinds,
            heads,
            signs,
            breaks,
        )

    def n_steps(self) -> pa.Array:
        """Return a list of step counts per text, one for each combination of form and mode."""
        segmentations = (
            self._steps(templated, strict)
            for templated in (False, True)
            for strict in (False, True)
        )
        counts = np.column_stack(
            [self.tokens.count(steps.starts) for steps in segmentations]
        )
        return to_list_array(counts.ravel(), np.full(len(counts), counts.shape[1]))

    def windows(
        self,
        widths: Sequence[int],
        select_indices: Callable[[np.ndarray], np.ndarray],
        floor: int,
    ) -> Iterator[dict]:
        """Yield sliding windows of each width (in steps) as dicts of columns.

        ``select_indices`` takes the window hashes and returns the indices of the windows to keep.

        A window begins at ``step`` and covers the token range ``[start, stop)``. Verbatim windows have empty
        ``slots``. Template windows store their hashed placeholder values in ``slots``, and are emitted only if
        they contain a placeholder and at least two literal steps.

        Windows narrower than ``floor`` use strict mode and are emitted only if they span whole lines or
        sentences. All others use non-strict mode, plus strict mode for texts where the two differ.
        """
        ids = self.tokens.ids
        text_indices = self.tokens.owners
        vocabulary = self.tokens.vocabulary
        text_starts = np.append(0, np.cumsum(self.tokens.count()))
        verbatim_hashes = _hash_tokens(np.asarray(vocabulary.cast(pa.large_binary())))
        template_hashes = np.where(
            self.kinds == LITERAL,
            verbatim_hashes,
            _hash_tokens(map(str.encode, PLACEHOLDERS))[self.kinds],
        )
        # A slot value is the sum of its token hashes. All pronouns share a hash, as "her" can replace "him" or "his".
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(
                np.where(self.kinds == PRONOUN, template_hashes, verbatim_hashes)[ids]
            ),
        )

        def build_windows(
            segmentation: _Steps, templated: bool, strict: bool, width: int
        ) -> dict:
            starts, stops = segmentation
            hashes = (template_hashes if templated else verbatim_hashes)[ids[starts]]
            if strict:
                # Invert the hashes so that a strict window never matches a non-strict one.
                hashes = np.where(
                    starts == stops, self.signs[starts].astype(np.uint64), ~hashes
                )
            keys = _hash_windows(hashes, width)
            steps = select_indices(keys)
            steps = steps[
                text_indices[starts[steps]] == text_indices[starts[steps + width - 1]]
            ]
            if width < floor:
                steps = steps[
                    self.breaks[starts[steps]] & self.breaks[stops[steps + width - 1]]
                ]
            start, stop = (
                bounds[steps[:, None] + np.arange(width)] for bounds in segmentation
            )
            is_slot = (self.kinds[ids[start]] != LITERAL) & (start < stop) & templated
            if templated:
                is_informative = is_slot.any(axis=1) & (
                    (~is_slot).sum(axis=1) >= MIN_LITERALS
                )
                steps, start, stop, is_slot = (
                    steps[is_informative],
                    start[is_informative],
                    stop[is_informative],
                    is_slot[is_informative],
                )
            text_index = text_indices[start[:, 0]]
            step_offsets = np.searchsorted(starts, text_starts)
            return {
                "owner": text_index,
                "n_tokens": np.diff(text_starts)[text_index],
                "n_steps": np.diff(step_offsets)[text_index],
                "step": steps - step_offsets[text_index],
                "start": start[:, 0] - text_starts[text_index],
                "stop": stop[:, -1] - text_starts[text_index],
                "width": np.full(len(steps), width),
                "key": keys[steps].view(np.int64),
                "slots": to_list_array(
                    (prefix_sums[stop] - prefix_sums[start])[is_slot].view(np.int64),
                    is_slot.sum(axis=1),
                ),
                "strict": np.full(len(steps), strict),
            }

        for templated in (False, True):
            non_strict_steps = self._steps(templated, False)
            strict_steps = self._steps(templated, True)
            differs = (
                self.tokens.count(non_strict_steps.starts)
                != self.tokens.count(strict_steps.starts)
            )[text_indices[strict_steps.starts]]
            for width in widths:
                if width < floor:
                    yield build_windows(strict_steps, templated, True, width)
                else:
                    yield build_windows(non_strict_steps, templated, False, width)
                    yield build_windows(
                        _Steps(
                            strict_steps.starts[differs], strict_steps.stops[differs]
                        ),
                        templated,
                        True,
                        width,
                    )

    def _steps(self, templated: bool, strict: bool) -> _Steps:
        is_step_start = self.heads if templated else np.ones_like(self.heads)
        starts = np.flatnonzero(
            is_step_start | self.breaks[:-1] | (self.signs > 0)
            if strict
            else is_step_start
        )
        if strict:
            operator_positions = np.flatnonzero(self.signs)
            starts = np.insert(
                starts, np.searchsorted(starts, operator_positions), operator_positions
            )
        return _Steps(starts, np.append(starts, len(is_step_start))[1:])


def _tokenise(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, a mask of text or clause starts, the first operator before each token, and ``breaks``.

    Texts are split on whitespace. Each distinct word that contains non-letters is then split further, only once.
    """
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words.vocabulary))
    non_alpha_words = words.vocabulary.filter(has_non_alpha)
    spaced_words = pc.replace_substring_regex(non_alpha_words, _TOKEN_PATTERN, r"\1 ")
    parts = split_words(
        pc.replace_with_mask(words.vocabulary, has_non_alpha, spaced_words)
    )
    n_parts = parts.count()
    lengths = n_parts[words.ids]
    part_ids = parts.ids[
        concat_ranges((np.cumsum(n_parts) - n_parts)[words.ids], lengths)
    ]
    symbol_indices = pc.index_in(
        parts.vocabulary, pa.array(list(_SYMBOL_CODES), parts.vocabulary.type)
    )
    symbol_codes = np.asarray(
        pa.array(list(_SYMBOL_CODES.values()), pa.int16())
        .take(symbol_indices)
        .fill_null(0)
    )[part_ids]
    is_token = symbol_codes == 0
    line_indices = np.repeat(words.owners, lengths)[is_token]
    text_indices = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())[
        line_indices
    ]
    tokens = Tokens(parts.vocabulary, part_ids[is_token], text_indices, len(texts))
    token_offsets = np.append(0, np.cumsum(is_token))
    word_ends = token_offsets[np.cumsum(lengths)]

    def find_boundaries(end_pattern: str) -> np.ndarray:
        is_match = np.zeros(len(words.vocabulary), bool)
        is_boundary = np.zeros(len(text_indices) + 1, bool)
        is_match[np.asarray(has_non_alpha)] = np.asarray(
            pc.match_substring_regex(non_alpha_words, end_pattern)
        )
        is_boundary[
            np.r_[0, np.cumsum(tokens.count()), word_ends[is_match[words.ids]]]
        ] = True
        return is_boundary

    breaks = find_boundaries(_SENTENCE_END_PATTERN)
    signs = np.zeros(len(text_indices) + 1, np.int16)
    breaks[
        np.r_[
            np.flatnonzero(np.diff(line_indices)) + 1,
            token_offsets[np.flatnonzero(symbol_codes < 0)],
        ]
    ] = True
    first_operators = np.flatnonzero((symbol_codes > 0) & np.roll(is_token, 1))
    signs[token_offsets[first_operators]] = symbol_codes[first_operators]
    return tokens, find_boundaries(_CLAUSE_END_PATTERN)[:-1], signs[:-1], breaks


def _hash_tokens(tokens) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    keys = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        keys += hashes[offset : offset + len(keys)]
        keys *= _HASH_MULTIPLIER
    return keys
