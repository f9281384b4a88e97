"""Detect license names and notices in documents using one word-level suffix automaton over all templates.

Streaming a text through the automaton gives its matching statistics: for each word, the longest substring of any
template that ends there. Long matches are aligned to their templates and chained in order, so a notice is still
detected when names, years or a few words differ.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trisketch.llm.corpus import broadcast_with_classes, text_bytes
from trisketch.llm.license_templates import TEMPLATES, LicenseTemplate
from trisketch.llm.suffix_automaton import SuffixAutomaton
from trisketch.llm.text import (
    SPLIT_AT_PUNCTUATION,
    TextBatch,
    WordBatch,
    to_list_array,
    iter_text_batches,
)
from trisketch.validation import require_positive

FINDING_SCHEMA = "STRUCT<template: INT, label: STRING, first_word: BIGINT, start: BIGINT, end: BIGINT, coverage: DOUBLE>"


class MatchChain(NamedTuple):
    """A word span ``[first, end)`` that matches ``covered`` words of a template, ending at template offset ``reached``."""

    first: int
    end: int
    template: int
    reached: int
    covered: int


class LicenseScanner:
    """A suffix automaton over the templates, with states mapped to template end offsets. Word ids index ``vocabulary``."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self.templates = templates
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        word_to_id: dict[bytes, int] = {}
        template_words = (
            template.text.encode().translate(SPLIT_AT_PUNCTUATION).split()
            for template in templates
        )
        sequences = [
            [word_to_id.setdefault(word, len(word_to_id)) for word in words]
            for words in template_words
        ]
        self.vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self.sizes = [len(sequence) for sequence in sequences]
        self.shortest = min([min_match, *filter(None, self.sizes)])
        self.automaton = SuffixAutomaton(sequences)
        self.last_words = self.automaton.suffix_states(min_match)
        self.whole_at = defaultdict(list)
        self.places = defaultdict(list)
        for template_id, sequence in enumerate(sequences):
            states = [
                state for state, _ in self.automaton.matching_statistics(sequence)
            ]
            if templates[template_id].verbatim or len(sequence) <= min_match:
                for state in states[-1:]:
                    self.whole_at[state].append(template_id)
            else:
                for end, state in enumerate(states[min_match - 1 :], min_match):
                    self.places[self.last_words[state]].append((template_id, end))

    def _known_runs(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(text index, start, word ids)`` per run of in-vocabulary words. Other words reset the automaton."""
        word_ids = np.asarray(
            pc.index_in(words.values(), self.vocabulary).fill_null(-1)
        )
        in_vocab = word_ids >= 0
        continues_run = np.append(False, in_vocab) & np.append(in_vocab, False)
        continues_run[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        starts, ends = (
            starts[ends - starts >= self.shortest],
            ends[ends - starts >= self.shortest],
        )
        for text_index, start, end in zip(
            words.text_of(starts).tolist(), starts.tolist(), ends.tolist()
        ):
            yield text_index, start, word_ids[start:end].tolist()

    def _matches(
        self, runs: Iterable[tuple[int, int, list[int]]]
    ) -> tuple[list[MatchChain], list[MatchChain]]:
        """Return a text's verbatim matches, and its maximal matches of at least ``min_match`` words in other templates."""
        exact_matches = []
        match_starts = {}
        suffix_links = self.automaton.link
        for _, run_start, word_ids in runs:
            for end, (state, length) in enumerate(
                self.automaton.matching_statistics(word_ids), run_start + 1
            ):
                if length >= self.min_match:
                    for template_id, template_end in self.places.get(
                        self.last_words[state], ()
                    ):
                        start = match_starts.pop(
                            (end - 1, template_id, template_end - 1),
                            end - self.min_match,
                        )
                        match_starts[end, template_id, template_end] = start
                while state and length >= self.shortest:
                    for template_id in self.whole_at.get(state, ()):
                        if (size := self.sizes[template_id]) <= length:
                            exact_matches.append(
                                MatchChain(end - size, end, template_id, size, size)
                            )
                    state = suffix_links[state]
        return exact_matches, [
            MatchChain(start, *key, key[0] - start)
            for key, start in match_starts.items()
        ]

    def _chain(self, matches: list[MatchChain]) -> list[MatchChain]:
        """Return the best chains that meet ``min_coverage``. On overlap, keep the chain that covers the most words."""
        chains, active_chains = [], defaultdict(list)
        for match in sorted(matches):
            predecessors = [
                chain
                for chain in active_chains[match.template]
                if match.first - chain.end <= self.max_gap
            ]
            best = match
            for chain in predecessors:
                gain = min(
                    match.covered, match.end - chain.end, match.reached - chain.reached
                )
                if gain > 0 and chain.covered + gain > best.covered:
                    best = match._replace(
                        first=chain.first, covered=chain.covered + gain
                    )
            active_chains[match.template] = [*predecessors, best]
            if best.covered >= self.min_coverage * self.sizes[best.template]:
                chains.append(best)

        selected, used_positions = [], set()
        for chain in sorted(
            chains,
            key=lambda chain: (-chain.covered, self.sizes[chain.template], chain),
        ):
            if used_positions.isdisjoint(range(chain.first, chain.end)):
                selected.append(chain)
                used_positions.update(range(chain.first, chain.end))
        return selected

    def scan(self, texts: TextBatch) -> pa.RecordBatch:
        words = texts.words(SPLIT_AT_PUNCTUATION)
        matches = []
        for _, runs in groupby(self._known_runs(words), key=lambda run: run[0]):
            exact_matches, partial_matches = self._matches(runs)
            matches += exact_matches + self._chain(partial_matches)
        start_word, end_word, template_ids, _, covered = (
            np.array(sorted(matches), np.int64).reshape(-1, len(MatchChain._fields)).T
        )
        start_char, end_char = texts.char_offsets(
            np.stack([words.starts[start_word], words.ends[end_word - 1]])
        )
        fields = {
            "template": template_ids.astype(np.int32),
            "label": pa.array(
                [self.templates[template_id].label for template_id in template_ids],
                pa.string(),
            ),
            "first_word": start_word - words.bounds[words.text_of(start_word)],
            "start": start_char,
            "end": end_char,
            "coverage": covered / np.take(self.sizes, template_ids),
        }
        structs = pa.StructArray.from_arrays(fields.values(), list(fields))
        findings = to_list_array(np.searchsorted(start_word, words.bounds), structs)
        return pa.record_batch(
            {
                "doc_id": texts.rows["doc_id"],
                "n_words": words.per_text,
                "findings": findings,
            }
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 40,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, n_words, findings`` for each ``doc_id, text`` row, without a shuffle.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every occurrence of a verbatim
    template is a finding. For other templates, matches of at least ``min_match`` words are chained across gaps of
    up to ``max_gap`` words, and a chain is a finding if it covers at least ``min_coverage`` of its template. When
    chains overlap, the one covering more words is kept, with ties going to the shorter template.

    Each finding has a ``template`` index, ``label``, ``coverage``, a 0-based ``first_word``, and the code point
    range ``[start, end)`` in the original text. Findings are ordered by position in the text.

    Null text has no words, and very long texts are scanned without splitting. Rows with null or duplicate ids are
    processed like any other, and extra columns are ignored. Empty input returns no rows.
    """
    require_positive(min_match=min_match)
    broadcast_scanner = broadcast_with_classes(
        docs.sparkSession, LicenseScanner(templates, min_match, max_gap, min_coverage)
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    schema = f"doc_id BIGINT, n_words BIGINT, findings ARRAY<{FINDING_SCHEMA}>"
    return texts.mapInArrow(
        lambda batches: map(broadcast_scanner.value.scan, iter_text_batches(batches)),
        schema,
    )
