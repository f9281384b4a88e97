import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    prose,
    spaced_words,
    stored,
    with_dirty_data,
)
from trisketch.llm import packets, queries, routing
from trisketch.llm.katz import KatzModel, good_turing_discounts

START, END = " start", " end"


class ReferenceKatzModel:
    """Reference implementation of Katz backoff using in-memory dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.after[history[start:]][word] += 1
        counts_of_counts = defaultdict(Counter)
        for history, counts in self.after.items():
            counts_of_counts[len(history)].update(counts.values())
        self.discounts = [
            good_turing_discounts([counts_of_counts[size][r] for r in range(8)])
            for size in range(order)
        ]
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        tokens = [START] * (self.order - 1) + spaced_words(text) + [END]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def seen(self, history):
        counts = self.after[history]
        discounted = {
            word: count - self.discounts[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return (
            {word: count / total for word, count in discounted.items()},
            total - sum(discounted.values()),
            total,
        )

    def weight(self, history):
        seen_probs, leftover_mass, total = self.seen(history)
        if not history:
            return (
                leftover_mass
                / total
                / math.ceil(leftover_mass / (1 - self.discounts[0][1]))
            )
        return (
            leftover_mass
            / total
            / (
                1
                - math.fsum(self.probability(history[1:], word) for word in seen_probs)
            )
        )

    def probability(self, history, word):
        backoff_prob = self.probability(history[1:], word) if history else 1
        return self.seen(history)[0].get(word) or self.weight(history) * backoff_prob

    def row(self, text):
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(
            math.log10((unigram_counts[word] + 0.5) / total) for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def assert_scores(scores_df, reference, texts):
    assert collect_by_id(scores_df) == {
        doc_id: pytest.approx(reference.row(text), rel=1e-9)
        for doc_id, text in texts.items()
    }


def test_good_turing_discounts_match_formula_and_fall_back_on_sparse_counts():
    # With 6 n6 / n1 = 0.12, a count of 1 becomes (2 * 300 / 1000 - 0.12) / 0.88, and 2 becomes (1.2 - 0.24) / 0.88.
    counts_of_counts = [0, 1000, 300, 120, 60, 35, 20, 99]
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[1:3] == pytest.approx([1 - 0.48 / 0.88, 2 - 0.96 / 0.88], abs=1e-4)
    assert sum(
        discount * n for discount, n in zip(discounts, counts_of_counts)
    ) == pytest.approx(counts_of_counts[1], rel=1e-4)
    assert good_turing_discounts([0, 3, 0, 0, 0, 0, 0, 0]) == [0, 0.5, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_matches_brute_force(spark, order):
    train_texts = {i: prose(i % 70, i % 50, 300) for i in range(80)}
    texts = {i: prose(i, i % 40, 400) for i in range(60, 100)}
    scores_df = KatzModel.train(documents(spark, train_texts), order).score(
        documents(spark, texts)
    )
    assert_scores(scores_df, ReferenceKatzModel(train_texts.values(), order), texts)


def test_conditional_distributions_sum_to_one(spark):
    # No count after "always" is small enough to be discounted.
    train_texts = {
        i: prose(i, 30, 25) + " always so" + f" rare{i}" * (i % 3) for i in range(20)
    }
    model = KatzModel.train(documents(spark, train_texts))
    vocabulary = sorted(
        {word for text in train_texts.values() for word in text.split()}
    )
    histories = ["w1é", "w20é", "always", "unknown"]
    candidates = [*vocabulary, "unknown"]
    texts = [
        "",
        *candidates,
        *(f"{history} {word}" for history in histories for word in candidates),
    ]
    probs = {
        texts[i]: 10 ** row[3]
        for i, row in collect_by_id(
            model.score(documents(spark, dict(enumerate(texts))))
        ).items()
    }
    reference = ReferenceKatzModel(train_texts.values(), 2)
    end_probs = {word: reference.probability((word,), END) for word in candidates}
    multiplicity = dict.fromkeys(vocabulary, 1) | {
        "unknown": model.smoothing.unseen_words
    }
    first_word_mass = sum(
        multiplicity[word] * probs[word] / end_probs[word] for word in candidates
    )
    assert probs[""] + first_word_mass == pytest.approx(1, abs=1e-11)
    for history in histories:
        continuation_mass = sum(
            multiplicity[word] * probs[f"{history} {word}"] / end_probs[word]
            for word in candidates
        )
        assert end_probs[history] + continuation_mass / (
            probs[history] / end_probs[history]
        ) == pytest.approx(1, abs=1e-11)


def test_saved_model_scores_corpus_much_larger_than_training_set(
    spark, tmp_path, monkeypatch
):
    train_texts = {1: "a b a c", 2: "b a"}
    texts = {i: "a b c d " * (i % 9) for i in range(100)}
    KatzModel.train(documents(spark, train_texts)).save(tmp_path / "model")
    monkeypatch.setattr(packets, "RECORDS_PER_SHARD", 40)
    scores_df = KatzModel.load(spark, tmp_path / "model").score(documents(spark, texts))
    assert_scores(scores_df, ReferenceKatzModel(train_texts.values(), 2), texts)


def test_multi_level_aggregation_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(routing, "FANOUT", 4)
    monkeypatch.setattr(packets, "RECORDS_PER_SHARD", 100)
    train_texts = {i: prose(i % 30, i % 50, 300) for i in range(40)}
    texts = {i: prose(i, i % 40, 400) for i in range(20, 140)}
    scores_df = KatzModel.train(documents(spark, train_texts).repartition(6)).score(
        documents(spark, texts).repartition(6)
    )
    assert_scores(scores_df, ReferenceKatzModel(train_texts.values(), 2), texts)


def test_handles_dirty_data(spark):
    docs = with_dirty_data(documents(spark, edge_case_texts()))
    assert_scores(
        KatzModel.train(docs).score(docs),
        ReferenceKatzModel(edge_case_texts().values(), 2),
        edge_case_texts(),
    )


def test_handles_empty_input(spark):
    model = KatzModel.train(documents(spark, {}))
    assert model.score(documents(spark, {})).collect() == []
    assert collect_by_id(model.score(documents(spark, {1: "a b"}))) == {
        1: pytest.approx((3, 0, 0, 3 * math.log10(0.5), 2))
    }


def test_report_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    table_dir = str(data_dir / "sf0.01")
    texts = stored(table_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    report = queries.language_model_scores(spark, table_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.after[()].total(),
        )
        assert (row.n_tokens, row.n_known, *row[5:]) == pytest.approx(
            reference.row(texts[row.doc_id]), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in report if row.held_out) > 0
