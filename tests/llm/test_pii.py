"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.helpers import get_executed_plan
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    prose,
    stored,
    with_dirty_data,
)
from trisketch.llm import pii, queries
from trisketch.llm.pii import PiiDetector
from trisketch.llm.pii_labelers import (
    CANDIDATE_FINDERS,
    GIVEN_NAMES,
    LABELING_FUNCTIONS,
    SURNAMES,
    LabelingFunction,
)
from trisketch.llm.weak_supervision import LabelModel


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def is_octet(part):
    return len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(map(is_octet, value.split("."))),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_certain_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if HIGH_CONFIDENCE_RULES[kind][1](match[0])
    ]


def collect_spans(detector, only_certain=False):
    results = collect_by_id(detector.spans())
    return {
        doc_id: [tuple(span[:3]) for span in spans if span.certain or not only_certain]
        for doc_id, (spans,) in results.items()
    }


def redact(text, spans):
    segments, last_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if end > last_end:
            segments.append(f"{text[last_end:start]}[{kind.upper()}]")
            last_end = end
    return "".join(segments) + text[last_end:]


def make_annotated_corpus(num_docs):
    """Return texts and ground-truth spans, mixing hard negatives with PII that no high-confidence rule matches."""
    rng = random.Random(0)

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(2, 9)), template)

    def fake_word():
        return "".join(
            rng.choices(["ka", "lo", "mir", "sen", "tu", "vo", "zel"], k=4)
        ).title()

    def fake_name():
        names = (
            rng.choice(name_list.split()).title()
            for name_list in (GIVEN_NAMES, SURNAMES)
        )
        return " ".join(name if rng.random() < 0.7 else fake_word() for name in names)

    def fake_iban():
        account = fill_digits("#" * 18)
        return f"DE{98 - int(account + '131400') % 97:02}{account}"

    sentence_specs = [
        (
            "name",
            [
                "Dr. {} said so.",
                "Dear {}, hello.",
                "a note by {}, aged 40.",
                "ask Ms. {} now.",
            ],
            fake_name,
        ),
        (
            None,
            ["visit the {} today.", "a new {} opened.", "we like {} a lot."],
            lambda: f"{fake_word()} {fake_word()}",
        ),
        (
            None,
            ["the {} is shut.", "we met in {}."],
            lambda: f"{fake_name().split()[0]} {rng.choice(['Park', 'Hotel'])}",
        ),
        (
            "phone",
            ["call me on {} soon.", "tel: {}", "it is {} now."],
            lambda: fill_digits("(###) 555-####"),
        ),
        (
            None,
            ["order {} has left.", "part {} is sold out.", "rows {} differ."],
            lambda: fill_digits("1### ### ####"),
        ),
        (
            "national_id",
            ["my SSN is {}.", "tax number {}."],
            lambda: fill_digits("5##-##-####"),
        ),
        ("iban", ["to account {} please.", "use {} for it."], fake_iban),
        (
            None,
            ["tracking {} is late.", "key {} fits."],
            lambda: fill_digits("ZZ##ABCD########"),
        ),
        (
            "address",
            ["she lives at {}.", "it is {}, apt 3."],
            lambda: fill_digits(f"## {fake_word()} Street"),
        ),
        (
            None,
            ["since {} has grown."],
            lambda: fill_digits(f"19## {fake_word()} Company"),
        ),
        (
            "email",
            ["write to {} today.", "or {} works."],
            lambda: f"{fake_word().lower()} [at] example [dot] org",
        ),
        ("ip", ["login from {} failed."], lambda: fill_digits("2001:db8::####:#")),
        (None, ["version {} is out."], lambda: fill_digits("#.#.####.##")),
    ]
    texts, true_spans = {}, set()
    for doc_id in range(num_docs):
        text = "😀"
        for kind, templates, make_value in rng.choices(sentence_specs, k=5):
            (prefix, suffix), value = rng.choice(templates).split("{}"), make_value()
            text += f" {prose(rng.random(), 8)} {prefix}"
            if kind:
                true_spans.add((doc_id, kind, len(text), len(text) + len(value)))
            text += value + suffix
        texts[doc_id] = text
    return texts, true_spans


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    votes = np.array([1, 1, 1, 1, -1])
    rates = np.array([[0.02, 0.05, 0.1, 0.5, 0.4], [0.8, 0.6, 0.7, 0.55, 0.03]])
    true_labels = rng.random(50_000) < 0.3
    fired = rng.random((len(true_labels), len(votes))) < rates[true_labels.astype(int)]
    model = LabelModel.fit(votes, *np.unique(fired, axis=0, return_counts=True))
    assert model.rates == pytest.approx(
        rates, abs=0.025
    ) and model.share == pytest.approx(0.3, abs=0.02)
    accuracies = [
        np.mean(true_labels[fired[:, i]] == (vote > 0)) for i, vote in enumerate(votes)
    ]
    assert model.reliabilities == pytest.approx(accuracies, abs=0.025)
    assert (
        np.mean((model.posterior(fired) > 0.5) == true_labels)
        > np.mean((fired @ votes > 0) == true_labels) + 0.1
    )


def test_high_confidence_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"1290.. --+@@()_aé😀\n",
        "255",
        "256",
        "1.2.3",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (20) 30",
        "000000",
    ]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.choice([5, 40, 900])))
        for i in range(300)
    }
    detector = PiiDetector(documents(spark, texts))
    expected = {doc_id: expected_certain_spans(text) for doc_id, text in texts.items()}
    assert collect_spans(detector, only_certain=True) == expected
    assert {kind for spans in expected.values() for kind, _, _ in spans} == set(
        HIGH_CONFIDENCE_RULES
    )
    assert collect_by_id(detector.redacted()) == {
        i: (redact(texts[i], spans),) for i, spans in collect_spans(detector).items()
    }


def test_classifier_finds_true_spans_and_downweights_random_labeler(spark):
    texts, true_spans = make_annotated_corpus(600)
    random_labeler = LabelingFunction(
        "name", "regex", "guess", 1, "hash(value) % 2 = 0"
    )
    detector = PiiDetector(
        documents(spark, texts), labelers=[*LABELING_FUNCTIONS, random_labeler]
    )
    predicted_spans = {
        (doc_id, *span)
        for doc_id, spans in collect_spans(detector).items()
        for span in spans
    }
    assert len(predicted_spans & true_spans) >= 0.97 * max(
        len(true_spans), len(predicted_spans)
    )
    reliabilities = {
        labeler.name: value
        for labeler, value in detector.classifier.reliabilities.items()
    }
    assert reliabilities["guess"] < 0.4 and reliabilities["title"] > 0.9


def test_classifier_learns_context_features_not_covered_by_labelers(spark):
    full_names = [
        f"{given_name} {surname}".title()
        for given_name, surname in zip(GIVEN_NAMES.split(), SURNAMES.split())
    ]
    texts = [f"our colleague {name} retired" for name in [*full_names, "Zorv Quell"]]
    texts += [
        f"we saw Big{'ab'[i % 2]} Thing{'xyz'[i % 3]} there {prose(i, 1)}"
        for i in range(60)
    ]
    spans = collect_spans(
        PiiDetector(
            documents(spark, dict(enumerate([*texts, "we saw Zorv Quell there"])))
        )
    )
    assert spans[len(full_names)] == [("name", 14, 24)] and spans[len(texts)] == []


def test_single_document_uses_prior_reliabilities(spark):
    text = "Dear Jane Smith, call (202) 555-0143 or +1 (202) 555-0199 about the Blue Lake Hotel, build 1.2.3000.4."
    expected = "Dear [NAME], call [PHONE] or [PHONE] about the Blue Lake Hotel, build 1.2.3000.4."
    assert collect_by_id(PiiDetector(documents(spark, {1: text})).redacted()) == {
        1: (expected,)
    }


def test_results_with_bounded_sample_are_independent_of_partitioning_and_duplicates(
    spark,
):
    texts, _ = make_annotated_corpus(80)
    duplicated_df = documents(
        spark, texts | dict.fromkeys(range(100, 400), texts[0])
    ).repartition(5)
    baseline, actual = (
        collect_by_id(PiiDetector(docs, max_examples=20).spans())
        for docs in (documents(spark, texts), duplicated_df)
    )
    assert all(actual[doc_id] == baseline.get(doc_id, baseline[0]) for doc_id in actual)


def test_handles_dirty_data_and_pathological_regex_inputs(spark):
    repeat_units = ["1", "1 ", "a", "a.", "+1", "(", "1.", "Aa ", "a@", "abcd:"]
    texts = edge_case_texts() | {
        100 + i: unit * 100_000 + " x@y.z" for i, unit in enumerate(repeat_units)
    }
    texts[200] = "x@y" + ".z" * 100_000
    detector = PiiDetector(
        with_dirty_data(documents(spark, texts)).selectExpr(
            "*", "1 AS kind", "2 AS value", "3 AS has_digit"
        )
    )
    spans = collect_spans(detector, only_certain=True)
    assert spans.keys() == texts.keys() and not any(
        spans[doc_id] for doc_id in edge_case_texts()
    )
    assert all(
        spans[i][0] == ("email", len(unit) * 100_000 + 1, len(texts[i]))
        for i, unit in enumerate(repeat_units, 100)
    )
    assert len(spans[106]) == 1 + 25_000 and spans[200] == [
        ("email", 0, len(texts[200]))
    ]
    redacted = collect_by_id(detector.redacted())
    assert redacted[106] == ("[IP]." * 25_000 + " [EMAIL]",) and redacted[-1] == ("",)


def test_handles_empty_input(spark):
    detector = PiiDetector(documents(spark, {}))
    assert detector.spans().collect() == detector.redacted().collect() == []


def test_executed_plan_has_no_python_udfs(spark):
    docs = documents(spark, {1: "a@b.c"})
    for result_df in (
        pii._candidates(docs, CANDIDATE_FINDERS, LABELING_FUNCTIONS),
        PiiDetector(docs).redacted(),
    ):
        assert not re.search("Python|InArrow|Pandas", get_executed_plan(result_df))


def test_personal_data_report(spark, data_dir):
    table_dir = str(data_dir / "sf0.01")
    report = collect_by_id(queries.personal_data(spark, table_dir))
    for doc_id, text in stored(table_dir, "documents", "doc_id", "text").items():
        spans = expected_certain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = report[doc_id]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not all_spans or re.search("[0-9@]", text)
