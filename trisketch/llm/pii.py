"""PII detection and redaction using only built-in Spark functions.

Regexes extract candidate spans, labeling functions vote on them, and a classifier trained on those votes makes the
final decision. Texts are scanned in place; only the candidates and a few words of context are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from trisketch.llm.corpus import deduplicate_by_doc_id, materialize_step
from trisketch.llm.pii_labelers import (
    CANDIDATE_FINDERS,
    LABELING_FUNCTIONS,
    CandidateFinder,
    LabelingFunction,
)
from trisketch.llm.weak_supervision import (
    NUM_HASH_FEATURES,
    SpanClassifier,
    labeler_votes,
)
from trisketch.validation import require_positive

# Code points of context that labelers and the classifier get on each side, truncated at the pattern's adjacent match.
CONTEXT_CHARS = 48
# Indexing into a UTF-8 string scans from the start, so redaction first splits each text into chunks of this length.
CHUNK_SIZE = 1024

# Classifier features in addition to the labeler votes. Each SQL expression returns an array of strings.
FEATURE_EXPRESSIONS = (
    "array('')",
    r"array(regexp_replace(regexp_replace(value, r'\p{L}+', 'a'), '[0-9]', '9'))",
    r"array_distinct(regexp_extract_all(lower(value), r'\p{L}+', 0))",
    r"array(regexp_extract(before, r'(?<!\p{L})(\p{L}+)\P{L}*\z'))",
    r"array(regexp_extract(before, r'(?<!\p{L})(\p{L}+)\P{L}+\p{L}+\P{L}*\z'))",
    r"array(regexp_extract(after, r'(\p{L}+)'))",
)


def _matches(finder_index: int, finder: CandidateFinder) -> Column:
    """Pair each regex match with the text before it (``gap``). The trailing gap has a null ``value``."""
    pattern = lit(finder.pattern)
    values = regexp_extract_all("text", pattern, 0).alias("value")
    gaps = split("text", pattern).alias("gap")
    matches = when(
        F.expr(finder.guard) & regexp_like("text", pattern), arrays_zip(values, gaps)
    )
    return struct(
        lit(finder_index).alias("finder"),
        lit(finder.kind).alias("kind"),
        matches.alias("pieces"),
    )


def _candidates(
    texts_df: DataFrame,
    finders: Sequence[CandidateFinder],
    labelers: Sequence[LabelingFunction],
) -> DataFrame:
    """Return ``doc_id, kind, start, end, certain, votes, features`` for each candidate span.

    Offsets are cumulative sums of the gap and match lengths.
    """
    matches_df = (
        texts_df.withColumn("has_digit", col("text").rlike("[0-9]"))
        .select(
            "doc_id",
            inline(
                array(
                    *(
                        _matches(*indexed_finder)
                        for indexed_finder in enumerate(finders)
                    )
                )
            ),
        )
        .select("doc_id", "finder", "kind", posexplode("pieces").alias("i", "piece"))
        .selectExpr(
            *(
                "doc_id",
                "finder",
                "kind",
                "i",
                "piece.value",
                "length(piece.gap) + length(piece.value) AS step",
            ),
            *(
                f"lower(right(piece.gap, {CONTEXT_CHARS})) AS before",
                f"lower(left(piece.gap, {CONTEXT_CHARS})) AS opening",
            ),
        )
    )
    match_window = Window.partitionBy("doc_id", "finder").orderBy("i")
    offsets_df = matches_df.withColumns(
        {
            "end": F.sum("step").over(match_window),
            "after": lead("opening").over(match_window),
        }
    )
    certain_cases = " ".join(
        f"WHEN {index} THEN {finder.certain}" for index, finder in enumerate(finders)
    )
    hash_exprs = (
        f"transform({expr}, x -> pmod(hash(kind, {i}, x), {NUM_HASH_FEATURES}))"
        for i, expr in enumerate(FEATURE_EXPRESSIONS)
    )
    return (
        offsets_df.filter("value IS NOT NULL")
        .withColumn("digits", regexp_replace("value", "[^0-9]+", ""))
        .withColumn("votes", labeler_votes(labelers))
        .selectExpr(
            *(
                "doc_id",
                "kind",
                "end - length(value) AS start",
                "end",
                f"CASE finder {certain_cases} END AS certain",
            ),
            *("votes", f"concat({', '.join(hash_exprs)}) AS features"),
        )
    )


class PiiDetector:
    """Detect PII in ``doc_id, text`` rows: email, IP and street addresses, phone, card and account numbers, and names.

    A match that meets its finder's ``certain`` condition is always accepted. Any other match is accepted if its
    predicted probability is at least ``threshold`` and it is not contained in another span. The classifier is trained
    on at most ``max_examples`` candidates per kind; labeler reliabilities are estimated from all candidates.

    Null text is treated as empty. Long texts are scanned in full, in linear time. Identical texts get identical spans.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id`` (keeping the maximum text), and
    other columns are ignored. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        max_examples: int = 5000,
        finders: Sequence[CandidateFinder] = CANDIDATE_FINDERS,
        labelers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    ) -> None:
        require_positive(max_examples=max_examples)
        text_col = coalesce(col("text").cast("string"), lit("")).alias("text")
        self._texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
            "doc_id", text_col
        )
        self._kinds = list(dict.fromkeys(finder.kind for finder in finders))
        candidates = materialize_step(
            _candidates(self._texts, finders, labelers), "span-candidates"
        )
        self.classifier = SpanClassifier(candidates.frame, labelers, max_examples)

        scored_df = candidates.frame.withColumn(
            "score", self.classifier.probability()
        ).drop("votes", "features")
        span_window = Window.partitionBy("doc_id").orderBy(
            "start", desc("end"), desc("certain"), "kind"
        )
        max_prev_end = coalesce(
            F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )
        accepted_df = scored_df.filter(
            col("certain") | (col("score") >= threshold)
        ).withColumn("reached", max_prev_end)
        self._spans = materialize_step(
            accepted_df.filter("certain OR end > reached"), "spans"
        ).frame
        candidates.discard()

    def spans(self) -> DataFrame:
        """Return ``doc_id, spans`` for every document, with spans sorted by kind (in finder order) and then by start.

        Each span has a ``kind``, code point offsets ``[start, end)``, a ``certain`` flag and a ``score``.
        """
        kind_order = array_position(lit(self._kinds), col("kind"))
        span = struct("kind", "start", "end", "certain", "score").alias("span")
        sorted_spans = sort_array(collect_list(struct(kind_order, span)))["span"].alias(
            "spans"
        )
        spans_df = self._texts.select("doc_id").join(
            self._spans.groupBy("doc_id").agg(sorted_spans), "doc_id", "left"
        )
        return spans_df.withColumn("spans", coalesce("spans", array()))

    def redacted(self) -> DataFrame:
        """Return ``doc_id, text`` with each span replaced by a placeholder for its kind, e.g. ``[EMAIL]``.

        A span nested in another gets no placeholder of its own.
        """
        redaction = struct(
            "reached", "start", concat(lit("["), upper("kind"), lit("]")).alias("mark")
        )
        redactions = self._spans.filter("end > reached").groupBy("doc_id")
        redactions = redactions.agg(
            sort_array(collect_list(redaction)).alias("cuts"),
            F.max("end").cast("int").alias("last"),
        )
        gap_length = "int(greatest(cut.start - cut.reached, 0))"
        gap_chunks = f"array_join(slice(pieces, int(cut.reached div {CHUNK_SIZE}) + 1, int({gap_length} div {CHUNK_SIZE}) + 2), '')"
        segments = f"transform(cuts, cut -> substr({gap_chunks}, int(cut.reached % {CHUNK_SIZE}) + 1, {gap_length}) || cut.mark)"
        # Bind the chunks to a lambda variable so the text is split once. A column would be re-evaluated for every span.
        bound_segments = f"transform(array(regexp_extract_all(text, '(?s).{{1,{CHUNK_SIZE}}}+', 0)), pieces -> {segments})[0]"
        redacted_text = f"if(cuts IS NULL, text, array_join({bound_segments}, '') || substr(text, last + 1)) AS text"
        return self._texts.join(redactions, "doc_id", "left").selectExpr(
            "doc_id", redacted_text
        )
