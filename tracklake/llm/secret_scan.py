"""Detect secrets with regex rules and probabilistic grammars inferred from labelled credentials.

Regex rules match credentials with a recognisable pattern. Labelled credentials, which the rules
can supply, are used to train one probabilistic automaton per format, and ordinary long strings to
train a background automaton. Each long run of credential characters is then scored by the
log-likelihood ratio of its best format to the background, which detects credentials that appear
without a keyword such as "password".
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    col,
    concat,
    greatest,
    inline,
    lit,
    struct,
    substr,
    when,
)

from tracklake.errors import UnusableInputError
from tracklake.llm.frames import (
    Columns,
    oversampling_fraction,
    make_text_udf,
    uniform,
    with_struct_fields,
)
from tracklake.llm.kernels.automata import ALPHABET, Automaton, infer_automaton
from tracklake.llm.kernels.words import from_binary, split_words
from tracklake.llm.scratch import ScratchDir
from tracklake.operators.frames import create_small_dataframe


class Rule(NamedTuple):
    """A regex rule. Group 1 of ``pattern`` is a secret if its length is at least ``shortest``."""

    kind: str
    pattern: str
    shortest: int


class Span(NamedTuple):
    """A span of text. ``kind`` is the name of the rule that matched it, or ``INFERRED``.

    ``match_start`` is the offset of the full regex match, including the key in an assignment.
    """

    kind: str
    start: int
    end: int
    match_start: int


# Match values assigned to sensitive keys, cloud access key IDs, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", "(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", "([0-9a-f]{24,})", 24),
)
INFERRED = "grammar"

MIN_CANDIDATE_LENGTH = 16
MAX_EXAMPLE_LENGTH = 256
MAX_FORMATS = 200

_CANDIDATE_BYTES = bytes(byte in ALPHABET for byte in range(256))
_SECRETS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: int, end: int, format: string, bits: double, match_start: int>>"
)


@dataclass(frozen=True)
class Grammars:
    """One automaton per credential format, plus a background automaton for ordinary strings."""

    formats: Mapping[str, Automaton]
    ordinary: Automaton

    def judge(self, value: bytes) -> tuple[str | None, float]:
        """Return the most likely format and its log-likelihood ratio to the background, in bits."""
        if not self.formats:
            return None, -np.inf
        cost, name = min(
            (grammar.bits(value), name) for name, grammar in self.formats.items()
        )
        return name, self.ordinary.bits(value) - cost


def label_credentials(docs: DataFrame) -> DataFrame:
    """Extract training examples: each ``value`` a rule matches, with the rule as its ``format``.

    Candidates from texts with no rule matches are returned with a null format.
    """
    examples_udf = make_text_udf(
        _extract_examples, "examples array<struct<format: string, value: string>>"
    )
    return docs.select(inline(examples_udf("text")["examples"]))


def infer_grammars(
    examples: DataFrame, per_format: int = 1000, significance: float = 0.05
) -> Grammars:
    """Infer grammars from ``format`` and ``value`` rows, where a null format means unlabelled.

    Unlabelled strings train the background model. Those that a format scores at least half a bit
    per character above chance are excluded, since they may be undetected credentials.

    Each format is trained on at most ``per_format`` distinct values, sampled by hash. Null values
    and values longer than ``MAX_EXAMPLE_LENGTH`` characters are ignored. If there are no labelled
    examples, the scan returns only rule matches.
    """
    samples = _sample_values(examples, per_format)
    unlabelled = samples.pop(None, [])
    formats = {name: infer_automaton(samples[name], significance) for name in samples}
    baseline = Grammars(formats, infer_automaton([]))
    background = [
        value for value in unlabelled if baseline.judge(value)[1] < len(value) / 2
    ]
    return Grammars(formats, infer_automaton(background, significance))


def with_secrets(
    docs: DataFrame, grammars: Grammars, min_bits: float = 20.0
) -> DataFrame:
    """Add a ``secrets`` column of rule matches and other candidates scoring at least ``min_bits``.

    Each secret has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points,
    and the ``format`` and ``bits`` assigned by the grammars. Secrets are sorted by start, with ties
    in ``RULES`` order, and different kinds may overlap. Null or empty texts have no secrets. Rows
    are scanned independently, including duplicates, without a shuffle.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match,
    which for an assignment begins at the key.
    """
    return with_struct_fields(
        docs,
        make_text_udf(partial(_scan_secrets, grammars, min_bits), _SECRETS_SCHEMA)(
            "text"
        ),
    )


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace ``secrets`` in ``text`` with ``placeholder``, merging overlaps. Null stays null."""

    def redact_span(acc: Column, secret: Column) -> Column:
        prefix = text.substr(acc["end"] + 1, secret["start"] - acc["end"])
        piece = when(secret["start"] >= acc["end"], concat(prefix, lit(placeholder)))
        pieces = array_append(acc["pieces"], piece)
        return struct(
            pieces.alias("pieces"), greatest(acc["end"], secret["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return concat(array_join(acc["pieces"], ""), substr(text, acc["end"] + 1))

    initial = struct(array().cast("array<string>").alias("pieces"), lit(0).alias("end"))
    return aggregate(secrets, initial, redact_span, finish)


def _sample_values(
    examples: DataFrame, per_format: int
) -> dict[str | None, list[bytes]]:
    """Sample values per format, filtering map-side so that no task receives an entire format."""
    valid = examples.filter(F.length("value").between(1, MAX_EXAMPLE_LENGTH))
    with ScratchDir(examples.sparkSession, "credentials") as scratch:
        distinct = scratch.store(valid.select("format", "value").distinct(), "examples")
        totals = distinct.groupBy("format").count().take(MAX_FORMATS + 1)
        if len(totals) > MAX_FORMATS:
            raise UnusableInputError(f"Cannot learn more than {MAX_FORMATS} formats")
        fractions = [
            (name, oversampling_fraction(per_format, total)) for name, total in totals
        ]
        fractions = broadcast(
            create_small_dataframe(
                scratch.spark, fractions, "name string, share double"
            )
        )
        sampled = distinct.join(fractions, col("format").eqNullSafe(col("name")))
        sampled = sampled.withColumn("draw", uniform("value")).filter(
            col("draw") < col("share")
        )
        sampled_rows = sorted(sampled.collect(), key=lambda row: row.draw)
    values = defaultdict(list)
    for row in sampled_rows:
        if len(values[row.format]) < per_format:
            values[row.format].append(row.value.encode().strip(b".="))
    return values


def _scan_secrets(grammars: Grammars, min_bits: float, texts: pa.Array) -> Columns:
    secrets = [[] for _ in range(len(texts))]
    for row, text, spans in _find_spans(texts):
        scored = (
            (span, *grammars.judge(text[span.start : span.end])) for span in spans
        )
        detections = [
            item for item in scored if item[0].kind != INFERRED or item[2] >= min_bits
        ]
        if detections:
            char_starts = np.flatnonzero(
                np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80
            )
            for (kind, *byte_offsets), format_name, bits in detections:
                start, end, match_start = np.searchsorted(
                    char_starts, byte_offsets
                ).tolist()
                secrets[row].append((kind, start, end, format_name, bits, match_start))
    return {"secrets": secrets}


def _extract_examples(texts: pa.Array) -> Columns:
    examples = [[] for _ in range(len(texts))]
    for row, text, spans in _find_spans(texts):
        rule_matches = [span for span in spans if span.kind != INFERRED]
        for kind, start, end, _ in rule_matches or spans:
            examples[row].append(
                (kind if rule_matches else None, text[start:end].decode())
            )
    return {"examples": examples}


def _find_spans(texts: pa.Array) -> Iterator[tuple[int, bytes, list[Span]]]:
    """Yield the byte spans of rule matches and uncovered candidates for each text that has any."""
    data, offsets = from_binary(texts)
    rule_matches = _find_rule_matches(texts, data, offsets)
    candidates = _find_candidates(texts, data, offsets)
    for row in sorted(rule_matches.keys() | candidates.keys()):
        matches = sorted(rule_matches[row], key=lambda span: span.start)
        starts = [span.start for span in matches]
        max_ends = list(accumulate((span.end for span in matches), max, initial=0))
        uncovered = [
            span
            for span in candidates[row]
            if span.end > max_ends[bisect_right(starts, span.start)]
        ]
        text = data[offsets[row] : offsets[row + 1]]
        yield row, text, sorted(matches + uncovered, key=lambda span: span.start)


def _find_rule_matches(
    texts: pa.Array, data: bytes, offsets: np.ndarray
) -> dict[int, list[Span]]:
    spans = defaultdict(list)
    for kind, pattern, min_length in RULES:
        may_match = pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
        for row in pc.indices_nonzero(may_match).to_pylist():
            matches = re.finditer(
                pattern.encode(), data[offsets[row] : offsets[row + 1]]
            )
            long_matches = (match for match in matches if len(match[1]) >= min_length)
            spans[row] += [
                Span(kind, *match.span(1), match.start()) for match in long_matches
            ]
    return spans


def _find_candidates(
    texts: pa.Array, data: bytes, offsets: np.ndarray
) -> dict[int, list[Span]]:
    """Find long runs of credential characters, stripping leading and trailing dots."""
    runs = split_words(texts, _CANDIDATE_BYTES, lower=False)
    spans = defaultdict(list)
    long_runs = np.flatnonzero(runs.ends - runs.starts >= MIN_CANDIDATE_LENGTH)
    rows = runs.text_of(long_runs)
    locations = np.column_stack(
        [rows, offsets[rows], runs.starts[long_runs], runs.ends[long_runs]]
    )
    for row, text_offset, start, end in locations.tolist():
        run = data[start:end].lstrip(b".")
        start = end - len(run) - text_offset
        length = len(run.rstrip(b"."))
        if length >= MIN_CANDIDATE_LENGTH:
            spans[row].append(Span(INFERRED, start, start + length, start))
    return spans
