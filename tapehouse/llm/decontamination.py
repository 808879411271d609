"""Detect benchmark test items in training documents.

Items are indexed by word trigram in a `Bm25Index`. Documents are split into passages with 50% overlap, and each
passage is used as a query to retrieve all items that reach their threshold. Each candidate is then aligned with
the words around the passage to verify how much of its question and answer actually appear there.

The index is broadcast to avoid shuffling documents. Large benchmarks are split into shards of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapehouse.llm.arrays import MEGABYTE, ROW_BYTES, lengths_to_offsets, split_batches
from tapehouse.llm.bm25 import Bm25Index
from tapehouse.llm.tables import (
    document_key,
    materialise,
    configure_executors,
    read_table,
)
from tapehouse.llm.words import Hashes, ngram_hashes, word_hashes
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.runtime import ensure_min_parallelism

TERM_WORDS = 3
SHARD_BYTES = 16 * MEGABYTE

_LAST_SENTENCE_PATTERN = r"(?s)^(.*[.?!])\s+(\S.*)$"
_EVIDENCE_SCHEMA = "n_shared long, longest_run long, question_overlap double, answer_overlap double, start long, bm25 double"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains an item. Case and punctuation are ignored.

    A match requires `min_run` consecutive shared words; or `min_overlap` of the whole item; or that fraction,
    and at least `min_run` words, of the question or the answer. Shared words must appear in order and in runs
    of three or more. Reaching `min_score_share` of an item's BM25 self-score is enough to retrieve it.
    """

    min_run: int = 13
    min_overlap: float = 0.7
    min_score_share: float = 0.35
    passage_words: int = 128

    def __post_init__(self):
        if not TERM_WORDS <= self.min_run <= self.passage_words // 2:
            raise ValueError(
                "A run must be at least a term and at most half a passage long"
            )


class _Evidence(NamedTuple):
    n_shared: int
    longest_run: int
    question_overlap: float
    answer_overlap: float
    start: int
    bm25: float


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per match between a row of `docs` and one of the `items` (`item_id`, `question`, `answer`).

    Each row has the `document` key, `item_id` and metrics for the best occurrence: shared word count, longest run,
    question and answer overlap ratios, starting word offset and BM25 score. Null texts, questions and answers are
    treated as empty, ids may be null, and items are deduplicated. Items shorter than three words never match.
    A benchmark larger than `shard_bytes` requires one pass over `docs` per shard. Other columns are ignored, and
    empty input returns no rows.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    items = (
        items.select("item_id", "question", "answer")
        .fillna("", ["question", "answer"])
        .distinct()
    )
    total_bytes = (
        items.agg(
            F.sum(octet_length(concat("question", "answer")) + ROW_BYTES)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    texts = ensure_min_parallelism(
        docs.select(document_key().alias("document"), "text")
    )
    schema = StructType(
        [
            texts.schema["document"],
            items.schema["item_id"],
            *StructType.fromDDL(_EVIDENCE_SCHEMA),
        ]
    )

    def find_shard_matches(shard_id: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard_id
        )
        shard_broadcast = spark.sparkContext.broadcast(
            _BenchmarkShard(shard_items.toArrow(), rules)
        )
        return texts.mapInArrow(partial(_search_partition, shard_broadcast), schema)

    return reduce(DataFrame.unionByName, map(find_shard_matches, range(n_shards)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Drop the rows of `docs` that contain any of the `items`, leaving the rest unchanged."""
    contaminated = materialise(
        find_contamination(docs, items, rules).select("document").distinct(), "leaks"
    )
    return docs.join(
        broadcast_if_small(contaminated, contaminated.count()),
        document_key() == contaminated["document"],
        "left_anti",
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table, using the last sentence of each multi-sentence item as its answer."""
    question, answer = (
        regexp_extract("text", _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
    )
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        when(answer != "", question).otherwise(col("text")).alias("question"),
        answer.alias("answer"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, benchmark_items(spark, data_dir))
    items_by_document = matches.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    item_ids = coalesce("item_ids", array())
    return (
        docs.select(document_key().alias("document"))
        .join(items_by_document, "document", "left")
        .select(
            "document.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            size(item_ids).cast("long").alias("n_items"),
            item_ids.alias("item_ids"),
        )
    )


def _search_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = shared.value
    for batch in split_batches(batches, "text", 3 * MEGABYTE):
        if matches := shard.leaks_in(batch["text"]):
            row_indices, item_indices = zip(*matches)
            keys = {
                "document": batch["document"].take(row_indices),
                "item_id": shard.ids.take(item_indices),
            }
            yield pa.record_batch(
                keys
                | dict(zip(_Evidence._fields, map(pa.array, zip(*matches.values()))))
            )


def _hash_terms(texts: pa.Array) -> Hashes:
    return ngram_hashes(word_hashes(texts, keep_punctuation=False), TERM_WORDS)


class _BenchmarkShard:
    """A shard of benchmark items with their term hashes and BM25 index."""

    def __init__(self, items: pa.Table, rules: ContaminationRules):
        questions = items["question"].combine_chunks()
        answers = items["answer"].combine_chunks()
        terms = _hash_terms(pc.binary_join_element_wise(questions, answers, " "))
        self.ids = items["item_id"].combine_chunks()
        self._rules = rules
        self._terms = terms.values
        self._offsets = lengths_to_offsets(terms.counts)
        self._question_words = word_hashes(questions, keep_punctuation=False).counts
        self._index = Bm25Index(
            terms, rules.min_score_share, rules.min_run - TERM_WORDS + 1
        )

    def leaks_in(self, texts: pa.Array) -> dict[tuple[int, int], _Evidence]:
        """Return the best evidence for each (row, item) that meets the rules. Each occurrence is aligned once."""
        ngrams = _hash_terms(texts)
        stride = self._rules.passage_words // 2
        positions, term_ids = self._index.look_up(ngrams.values)
        offsets = lengths_to_offsets(ngrams.counts)
        passage_offsets = lengths_to_offsets(ngrams.counts // stride + 1)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        passage_in_doc = (positions - offsets[row_indices]) // stride
        passage_ids = np.tile(passage_offsets[row_indices], 2) + np.concatenate(
            [passage_in_doc, np.maximum(passage_in_doc - 1, 0)]
        )

        matches: dict[tuple[int, int], _Evidence] = {}
        for passage_id, item, score in self._index.search(
            passage_ids, np.tile(term_ids, 2)
        ):
            row = int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
            start = int(passage_id - passage_offsets[row]) * stride
            best_match = matches.get((row, item))
            if (
                best_match
                and start + stride
                <= best_match.start + self._offsets[item + 1] - self._offsets[item]
            ):
                continue
            if evidence := self._verified(
                ngrams.values[offsets[row] : offsets[row + 1]], start, item, score
            ):
                matches[row, item] = max(evidence, best_match or evidence)
        return matches

    def _verified(
        self, doc_terms: np.ndarray, passage_start: int, item: int, score: float
    ) -> _Evidence | None:
        """Align the item with `doc_terms` around the passage and return the evidence if it meets the rules."""
        rules = self._rules
        item_terms = self._terms[self._offsets[item] : self._offsets[item + 1]]
        context_start = max(passage_start - len(item_terms), 0)
        context = doc_terms[
            context_start : passage_start + rules.passage_words + len(item_terms)
        ]
        shared_runs = SequenceMatcher(
            None, item_terms.tolist(), context.tolist(), autojunk=False
        ).get_matching_blocks()[:-1]
        is_shared = np.zeros(len(item_terms) + TERM_WORDS - 1, bool)
        for run in shared_runs:
            is_shared[run.a : run.a + run.size + TERM_WORDS - 1] = True

        longest_run = max(run.size for run in shared_runs) + TERM_WORDS - 1
        qa_masks = np.split(is_shared, [self._question_words[item]])
        has_question_or_answer = any(
            mask.sum() >= max(rules.min_run, rules.min_overlap * len(mask))
            for mask in qa_masks
        )
        if not (
            longest_run >= rules.min_run
            or has_question_or_answer
            or is_shared.mean() >= rules.min_overlap
        ):
            return None
        overlaps = (float(mask.sum() / max(len(mask), 1)) for mask in qa_masks)
        return _Evidence(
            int(is_shared.sum()),
            longest_run,
            *overlaps,
            context_start + shared_runs[0].b,
            score,
        )
