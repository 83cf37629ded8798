"""Detect benchmark contamination in training documents, including edited or loosely paraphrased items.

Documents are split into overlapping passages and long items into overlapping parts. A join on rare word n-grams
(*seeds*) generates candidate passage-part pairs, and Smith-Waterman alignment scores each pair.

Seed rarity is estimated from the corpus frequencies of the seed's words. The n-gram's own frequency is unsuitable:
an item that has leaked into many documents would lose all its seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from startally.llm.alignment import MATCH_SCORE, align
from startally.llm.arrays import (
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    hashes_to_slots,
)
from startally.llm.corpus import (
    Columns,
    count_slots,
    to_list_array,
    map_chunks,
    map_partitions,
    deduplicate_by_id,
    select_text_bytes,
    get_text_bytes,
    exclude_doc_ids,
)
from startally.llm.words import Ngrams, Words, hash_ngrams
from startally.operators.joins import Lookup, lookup_join
from startally.sources.scratch import materialize

PART_WORDS = 64
PASSAGE_WORDS = 4 * PART_WORDS

_WORD_SLOT_BITS = 22
_SEED_SLOT_BITS = 27
_MIN_SEEDS_PER_PART = 8
_ALIGNMENT_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a passage to part of a benchmark item.

    A passage is aligned with a part if they share ``min_seeds`` n-grams of ``seed_words`` words, each with a chance
    probability below ``2 ** -seed_bits``. They match if the score is at least ``min_similarity`` times that of an
    exact match, and at least that of ``min_words`` matching words, since shorter matches are common.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_seeds: int = 1
    min_similarity: float = 0.4
    min_words: int = 7


def _overlapping_windows(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into (run, start, end) windows with 50% overlap. Only runs under ``size`` get a shorter window."""
    lengths, stride = np.diff(offsets), size // 2
    counts = np.maximum(-(-lengths // stride) - 1, 1)
    run_ids = offsets_to_run_ids(counts_to_offsets(counts))
    ends = np.minimum(
        offsets[run_ids] + concat_ranges(np.zeros_like(counts), counts) * stride + size,
        offsets[run_ids + 1],
    )
    return run_ids, np.maximum(ends - size, offsets[run_ids]), ends


def _slice_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        hashes[concat_ranges(starts, ends - starts)].view(np.int64),
        counts_to_offsets(ends - starts),
    )


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def _split_benchmark_items(chunk: pa.RecordBatch) -> Columns:
    words = Words.folded(get_text_bytes(chunk))
    item_indices, starts, ends = _overlapping_windows(words.bounds, PART_WORDS)
    return {
        "item_id": chunk["doc_id"].take(item_indices),
        "part_words": _slice_hashes(words.hashes(), starts, ends),
    }


def _build_bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Build a fixed-size bitmap of ``2 ** bits`` bits, with the slot of each ``hash`` set."""
    slot = shiftrightunsigned("hash", 64 - bits)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap_words = (
        hashes.groupBy(shiftright(slot, 6).alias("place"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), dtype="<i8")
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _bitmap_contains(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _compute_word_surprisals(texts: DataFrame, parts: DataFrame) -> np.ndarray:
    """Compute each benchmark word's surprisal in the corpus, in bits, indexed by word slot."""
    vocabulary = _build_bitmap(
        parts.select(explode("part_words").alias("hash")), _WORD_SLOT_BITS
    )
    oov_slot = 1 << _WORD_SLOT_BITS

    def extract_slots(chunk: pa.RecordBatch) -> np.ndarray:
        slots = hashes_to_slots(
            Words.folded(get_text_bytes(chunk)).hashes(), _WORD_SLOT_BITS
        )
        return np.where(_bitmap_contains(vocabulary, slots), slots, oov_slot)

    counts = count_slots(texts, extract_slots, oov_slot + 1)
    # Add-one smoothing keeps a word from appearing common just because the corpus is small.
    return np.log2((counts.sum() + oov_slot) / (counts[:-1] + 1)).astype(np.float16)


def _select_rare_seeds(
    batches: Iterator[pa.RecordBatch],
    surprisals: Broadcast,
    sensitivity: MatchThresholds,
) -> Iterator[Columns]:
    """Select the rare n-grams of each part, falling back to its rarest ones if too few meet the threshold."""
    for batch in batches:
        seeds = []
        for words in _to_numpy_arrays(batch["part_words"]):
            hashes = words.view(np.uint64)
            word_surprisals = surprisals.value[hashes_to_slots(hashes, _WORD_SLOT_BITS)]
            ngram_surprisals = np.convolve(
                word_surprisals, np.ones(sensitivity.seed_words), "valid"
            )
            is_rare = ngram_surprisals >= min(
                sensitivity.seed_bits,
                np.sort(ngram_surprisals)[-_MIN_SEEDS_PER_PART:][0],
            )
            seeds.append(
                np.unique(hash_ngrams(hashes, sensitivity.seed_words)[is_rare]).view(
                    np.int64
                )
            )
        yield {"part": batch["part"], "seeds": seeds}


def _find_candidate_passages(
    chunk: pa.RecordBatch, seed_bitmap: Broadcast, sensitivity: MatchThresholds
) -> Columns:
    """Return passages with enough seed bitmap hits, and those n-grams. The rest are dropped before any shuffle."""
    words = Words.folded(get_text_bytes(chunk))
    hashes = words.hashes()
    ngrams = Ngrams.of(hashes, words.bounds, sensitivity.seed_words)
    hits = np.flatnonzero(
        _bitmap_contains(
            seed_bitmap.value, hashes_to_slots(ngrams.hashes, _SEED_SLOT_BITS)
        )
    )
    doc_indices, starts, ends = _overlapping_windows(words.bounds, PASSAGE_WORDS)
    hit_starts, hit_ends = np.searchsorted(
        ngrams.first_words[hits], [starts, ends - sensitivity.seed_words + 1]
    )
    candidates = np.flatnonzero(hit_ends - hit_starts >= sensitivity.min_seeds)
    return {
        "doc_id": chunk["doc_id"].take(doc_indices[candidates]),
        "passage": (starts - words.bounds[doc_indices])[candidates],
        "passage_words": _slice_hashes(hashes, starts[candidates], ends[candidates]),
        "seeds": _slice_hashes(
            ngrams.hashes[hits], hit_starts[candidates], hit_ends[candidates]
        ),
    }


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], sensitivity: MatchThresholds
) -> Iterator[Columns]:
    for batch in batches:
        for offset in range(0, len(batch), _ALIGNMENT_BATCH_SIZE):
            pairs = batch.slice(offset, _ALIGNMENT_BATCH_SIZE)
            alignments = align(
                _to_numpy_arrays(pairs["part_words"]),
                _to_numpy_arrays(pairs["passage_words"]),
            )
            similarity = alignments.score / (
                MATCH_SCORE * pairs["part_words"].value_lengths().to_numpy()
            )
            is_match = (similarity >= sensitivity.min_similarity) & (
                alignments.score >= MATCH_SCORE * sensitivity.min_words
            )
            yield {
                "doc_id": pairs["doc_id"].filter(is_match),
                "part": pairs["part"].filter(is_match),
                "similarity": similarity[is_match],
                "first_word": (pairs["passage"].to_numpy() + alignments.start)[
                    is_match
                ],
                "end_word": (pairs["passage"].to_numpy() + alignments.end)[is_match],
            }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in the documents, ignoring case and punctuation.

    Returns one row per matching document and item: ``doc_id``, ``item_id``, the best ``similarity`` from 0 to 1,
    and that match's ``first_word`` and exclusive ``end_word``. Ties go to the earliest match. A long item matches
    if any of its parts does. Uncontaminated documents produce no rows.

    Null and empty texts never match, nor do items shorter than ``min_words`` words. Long texts are not truncated.
    Items with the same id, including null, count as one item with all their texts. Documents are deduplicated by id,
    keeping the greatest text, and those with a null id are dropped. Empty input produces no rows.
    """
    if not 1 <= sensitivity.seed_words <= sensitivity.min_words <= PART_WORDS:
        raise ValueError(
            f"seed_words must be at least 1, and min_words from seed_words to {PART_WORDS}"
        )
    sc = docs.sparkSession.sparkContext
    texts = select_text_bytes(deduplicate_by_id(docs.select("doc_id", "text")))
    items = select_text_bytes(benchmark.select(col("item_id").alias("doc_id"), "text"))
    item_parts = materialize(
        map_chunks(
            items, _split_benchmark_items, "item_id long, part_words array<long>"
        )
        .where(F.size("part_words") >= sensitivity.min_words)
        .withColumn("part", xxhash64("part_words"))
    )
    parts = Lookup.of(item_parts.select("part", "part_words").distinct())

    select_seeds = partial(
        _select_rare_seeds,
        surprisals=sc.broadcast(_compute_word_surprisals(texts, parts.table)),
        sensitivity=sensitivity,
    )
    part_seeds = map_partitions(
        parts.table, select_seeds, "part long, seeds array<long>"
    )
    seeds = Lookup.of(part_seeds.select(explode("seeds").alias("hash"), "part"))
    find_passages = partial(
        _find_candidate_passages,
        seed_bitmap=sc.broadcast(_build_bitmap(seeds.table, _SEED_SLOT_BITS)),
        sensitivity=sensitivity,
    )
    passages = materialize(
        map_chunks(
            texts,
            find_passages,
            "doc_id long, passage long, passage_words array<long>, seeds array<long>",
        )
    )

    hits = passages.select(
        "doc_id", "passage", explode(array_distinct("seeds")).alias("hash")
    )
    candidates = (
        seeds.join_to(hits, ["hash"])
        .groupBy("doc_id", "passage", "part")
        .count()
        .where(col("count") >= sensitivity.min_seeds)
    )
    pairs = parts.join_to(
        candidates.join(passages.drop("seeds"), ["doc_id", "passage"]),
        ["part"],
        costly=True,
    )
    matches = map_partitions(
        pairs,
        partial(_verify_candidates, sensitivity=sensitivity),
        "doc_id long, part long, similarity double, first_word long, end_word long",
    )
    best_match = F.min(
        struct(-col("similarity"), "first_word", "end_word", "similarity")
    )
    return (
        lookup_join(
            matches,
            item_parts.select("part", "item_id").distinct(),
            ["part"],
            costly=True,
        )
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", "best.first_word", "best.end_word"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_contamination``, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, sensitivity))
