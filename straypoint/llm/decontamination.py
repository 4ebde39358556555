"""Find training documents that contain a benchmark item, either verbatim or edited.

1. Select each item's *seeds*: its rare word n-grams, falling back to the rarest ones available.
2. Scan the corpus once, test all n-grams against a Bloom filter of the seeds, and extract the
   *passages* around clusters of hits. The filter's size is bounded regardless of benchmark size.
3. Join passages to items on seeds, and score each pair by word-level Smith-Waterman alignment.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from straypoint.llm.arrays import (
    unpack_binary_array,
    build_list_array,
    unpack_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from straypoint.llm.frames import SizedTable, attach, document_keys, select_keyed_texts
from straypoint.llm.texts import (
    Words,
    column,
    ngram_hashes,
    tokenize_unicode,
    clean_text_column,
    with_computed_columns,
    remaining_word_counts,
)
from straypoint.plans.joins import join_within_groups
from straypoint.plans.limits import max_partitions

MATCH, MISMATCH, GAP = 2, -1, -1
MIN_HITS = 2
# A word is common if it occurs in at least this many items and at least this fraction of them.
COMMON_ITEMS = 8
COMMON_SHARE = 0.05
MAX_COMMON_WORDS = 1000
# The Bloom filter has at most 2^23 blocks of 64 bits, which is 64 MiB.
MAX_FILTER_BITS = 23
BIT_SHIFTS = (0, 6, 12)

PASSAGE_KEY_COLUMNS = ("id_hash", "text_hash", "first_word")
# Sentinel that masks an item word from scoring; it never matches a document word.
BLANK = 0
# Matches a character of a script written without spaces. Their UTF-8 lead bytes are all >= 0xE0.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    matcher: Matcher | None = None,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's ``item_id``, ``score`` and word span.

    Full texts are compared word by word, ignoring case and punctuation; in scripts without spaces
    each character is a word. ``score`` is the alignment score divided by that of a verbatim copy.
    The match spans ``start_word`` to ``end_word`` (zero-based, end exclusive). Ties are broken by
    lowest item key, then earliest position. A clean document has ``n_items`` and ``score`` of 0
    and nulls in the other match columns.

    Null and empty texts are clean, as are all documents if the benchmark is empty. Items that are
    null or shorter than ``Matcher.min_item_words`` are skipped, and a warning reports their count.
    Identical items are deduplicated, keeping the lowest key. Duplicate rows get identical results.
    """
    matcher = matcher or Matcher()
    items = benchmark.select(
        column(item_key).alias("item_id"), clean_text_column(item_text).alias("text")
    )
    matches = SizedTable.computed(
        docs.sparkSession,
        lambda: matcher.best_matches(select_keyed_texts(docs, key, text), items),
        "nvl(octet_length(string(item_id)), 0)",
    )
    return attach(docs, matches, document_keys(key, text)).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "score": coalesce("score", lit(0.0)),
        }
    )


@dataclass(frozen=True)
class Matcher:
    """Thresholds and matching logic for detecting copies of benchmark items.

    Alignments are scored in words: +1 per match and -0.5 per substitution, insertion or deletion.
    The required score is ``share`` of the item's length, capped at ``sure_words`` and, unless the
    item is shorter, at least ``chance_words``.

    A span of at least ``chance_words`` that occurs in many items is *shared*. It may be a reading
    passage or just a boilerplate instruction, so it only counts if the alignment reaches
    ``shared_share`` of the item or ``shared_words``. A verbatim copy therefore always matches.

    Attributes:
        seed_words: seed length in words.
        rare_items: an n-gram is rare if it occurs in at most this many items and not all its words
            are common. This keeps instructions shared by many items from becoming seeds.
        reach: maximum distance in words between consecutive hits in a passage, and the margin
            included on either side.
        min_item_words: minimum item length. Shorter items, such as "Paris", are not evidence of
            leakage. If this is lowered, they must match in full.
    """

    share: float = 0.5
    sure_words: int = 13
    chance_words: int = 7
    shared_share: float = 0.75
    shared_words: int = 50
    seed_words: int = 3
    rare_items: int = 8
    reach: int = 32
    min_item_words: int = 4

    def best_matches(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        items, n_words = self._distinct_items(items), F.size("words")
        is_short = n_words < self.seed_words + MIN_HITS - 1
        short_sizes = [
            row[0]
            for row in items.rows.filter(is_short).select(n_words).distinct().collect()
        ]
        ngrams = self._counted_ngrams(items)
        seeds = SizedTable.of(
            self._seeds(ngrams).union(
                _build_whole_item_seeds(items.rows.filter(is_short))
            )
        )
        passages = self._passages(texts, _build_bloom_filter(seeds), short_sizes)
        alignments = self._aligned(passages, seeds, self._with_own_words(items, ngrams))

        threshold = f"greatest({self.chance_words}, least({self.share} * n_words, {self.sure_words}))"
        threshold = f"{MATCH} * least(n_words, {threshold})"
        shared_threshold = (
            f"{MATCH} * least({self.shared_share} * n_words, {self.shared_words})"
        )
        best = expr(
            "min(struct(-points / n_words AS lead, item_id, start_word, end_word)) best"
        )
        return (
            alignments.filter(
                f"own_points >= {threshold} OR points >= greatest({threshold}, {shared_threshold})"
            )
            .groupBy("id_hash", "text_hash")
            .agg(F.size(collect_set("item")).cast("long").alias("n_items"), best)
            .selectExpr(
                "id_hash",
                "text_hash",
                "n_items",
                "best.item_id",
                f"-best.lead / {MATCH} AS score",
                "best.start_word",
                "best.end_word",
            )
        )

    def _distinct_items(self, items: DataFrame) -> SizedTable:
        """Deduplicate items into ``item_id``, hashed ``words`` and a surrogate key ``item``."""

        def hash_words(texts: pa.Array) -> tuple:
            words = _tokenize_words(texts)
            return (build_list_array(words.hashes().view(np.int64), words.offsets),)

        distinct = (
            with_computed_columns(items, col("text"), hash_words, "words array<bigint>")
            .groupBy("words")
            .agg(F.min("item_id").alias("item_id"), count("*").alias("n_copies"))
            .withColumn("item", monotonically_increasing_id())
        )
        table = SizedTable.of(
            distinct, "8 * size(words) + nvl(octet_length(string(item_id)), 0)"
        )
        is_long_enough = F.size("words") >= max(self.min_item_words, 1)
        if (
            n_skipped := table.rows.filter(~is_long_enough)
            .agg(F.sum("n_copies"))
            .first()[0]
        ):
            warnings.warn(
                f"{n_skipped} benchmark items are too short to look for", stacklevel=2
            )
        return replace(table, rows=table.rows.filter(is_long_enough).drop("n_copies"))

    def _counted_ngrams(self, items: SizedTable) -> DataFrame:
        """Return each n-gram's ``item``, ``seed``, offset ``at``, ``is_plain`` and ``n_items``."""
        common_word_rows = (
            items.rows.selectExpr("explode(array_distinct(words)) AS word")
            .groupBy("word")
            .count()
            .filter(col("count") >= max(COMMON_ITEMS, COMMON_SHARE * items.n_rows))
            .orderBy(desc("count"), "word")
            .take(MAX_COMMON_WORDS)
        )
        common_words = np.array([row.word for row in common_word_rows], np.int64)
        n = self.seed_words

        def extract_ngrams(word_lists: pa.Array) -> tuple:
            words, offsets = unpack_list_array(word_lists)
            remaining = remaining_word_counts(offsets)
            starts = np.flatnonzero(remaining >= n)
            ngrams = ngram_hashes(words.view(np.uint64), remaining, n).view(np.int64)[
                starts
            ]
            uncommon_cumsum = sizes_to_offsets(~np.isin(words, common_words))
            all_common = uncommon_cumsum[starts + n] == uncommon_cumsum[starts]
            entries = pa.StructArray.from_arrays(
                [ngrams, all_common], ["seed", "is_plain"]
            )
            return (build_list_array(entries, np.searchsorted(starts, offsets)),)

        schema = "grams array<struct<seed: bigint, is_plain: boolean>>"
        with_ngrams = with_computed_columns(
            items.rows, col("words"), extract_ngrams, schema
        )
        ngrams = with_ngrams.select("item", posexplode("grams"))
        ngrams = SizedTable.of(ngrams.selectExpr("item", "pos AS at", "col.*"))
        counts = ngrams.rows.groupBy("seed").agg(
            count_distinct("item").alias("n_items")
        )
        return SizedTable.of(
            SizedTable(counts, ngrams.n_rows, 2).joined_to(ngrams.rows, "seed")
        ).rows

    def _seeds(self, ngrams: DataFrame) -> DataFrame:
        """Select ``seed, item`` pairs.

        An item that could match without its rare n-grams gets fallback seeds along its full length.
        """
        item_window = Window.partitionBy("item")
        segment_size = max(self.reach // 2, MIN_HITS)
        rarity_window = Window.partitionBy("item", expr(f"at div {segment_size}"))
        rarity_window = rarity_window.orderBy(
            desc("is_rare"), "is_plain", "n_items", "seed"
        )
        threshold = f"least({self.shared_share} * n_words, {min(self.shared_words, self.reach)})"
        needs_fallback = f"n_rare < {2 * MIN_HITS} OR n_words - n_rare >= {threshold}"
        return (
            ngrams.withColumn(
                "is_rare", expr(f"n_items <= {self.rare_items} AND NOT is_plain")
            )
            .withColumn("n_words", count("*").over(item_window) + self.seed_words - 1)
            .withColumn("n_rare", count_if("is_rare").over(item_window))
            .withColumn("rank", row_number().over(rarity_window))
            .filter(f"is_rare OR ({needs_fallback}) AND rank <= {2 * MIN_HITS}")
            .select("seed", "item")
            .distinct()
        )

    def _with_own_words(self, items: SizedTable, ngrams: DataFrame) -> SizedTable:
        """Add ``own_words``: the words with shared spans masked, or null if none are shared."""
        run_id = col("at") - row_number().over(Window.partitionBy("item").orderBy("at"))
        shared_spans = (
            ngrams.filter(col("n_items") > self.rare_items)
            .withColumn("run", run_id)
            .groupBy("item", "run")
            .agg(expr("min(at) AS start"), expr(f"max(at) + {self.seed_words} AS end"))
            .filter(f"end - start >= {self.chance_words}")
            .groupBy("item")
            .agg(expr("collect_list(struct(start, end)) AS shared"))
        )
        is_shared = (
            "exists(shared, stretch -> stretch.start <= at AND at < stretch.end)"
        )
        mask_expr = f"nvl2(shared, transform(words, (word, at) -> if({is_shared}, {BLANK}, word)), NULL)"
        masked_items = join_within_groups(
            items.rows, shared_spans, ["item"], how="left"
        )
        masked_items = masked_items.withColumn("own_words", expr(mask_expr)).drop(
            "shared"
        )
        return replace(SizedTable.of(masked_items), width=2 * items.width)

    def _passages(
        self, texts: DataFrame, bloom_filter: np.ndarray, short_sizes: list[int]
    ) -> SizedTable:
        """Extract ``first_word``, ``words`` and ``hits`` for each passage that may contain seeds.

        Items with a length in ``short_sizes`` have one seed, so its hits count ``MIN_HITS`` times.
        """
        n, reach = self.seed_words, self.reach
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

        def extract_passages(texts: pa.Array) -> tuple:
            words = _tokenize_words(texts)
            hashes = words.hashes()
            remaining = remaining_word_counts(words.offsets)
            hit_batches = []
            for size, is_whole_item in [
                (n, False),
                *((size, True) for size in short_sizes),
            ]:
                ngrams = (_hash_whole_items if is_whole_item else ngram_hashes)(
                    hashes, remaining, size
                )
                hits = np.flatnonzero(
                    _might_contain(broadcast_filter.value, ngrams) & (remaining >= size)
                )
                hit_batches += [(hits, ngrams[hits].view(np.int64))] * (
                    MIN_HITS if is_whole_item else 1
                )
            hits, seeds = map(np.concatenate, zip(*hit_batches))
            hits, seeds = np.sort(hits), seeds[np.argsort(hits)]
            hit_rows = np.searchsorted(words.offsets, hits, "right") - 1
            runs = run_offsets(hit_rows, np.cumsum(np.diff(hits, prepend=0) > reach))
            has_min_hits = np.diff(runs) >= MIN_HITS
            first_hit = runs[:-1][has_min_hits]
            n_hits = np.diff(runs)[has_min_hits]

            text_rows = hit_rows[first_hit]
            start = np.maximum(hits[first_hit] - reach, words.offsets[text_rows])
            end = np.minimum(
                hits[first_hit + n_hits - 1] + n + reach, words.offsets[text_rows + 1]
            )
            hit_indices = concat_ranges(first_hit, n_hits)
            pos = hits[hit_indices] - np.repeat(start, n_hits)
            seed = seeds[hit_indices]
            fields = {
                "first_word": start - words.offsets[text_rows],
                "words": build_list_array(
                    hashes[concat_ranges(start, end - start)].view(np.int64),
                    sizes_to_offsets(end - start),
                ),
                "hits": build_list_array(
                    pa.StructArray.from_arrays([pos, seed], ["at", "seed"]),
                    sizes_to_offsets(n_hits),
                ),
            }
            passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            return (
                build_list_array(
                    passages, np.searchsorted(text_rows, np.arange(len(texts) + 1))
                ),
            )

        schema = """passages array<struct<first_word: bigint, words: array<bigint>,
            hits: array<struct<at: bigint, seed: bigint>>>>"""
        with_passages = with_computed_columns(
            texts, col("text"), extract_passages, schema
        )
        # Use inline_outer so Spark does not infer a filter that would scan every text twice.
        passages = with_passages.select(
            "id_hash", "text_hash", inline_outer("passages")
        )
        return SizedTable.of(
            passages.filter("first_word IS NOT NULL"), "8 * size(words)"
        )

    def _aligned(
        self, passages: SizedTable, seeds: SizedTable, items: SizedTable
    ) -> DataFrame:
        """Compute the best local alignment of each item with every passage containing its seeds."""

        @arrow_udf("points bigint, start bigint, end bigint, own_points bigint")
        def align_batch(
            passages: pa.Array, items: pa.Array, masked_items: pa.Array
        ) -> pa.Array:
            results = []
            for passage, item, masked in zip(passages, items, masked_items):
                best = align(
                    passage := passage.values.to_numpy(), item.values.to_numpy()
                )
                masked_best = (
                    align(passage, masked.values.to_numpy())
                    if masked.is_valid
                    else best
                )
                results.append((*best, masked_best[0]))
            field_names = ["points", "start", "end", "own_points"]
            return pa.StructArray.from_arrays(list(np.array(results).T), field_names)

        pairs = (
            seeds.joined_to(
                passages.rows.select(*PASSAGE_KEY_COLUMNS, inline("hits")), "seed"
            )
            .groupBy(*PASSAGE_KEY_COLUMNS, "item")
            .agg(
                expr("count(*) AS n_hits"),
                expr(f"int(greatest(min(at) - {self.reach}, 0)) AS skipped"),
                expr(f"int(max(at) + {self.seed_words + self.reach}) AS until"),
            )
            .filter(col("n_hits") >= MIN_HITS)
        )
        excerpts = (
            passages.select(*PASSAGE_KEY_COLUMNS, "words")
            .joined_to(pairs, *PASSAGE_KEY_COLUMNS)
            .withColumn("part", expr("slice(words, skipped + 1, until - skipped)"))
            .drop("words")
        )
        return (
            items.joined_to(excerpts, "item")
            # Alignment is CPU-heavy on little data, so Spark would use too few tasks. Partition on
            # a hash, because Spark would optimise away a shuffle on the preceding grouping keys.
            .repartition(
                max_partitions(pairs.sparkSession),
                xxhash64(*PASSAGE_KEY_COLUMNS, "item"),
            )
            .withColumn(
                "found", align_batch.asNondeterministic()("part", "words", "own_words")
            )
            .selectExpr(
                "id_hash",
                "text_hash",
                "item",
                "item_id",
                "size(words) AS n_words",
                "found.points",
                "found.own_points",
                "first_word + skipped + found.start AS start_word",
                "first_word + skipped + found.end AS end_word",
            )
        )


def _tokenize_words(texts: pa.Array) -> Words:
    if unpack_binary_array(texts)[0].max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    return tokenize_unicode(texts)


def _hash_whole_items(hashes: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Rehash n-grams so that a whole item does not collide with an n-gram of a longer item."""
    return mix64(ngram_hashes(hashes, left, size))


def _build_whole_item_seeds(items: DataFrame) -> DataFrame:
    def hash_items(word_lists: pa.Array) -> tuple:
        words, offsets = unpack_list_array(word_lists)
        hashes = _hash_whole_items(
            words.view(np.uint64),
            remaining_word_counts(offsets),
            np.diff(offsets).max(),
        )
        return (hashes[offsets[:-1]].view(np.int64),)

    return with_computed_columns(items, col("words"), hash_items, "seed bigint").select(
        "seed", "item"
    )


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman local alignment's score, start and end in the passage.

    Only one row of the scoring matrix is kept. Each cell packs its score into the high 32 bits and
    its alignment's start position into the low 32 bits, so no traceback is needed.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row, best, end = initial_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(initial_row, row + (GAP << 32))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        pos = int(row.argmax())
        if row[pos] >> 32 > best >> 32:
            best, end = int(row[pos]), pos
    return best >> 32, best & 0xFFFFFFFF, end


def _build_bloom_filter(seeds: SizedTable) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds.

    A seed's high bits select a 64-bit block, and its low bits select three bits within that block.
    """
    index_bits = min(seeds.n_rows.bit_length() + 1, MAX_FILTER_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    nonzero_blocks = (
        seeds.rows.groupBy(shiftrightunsigned("seed", 64 - index_bits).alias("block"))
        .agg(expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _might_contain(blocks: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    block = blocks.take(
        (ngrams >> np.uint64(65 - len(blocks).bit_length())).view(np.int64)
    )
    all_bits_set = np.uint64(1)
    for shift in BIT_SHIFTS:
        all_bits_set = all_bits_set & block >> (
            ngrams >> np.uint64(shift) & np.uint64(63)
        )
    return all_bits_set != 0
