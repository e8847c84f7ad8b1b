"""Remove lines that repeat an earlier one exactly or nearly, by an exact set-similarity join.

A line is the set of its lower-cased words, ordered from rare to common. Lines meet in the buckets
of `line_buckets`, where the prefix, length and positional filters apply. What passes is verified on
the words themselves. Everything runs in the JVM.

One earlier match is enough to remove a line, so large groups are never expanded into pairs:

1. Identical lines collapse to their first occurrence.
2. A semi join within small buckets keeps the lines for which another passes the filters. The lines
   of a crowded bucket are kept unsearched.
3. Each such line is verified against the best of its earliest look-alikes, which settles near
   copies.
4. Only the lines that this leaves open are verified against all their earlier candidates.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from nextstop.functions.arrays import build_lookup_array
from nextstop.llm.documents import document_key, with_document_key
from nextstop.llm.line_buckets import (
    MAX_BUCKET_LINES,
    SKETCH_COLUMNS,
    LineBuckets,
    JaccardThreshold,
    difference_lower_bound,
    materialize_join_side,
    explode_prefix_tokens,
    build_line_sketches,
)
from nextstop.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    union_tables,
)
from nextstop.operators.ordering import number_rows
from nextstop.sources.scratch import (
    ScratchSlot,
    materialize_with_counts,
    materialize,
    scratch_result,
    scratch_table,
)

# Words are counted by this many leading bits of their hash, so every task can hold the table.
SLOT_BITS = 16

# A crowded bucket is searched in square tiles, whose side is this many times a full bucket.
BUCKETS_PER_TILE = 8

# A line with more bytes than this per distinct word loses its repeats before it is compared.
BYTES_PER_WORD = 16

OTHER_WHITESPACE = "\t\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_lines: int = MAX_BUCKET_LINES
) -> DataFrame:
    """Remove from `text` each line whose Jaccard similarity to an earlier line reaches `threshold`.

    Lines are ordered by `doc_id`, nulls last, ties by a hash of the text, then by their place. The
    earlier line may be in the same document, and may itself be removed. Adds `n_lines`, the lines
    with a word, and `n_removed`; other columns are kept. Lines without a word always stay, so a
    null or empty text is unchanged. Texts and lines of any length count whole. Rows equal in
    `doc_id` and `text` are one document and get the same result. No rows give no rows.

    `bucket_lines` divides the work, and changes no result.
    """
    if not 0 < threshold <= 1 or bucket_lines < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and bucket_lines at least 1"
        )
    rule = JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = docs.select(document_key().alias("doc"), "text")
    stored = ScratchSlot()
    hashed = stored.replace(lambda: _hash_lines(texts))
    lines = stored.replace(lambda: _sketch_distinct_lines(hashed, rule))
    buckets = LineBuckets.plan(lines, rule, bucket_lines)

    # From here on only lines with a candidate matter. They are ranked in the order of the corpus.
    meetings = scratch_table(
        _find_candidate_buckets(lines, buckets), "contested-buckets"
    )
    contested = lines.join(
        materialize_join_side(meetings.select("line").distinct()), "line"
    )
    contested, n_contested = materialize_with_counts(contested, "contested-sketches")
    ranked = scratch_result(
        lambda: number_rows(contested, ["place"], "rank"), "ranked-lines"
    )
    words = _get_line_words(ranked, texts)

    settled = materialize_join_side(
        _verified(_select_best_leaders(ranked, rule), words, rule)
    )
    still_open = ranked.join(settled, "line", "left_anti")
    ranks = broadcast_if_small(ranked.select("line", "rank"), n_contested)
    wanted, n_wanted = materialize_with_counts(
        _find_unresolved_buckets(meetings, ranks, settled), "open-buckets"
    )
    asks = _prefilter_by_key(
        buckets.entries(still_open, "rank"), wanted, n_wanted, "bucket"
    )
    offers = _prefilter_by_key(
        buckets.entries(ranked, "rank"), wanted, n_wanted, "bucket"
    )
    candidates = _find_earlier_candidates(
        asks, offers, rule, BUCKETS_PER_TILE * bucket_lines
    )
    matched = materialize_join_side(_verified(candidates, words, rule))
    kept = lines.join(settled, "line", "left_anti").join(matched, "line", "left_anti")
    return _rebuild_documents(docs, kept)


def _normalize_text() -> Column:
    """`text` in lower case, with only spaces and line feeds as white space."""
    text = col("text")
    has_others = greatest(*[text.contains(space) for space in OTHER_WHITESPACE])
    spaced = regexp_replace(text, f"[{OTHER_WHITESPACE}]", " ")
    return lower(when(has_others, spaced).otherwise(text))


def _slot(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 32 - SLOT_BITS)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Per line: its `place`, `line_hash` and word `hashes`, stored so that texts are split once.

    Words are made distinct before they are hashed, so a shared hash can only add candidates. A
    document is stored as one row, since a checkpoint costs more per row than per byte.
    """

    def hashed(line: Column) -> Column:
        words = array_except(F.split(line, " "), array(lit("")))
        hashes = transform(words, lambda word: F.hash(word))
        return struct(xxhash64(line).alias("line_hash"), hashes.alias("hashes"))

    per_line = transform(F.split(_normalize_text(), "\n"), hashed).alias("lines")
    lines = materialize(texts.select("doc", per_line)).select(
        "doc", posexplode("lines")
    )
    filled = lines.filter("size(col.hashes) > 0")
    return filled.selectExpr(
        "struct(doc, pos AS line_no) AS place", "col.line_hash", "col.hashes"
    )


def _build_frequency_order(hashed: DataFrame) -> tuple[Column, int]:
    """Per slot, the bits to flip in a hash so that hashes sort by their slot's count.

    The second result is the flipped hash that about half of all words lie below.
    """
    counted = hashed.select(explode("hashes")).groupBy(_slot(col("col"))).count()
    counts = np.bincount(*map(np.asarray, counted.toArrow()), 1 << SLOT_BITS)
    by_count = np.argsort(counts, kind="stable")
    signed_rank = np.argsort(by_count) - len(counts) // 2
    masks = (signed_rank ^ np.arange(len(counts))) << (32 - SLOT_BITS)
    middle_slot = by_count[np.searchsorted(counts[by_count].cumsum(), counts.sum() / 2)]
    middle = int(signed_rank[middle_slot]) << (32 - SLOT_BITS)
    return (
        build_lookup_array(
            hashed.sparkSession, masks.astype(np.int32).tolist(), "array<int>"
        ),
        middle,
    )


def _sketch_distinct_lines(hashed: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Store the `sketches` of the distinct lines, each with its first `place` and an id `line`."""
    masks, middle = _build_frequency_order(hashed)

    def rarity(word_hash: Column) -> Column:
        # An array that is known to hold no null is sorted without boxing its numbers.
        return word_hash.bitwiseXOR(coalesce(get("masks", _slot(word_hash)), lit(0)))

    masked = hashed.withColumn("masks", masks)
    tokens = masked.select(
        "place", "line_hash", transform("hashes", rarity).alias("tokens")
    )
    sketched = build_line_sketches(tokens, rule, middle)
    distinct = sketched.groupBy(sketched.columns[1:]).agg(F.min("place").alias("place"))
    numbered = distinct.withColumn("line", monotonically_increasing_id())
    return materialize(numbered.drop("line_hash"))


def _find_candidate_buckets(lines: DataFrame, buckets: LineBuckets) -> DataFrame:
    """Each `line` with every `bucket` in which it has a candidate, or which is crowded.

    The entries of a crowded bucket get position -1 and are scattered, each to meet only itself.
    Scattering them a second time restores their bucket.
    """
    scattered = expr("if(position < 0, bucket ^ xxhash64(line), bucket)")
    entries = buckets.entries(lines, "line")
    entries = entries.withColumn("position", expr("if(is_crowded, -1, position)"))
    entries = entries.withColumn("bucket", scattered).drop("is_crowded", "previous")
    # Both sides use every column, so they read the same shuffle.
    together = expr("a.bucket = b.bucket AND (a.line != b.line OR a.position < 0)")
    meets = buckets.rule.may_match("a.", "b.") & together
    met = entries.alias("a").join(entries.alias("b").hint("merge"), meets, "left_semi")
    return met.select("line", scattered.alias("bucket"))


def _prefilter_by_key(
    rows: DataFrame, wanted: DataFrame, n_wanted: int, key: str
) -> DataFrame:
    """Spare a later shuffle the rows whose `key` a stored table lacks, as far as memory allows."""
    return prefilter_by_keys(rows, wanted, [key], n_wanted) or rows


def _add_other_prefix(rows: DataFrame, *shared: str) -> DataFrame:
    return rows.toDF(
        *[name if name in shared else f"other_{name}" for name in rows.columns]
    )


def _get_line_words(ranked: DataFrame, texts: DataFrame) -> DataFrame:
    """Per `rank` and `line`, its `words` between spaces, of which `size` are distinct."""
    lists, n_docs = _group_by_document(
        ranked, struct("rank", "line", "size", "place.line_no")
    )
    # Other texts are turned away by their id, before they are hashed or shuffled.
    id_hash = xxhash64("doc.doc_id").alias("id_hash")
    texts = _prefilter_by_key(
        texts.select("*", id_hash), lists.select(id_hash), n_docs, "id_hash"
    )
    found = texts.join(lists, "doc")
    # A generator has the text split once for all its lines.
    split = explode(array(F.split("text", "\n"))).alias("lines")
    picked = expr("transform(items, item -> struct(item, lines[item.line_no] AS text))")
    contents = found.select("items", split).select(inline(picked).alias("item", "text"))
    distinct = array_join(array_distinct(F.split(_normalize_text(), " ")), " ")
    is_wordy = octet_length("text") > BYTES_PER_WORD * col("item.size")
    words = when(is_wordy, distinct).otherwise(_normalize_text()).alias("words")
    contents = contents.select("item.rank", "item.line", "item.size", words)
    return scratch_table(contents, "contested-lines")


def _group_by_document(lines: DataFrame, item: Column) -> tuple[DataFrame, int]:
    """Each `doc`'s `items`, one per line, measured for a join with the texts; and how many docs."""
    grouped = lines.groupBy("place.doc.text_hash", col("place.doc").alias("doc"))
    lists = grouped.agg(collect_list(item).alias("items"))
    lists, n_docs, n_items = materialize_with_counts(lists, "line-lists", size("items"))
    return (
        broadcast_if_small(lists.select("doc", "items"), n_docs, 40 * n_items),
        n_docs,
    )


def _select_best_leaders(ranked: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """At most one `other_rank` for each `rank`: the likeliest of the lines that lead its looks.

    A look is a prefix word and, for three words in four, 16 parity bits. Its earliest line leads.
    """
    bits = "if(token & 3 = 0, 0, shiftright(parity_a ^ parity_b, token & 48) & 65535)"
    looks = explode_prefix_tokens(ranked, rule).selectExpr(
        "rank", f"xxhash64(token, {bits}) AS look"
    )
    leaders = looks.groupBy("look").agg(
        F.min("rank").alias("other_rank"), count("*").alias("n")
    )
    led = lookup_join(looks, leaders.filter("n > 1"), ["look"], "inner").filter(
        "other_rank < rank"
    )
    pairs = _join_both_sides(
        led.groupBy("rank", "other_rank").count(),
        ranked.select("rank", *SKETCH_COLUMNS),
    )
    promise = (col("count") - difference_lower_bound()).alias("promise")
    best = F.max(struct(promise, "other_rank"))["other_rank"]
    return (
        pairs.filter(rule.may_be_similar())
        .groupBy("rank")
        .agg(best.alias("other_rank"))
    )


def _find_unresolved_buckets(
    meetings: DataFrame, ranks: DataFrame, settled: DataFrame
) -> DataFrame:
    """Each `bucket` in which a line that is not settled comes after another contested line.

    The first of a group of near copies is never settled, but has nothing to look for either.
    """
    members = meetings.join(ranks, "line")
    members = members.join(settled.withColumn("is_settled", lit(True)), "line", "left")
    is_open = expr("min(rank) < max(if(is_settled, NULL, rank)) AS is_open")
    return members.groupBy("bucket").agg(is_open).filter("is_open").select("bucket")


def _find_earlier_candidates(
    asks: DataFrame, offers: DataFrame, rule: JaccardThreshold, tile_lines: int
) -> DataFrame:
    """Each asking `rank` with every `other_rank` on offer before it that passes the filters.

    The entry of the shorter of two similar lines is `early`: it leaves words enough for a line of
    its own size. Two late entries never meet, which keeps the lines around one template apart.
    """
    is_early = rule.longest_match() >= col("size")
    sides = when(is_early, lit([True, False])).otherwise(lit([True]))
    asks = asks.withColumn("early", explode(sides))
    offers = offers.withColumn("early", is_early)
    asks, offers = _assign_join_tiles(asks, offers, ["bucket", "early"], tile_lines)
    met = asks.join(_add_other_prefix(offers, "tile").hint("merge"), "tile")
    # Lines that also share the word before have met there already.
    is_new = expr(
        "other_rank < rank AND (previous IS NULL OR NOT previous <=> other_previous)"
    )
    return met.filter(is_new & rule.may_match()).select("rank", "other_rank").distinct()


def _assign_join_tiles(
    asks: DataFrame, offers: DataFrame, keys: list[str], tile_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` in which each ask meets each offer of its key, some `tile_lines` of either."""
    sides = [
        asks.withColumn("is_ask", lit(True)),
        offers.withColumn("is_ask", lit(False)),
    ]
    grids = union_tables(*sides).filter("is_crowded").groupBy(keys)
    grids = grids.agg(
        expr(f"ceil(count_if(is_ask) / {tile_lines}) AS n_rows"),
        expr(f"ceil(count_if(NOT is_ask) / {tile_lines}) AS n_columns"),
    )
    grids = materialize_join_side(grids.filter("n_rows * n_columns != 1"))

    def spread(entries: DataFrame, own: str, across: str) -> DataFrame:
        placed = entries.join(grids, keys, "left").filter(f"NOT n_{across}s <=> 0")
        copies = placed.withColumn(
            across, expr(f"explode_outer(sequence(0, n_{across}s - 1))")
        )
        copies = copies.withColumn(own, pmod(xxhash64("rank"), f"n_{own}s"))
        tile = xxhash64(*keys, "row", "column").alias("tile")
        return copies.select(tile, "rank", *SKETCH_COLUMNS, "position", "previous")

    return spread(asks, "row", "column"), spread(offers, "column", "row")


def _verified(pairs: DataFrame, words: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """The id of each `line` whose `rank` is paired with the `other_rank` of a similar one."""
    return _join_both_sides(pairs, words).filter(rule.holds()).select("line").distinct()


def _join_both_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Add a table's columns for `rank` and for `other_rank`, shuffling few of its other rows."""
    pairs, n_pairs = materialize_with_counts(pairs, "line-pairs")
    own = lookup_join(
        pairs, _prefilter_by_key(table, pairs, n_pairs, "rank"), ["rank"], "inner"
    )
    others = _prefilter_by_key(_add_other_prefix(table), pairs, n_pairs, "other_rank")
    return lookup_join(own, others, ["other_rank"], "inner")


def _rebuild_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    lists, _ = _group_by_document(kept, col("place.line_no"))
    split = explode(array(F.split(coalesce("row.text", lit("")), "\n"))).alias("lines")
    rows = (
        with_document_key(docs).join(lists, "doc", "left").select("row", "items", split)
    )

    def line(line_no: Column) -> Column:
        return get("lines", line_no)

    every = sequence(lit(0), size("lines") - 1)
    spaces = lit(f" {OTHER_WHITESPACE}")
    filled = F.filter(every, lambda line_no: ltrim(line(line_no), spaces) != "")
    rows = rows.withColumn("filled", filled)
    rows = rows.withColumn(
        "removed", coalesce(array_except("filled", "items"), "filled")
    )
    rest = array_join(transform(array_except(every, "removed"), line), "\n")
    row = (
        col("row")
        .withField("text", when(size("removed") > 0, rest).otherwise(col("row.text")))
        .withField("n_lines", size("filled").cast("long"))
        .withField("n_removed", size("removed").cast("long"))
    )
    return rows.select(row.alias("row")).select("row.*")
