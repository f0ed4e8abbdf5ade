"""Deduplicate repeated runs of lines using a suffix array. No Python runs on the executors.

1. Assign an id to every line that occurs at least twice. Unique lines cannot be part of a repeat, so they only
   split documents into sequences of ids. Identical sequences are represented by their first occurrence.
2. Sort the suffixes of those sequences by prefix doubling, and get each adjacent pair's longest common prefix (LCP).
3. Each suffix array interval with a sufficiently long LCP holds all occurrences of one run.
   Keep the first occurrence and remove the interval's common prefix from the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    expr,
    first,
    flatten,
    greatest,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelgate.llm.suffix_array import block_bits, build_suffix_array
from reelgate.llm.tables import (
    WORD_PATTERN,
    Scratch,
    join_results,
    document_key,
    let,
    materialise,
    text_or_empty,
    with_prefix_sum,
)

# The two halves of a 128-bit hash.
_DIGEST_COLUMNS = ["high", "low"]


def remove_repeated_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove from ``text`` every run of lines that contains a word and also occurs at an earlier position.

    By default, a duplicate line with a word is removed however short it is, and a blank line only as part of such
    a run. Runs shorter than ``min_chars`` are kept; lines end at ``\\n``, which counts as one character.
    Positions are ordered by ``doc_id``, nulls last, then by line. The earlier occurrence may be in the same document
    and may overlap the later one. The first occurrence of every line is kept.

    Returns every input row with its new ``text``, the maximal ``removed_runs`` (``start`` and exclusive ``stop``,
    as zero-based line numbers) and ``n_removed_lines``. Columns with those names are replaced and all others kept.
    Null text stays null, and text with all lines removed becomes empty. Rows with the same id and text count as
    one document and get the same result; other rows that share an id are ordered by a hash of their text.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    with Scratch(documents.sparkSession, "line-dedup") as scratch:
        sequences = scratch.store(
            _find_candidate_sequences(
                _find_repeated_lines(documents, scratch), min_chars
            )
        )
        distinct = sequences.groupBy(_DIGEST_COLUMNS).agg(
            F.min("place").alias("earliest"), first("lines").alias("lines")
        )
        lines = scratch.store(_to_suffix_array_input(distinct))
        bits = block_bits(lines)
        runs = _find_minimal_runs(lines, min_chars).join(
            build_suffix_array(lines, bits, scratch), "at"
        )
        duplicates = _find_duplicate_runs(scratch.store(runs.drop("at")), bits, scratch)
        removals = materialise(
            _merge_runs_by_document(
                duplicates.unionByName(_find_duplicate_sequences(sequences, lines))
            )
        )
    return join_results(documents, document_key(), removals, _remove_runs)


def _digest(column: str) -> list[Column]:
    return [xxhash64(lit(name), column).alias(name) for name in _DIGEST_COLUMNS]


def _find_repeated_lines(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each repeated line's document ``key``, ``line`` number, ``chars``, ``has_word`` and ``symbol`` id."""
    split_docs = documents.select(
        document_key().alias("key"), split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select("key", posexplode_outer("lines").alias("line", "text"))
    chars = (F.length("text") + 1).alias("chars")
    has_word = col("text").rlike(WORD_PATTERN).alias("has_word")
    lines = scratch.store(
        lines.select("key", "line", chars, has_word, *_digest("text"))
    )
    repeated = (
        lines.groupBy(_DIGEST_COLUMNS)
        .count()
        .filter("count > 1")
        .sortWithinPartitions(_DIGEST_COLUMNS)
    )
    symbol_ids = repeated.select(
        *_DIGEST_COLUMNS, monotonically_increasing_id().alias("symbol")
    )
    return lines.join(scratch.store(symbol_ids), _DIGEST_COLUMNS)


def _find_candidate_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return sequences of consecutive ``lines`` that contain a word and reach ``min_chars``, by starting ``place``."""
    sequence_id = col("line") - dense_rank().over(
        Window.partitionBy("key").orderBy("line")
    )
    return (
        lines.withColumn("stretch", sequence_id)
        .groupBy("key", "stretch")
        .agg(
            sort_array(
                collect_set(struct("line", "symbol", "chars", "has_word"))
            ).alias("lines")
        )
        .filter(array_contains("lines.has_word", True))
        .filter(
            aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars)
            >= min_chars
        )
        .select(
            expr("struct(key, lines[0].line as line) as place"),
            "lines",
            *_digest("lines.symbol")
        )
    )


def _to_suffix_array_input(distinct_sequences: DataFrame) -> DataFrame:
    """Explode the first occurrence of each sequence into one row per line, as input to ``build_suffix_array``."""
    sorted_sequences = distinct_sequences.sortWithinPartitions(
        _DIGEST_COLUMNS
    ).withColumn("size", size("lines"))
    return (
        sorted_sequences.select(
            *_DIGEST_COLUMNS,
            "earliest.*",
            "size",
            posexplode("lines").alias("offset", "own")
        )
        .withColumn("at", monotonically_increasing_id())
        .withColumns({"line": expr("line + offset"), "start": expr("at - offset")})
        .withColumn("end", expr("start + size"))
        .select(
            *_DIGEST_COLUMNS,
            "key",
            "line",
            "own.symbol",
            "own.chars",
            "own.has_word",
            "at",
            "start",
            "end"
        )
    )


def _find_duplicate_sequences(sequences: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line ranges of sequences excluded from the suffix array as exact duplicates of an earlier one."""
    earliest = lines.filter("at = start").selectExpr(
        *_DIGEST_COLUMNS, "struct(key, line) as earliest", "end - start as size"
    )
    duplicates = sequences.join(earliest, _DIGEST_COLUMNS).filter("place != earliest")
    return duplicates.selectExpr(
        "place.key as key", "place.line as start", "place.line + size as stop"
    )


def _find_minimal_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the shortest qualifying runs that start or end at each line.

    A run qualifies if it contains a word and reaches ``min_chars``. The minimal runs cover all longer ones.
    """
    window = Window.partitionBy("end")
    chars = col("chars")
    cum_chars = col("through")
    forward = window.orderBy(cum_chars - chars).rangeBetween(0, min_chars - 1)
    backward = window.orderBy(cum_chars).rangeBetween(1 - min_chars, 0)
    n_ahead, n_behind = (
        when(F.sum(chars).over(w) >= min_chars, count("*").over(w))
        for w in (forward, backward)
    )

    def extend_to_word(length: Column, order: Column) -> Column:
        nearest_word = last(when(col("has_word"), col("at")), ignorenulls=True).over(
            window.orderBy(order)
        )
        min_length = F.abs(nearest_word - col("at")) + 1
        return when(
            length.isNotNull() & min_length.isNotNull(), greatest(length, min_length)
        )

    return (
        lines.withColumn("through", F.sum(chars).over(window.orderBy("at")))
        .withColumns(
            {
                "ahead": extend_to_word(n_ahead, desc("at")),
                "behind": extend_to_word(n_behind, asc("at")),
            }
        )
        .selectExpr(
            "key",
            "line",
            "at",
            "stack(2, 0L, ahead, behind - 1, behind) as (back, length)",
        )
        .filter("length > 0")
        .selectExpr("key", "line - back as line", "at - back as at", "length")
        .distinct()
    )


def _find_duplicate_runs(runs: DataFrame, bits: int, scratch: Scratch) -> DataFrame:
    """Return all but the first occurrence in each LCP interval, extended to the interval's longest common prefix."""
    runs = runs.withColumn("opens", expr("int(lcp < length)"))
    members = scratch.store(
        with_prefix_sum(
            runs, "opens", ["length"], ["rank"], shiftright("rank", bits)
        ).selectExpr(
            "struct(key, line) as place",
            "length",
            "before + opens as interval_no",
            "if(opens = 0, lcp, null) as lcp",
        )
    )
    interval_keys = ["length", "interval_no"]
    intervals = members.groupBy(interval_keys).agg(
        F.min("place").alias("earliest"), F.min("lcp").alias("shared")
    )
    duplicates = members.join(
        scratch.store(intervals.filter("shared > 0")), interval_keys
    ).filter("place != earliest")
    return duplicates.selectExpr(
        "place.key as key", "place.line as start", "place.line + shared as stop"
    )


def _merge_runs_by_document(duplicates: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_run = struct(
        F.min("start").cast("int").alias("start"),
        F.max("stop").cast("int").alias("stop"),
    )
    return (
        duplicates.withColumn(
            "apart", (col("start") > coalesce(prev_max_stop, lit(-1))).cast("int")
        )
        .withColumn("run_no", F.sum("apart").over(window))
        .groupBy("key", "run_no")
        .agg(merged_run.alias("run"))
        .groupBy("key")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _remove_runs(removal: Column) -> dict[str, Column]:
    runs = coalesce(removal["runs"], array())
    removed_indices = flatten(
        transform(runs, lambda run: sequence(run["start"], run["stop"] - 1))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = when(
        size(runs) > 0, let(split(text_or_empty(), "\n"), rebuild_text)
    ).otherwise(col("text"))
    return {
        "text": text,
        "removed_runs": runs,
        "n_removed_lines": size(removed_indices).cast("long"),
    }
