"""Counts and shares that describe a text's form, from built-in expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from daybook.llm.frames import (
    WORD,
    wrap_in_struct,
    index_range,
    let,
    release,
    text_or_empty,
    extract_words,
)

REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"


def with_signals(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the struct `signals`, which counts in each whole text:

    - `n_words`, `n_distinct_words`, and `word_chars`, the code points in words;
    - `n_letters`, `n_capitals`, `n_digits` and `n_symbols`;
    - `n_lines` that hold a word, and `n_dup_lines`, those of them that equal an earlier line;
    - `n_repeat_words`, the words inside any window of eight that occurs more than once.

    Every row is measured by itself, without a shuffle, in O(n log n) for n words. A null or empty
    text counts 0 throughout. Other columns pass through unless they are named `signals`. An empty
    table gives no rows.
    """
    text = col("text")

    def characters(kind: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{kind}+", ""))

    def counts(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        named = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_letters": characters(r"[\p{L}\p{M}]"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_digits": characters("[0-9]"),
            "n_symbols": characters(SYMBOL),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_sliding_windows(words), _count_words_in_repeats),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in named.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(extract_words(text).alias("words"), lines.alias("lines"))
    # A generator of one row keeps later filters from copying the work into themselves.
    measured = wrap_in_struct(docs, text=text_or_empty(text_col)).select(
        "row", explode_outer(transform(array(parts), counts)).alias("signals")
    )
    return release(measured, signals=col("signals"))


def share(part: Column, whole: Column) -> Column:
    """A ratio of two counts, 0 if there is nothing to divide by."""
    return part / greatest(whole, lit(1))


def junk_ratios(signals: Column) -> dict[str, Column]:
    """Shares from 0 to 1 that are low in prose and high in some kind of junk."""
    return {
        "symbols": share(signals.n_symbols, signals.word_chars),
        "non_letters": share(
            signals.word_chars - signals.n_letters, signals.word_chars
        ),
        "capitals": share(signals.n_capitals, signals.n_letters),
        "long_words": share(signals.word_chars - signals.n_words, signals.word_chars),
        "duplicate_lines": share(signals.n_dup_lines, signals.n_lines),
        "repeated_words": share(signals.n_repeat_words, signals.n_words),
    }


def _sliding_windows(words: Column) -> Column:
    return transform(
        index_range(0, size(words) - REPEAT_WINDOW + 1),
        lambda start: concat_ws(
            " ", *[words[start + step] for step in range(REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Sorting brings equal windows together; their starts then give the length of their union."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window.text.isin(
                get(ordered, place - 1).text, get(ordered, place + 1).text
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        def own_words(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, own_words), lit(0), lambda total, n: total + n
        )

    numbered = transform(
        windows,
        lambda window, start: struct(window.alias("text"), start.alias("start")),
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    starts = let(sort_array(numbered), repeated_starts)
    return when(all_differ, 0).otherwise(let(starts, covered))
