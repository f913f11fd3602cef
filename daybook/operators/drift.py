"""Suggested mappings for unknown columns in files with schema drift.

Positional matching fails when columns are renamed and also reordered, added or dropped. A column
can still be identified by comparing its value patterns with those already in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions import csv_text
from daybook.functions.numbers import finite_or_null
from daybook.operators.joins import lookup_join
from daybook.operators.records import with_column_positions
from daybook.runtime import pin
from daybook.schema import SALES_COLUMNS
from daybook.sources.landing import LandingArea

NAME_WEIGHT = 0.25
MIN_SCORE = 0.5

_FIELD_KEY = ["path", "source_position"]


def _text_shape(text: str) -> str:
    return f"mask({text}, NULL, NULL, '9', NULL)"


def _number_shape(number: str) -> str:
    magnitude = f"string(try_cast(floor(log2(abs({number}))) AS int))"
    return f"concat_ws(' ', '#', if({number} = rint({number}), 'whole', 'part'), {magnitude})"


def learn_column_shapes(raw: DataFrame) -> DataFrame:
    """Estimate the probability (`chances`) of each expected column given a value's `shape`.

    A string's shape is the string with its digits masked; a number's is its magnitude and whether
    it is an integer.
    """
    string_cols = [name for name, dtype in SALES_COLUMNS.items() if dtype == "string"]
    numeric_cols = [
        finite_or_null(name).alias(name)
        for name in SALES_COLUMNS
        if name not in string_cols
    ]

    def count_shapes(columns: list, shape: str) -> DataFrame:
        values = raw.unpivot([], columns, "column_name", "value").dropna()
        return values.groupBy(expr(f"{shape} AS shape"), "column_name").count()

    counts = "map_from_entries(collect_list(struct(column_name, count))) AS counts"
    return (
        count_shapes(string_cols, _text_shape("value"))
        .unionByName(count_shapes(numeric_cols, _number_shape("value")))
        .groupBy("shape")
        .agg(expr(counts), expr("sum(count) AS total"))
        .selectExpr(
            "shape",
            "transform_values(counts, (name, count) -> count / total) AS chances",
        )
    )


def match_drifted_columns(landing: LandingArea, shapes: DataFrame) -> DataFrame:
    """Return one row per unrecognised header field with its most likely expected column.

    Only columns missing from the header are proposed, each at most once per file. `value_score` is
    the mean probability that the field's values come from the column, `name_score` is the name
    similarity, and `score` is their weighted average. Without a confident match, `proposed_column`
    is null and the scores are those of the best candidate, if any.
    """
    missing_cols = f"filter({csv_text.EXPECTED_HEADER}, (name, index) -> named[index] = 0) AS absent"
    unknown_fields = pin(
        with_column_positions(landing.headers().filter("fault IS NULL"))
        .selectExpr("*", "explode(coalesce(unclaimed, array())) AS source_position")
        .selectExpr(
            *_FIELD_KEY, "header[source_position - 1] AS source_name", missing_cols
        )
    )
    candidates = (
        unknown_fields.join(
            _value_scores(landing.only(unknown_fields).blocks(), shapes),
            _FIELD_KEY,
            "left",
        )
        .selectExpr("*", "explode_outer(absent) AS candidate")
        .selectExpr(
            *_FIELD_KEY,
            "source_name",
            "candidate",
            f"round({_name_similarity('source_name', 'candidate')}, 4) AS name_score",
            "round(try_element_at(value_scores, candidate), 4) AS value_score",
        )
        .selectExpr(
            "*",
            f"""round({NAME_WEIGHT} * name_score
                      + {1 - NAME_WEIGHT} * coalesce(value_score, name_score), 4) AS score""",
        )
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY path, {} ORDER BY score DESC, {})".format
    )
    is_best_match = (
        f"score >= {MIN_SCORE} AND {rank_sql('candidate', 'source_position')} = 1"
    )
    return (
        candidates.selectExpr(
            "*", f"{rank_sql('source_position', 'candidate')} AS choice"
        )
        .filter("choice = 1")
        .selectExpr(
            *_FIELD_KEY,
            "source_name",
            f"if({is_best_match}, candidate, NULL) AS proposed_column",
            "name_score",
            "value_score",
            "score",
        )
    )


def _value_scores(blocks: DataFrame, shapes: DataFrame) -> DataFrame:
    shape = (
        f"if(number IS NULL, {_text_shape('text')}, {_number_shape('number')}) AS shape"
    )
    shape_counts = (
        with_column_positions(blocks)
        .selectExpr("path", "unclaimed", "explode(coalesce(lines, array())) AS line")
        .withColumn("fields", csv_text.parse_record("line"))
        .selectExpr("*", "explode_outer(unclaimed) AS source_position")
        .withColumn("text", expr("get(fields, source_position - 1)"))
        .filter("text IS NOT NULL")
        .withColumn("number", csv_text.parse_number("text"))
        .groupBy(*_FIELD_KEY, expr(shape))
        .count()
    )
    mean_probabilities = ", ".join(
        f"'{name}', sum(count * coalesce(try_element_at(chances, '{name}'), 0)) / sum(count)"
        for name in SALES_COLUMNS
    )
    return (
        lookup_join(shape_counts, shapes, ["shape"], "path", "left")
        .groupBy(*_FIELD_KEY)
        .agg(expr(f"map({mean_probabilities}) AS value_scores"))
    )


def _name_similarity(actual: str, expected: str) -> str:
    """Build SQL for the edit similarity of normalised names; abbreviations score at least 0.8."""
    left, right = (
        f"regexp_replace(lower({name}), '[^a-z0-9]', '')" for name in (actual, expected)
    )
    distance = f"levenshtein({left}, {right})"
    lengths = f"length({left}), length({right})"
    is_abbreviation = (
        f"least({lengths}) >= 3 AND {distance} = greatest({lengths}) - least({lengths})"
    )
    similarity = f"1 - {distance} / greatest({lengths})"
    return f"if({is_abbreviation}, greatest({similarity}, 0.8D), {similarity})"
