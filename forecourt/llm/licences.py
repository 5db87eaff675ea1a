"""Resolve each file's licence from its own text, falling back to the nearest licence file in its tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from forecourt.llm.frames import append_columns, column, stored
from forecourt.llm.licence_matching import TemplateIndex
from forecourt.llm.licence_templates import TEMPLATES

SIMILARITY_THRESHOLD = 0.75
MAX_TEMPLATE_CHARACTERS = 16 << 20
# Matches the names of files that declare the licence for their directory.
LICENCE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|[-_].*\.\d+)?(\.(txt|md|rst|lesser|lib))?$"


def match_licences(
    docs: DataFrame,
    text: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Append the ``licence`` declared anywhere in each text and the cosine ``similarity`` of the match.

    ``templates`` maps each licence to its template texts. Both columns are null if no passage meets
    ``threshold``, including for null or empty texts. If a text has several notices, the most complete
    grant is selected, and ties go to the licence that sorts first. Duplicate rows are preserved.
    """
    if (
        sum(len(variant) for variants in templates.values() for variant in variants)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates are broadcast, and may hold {MAX_TEMPLATE_CHARACTERS} characters"
        )
    index_broadcast = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    return append_columns(
        docs,
        [column(text).cast("string")],
        lambda: partial(index_broadcast.value.match, threshold=threshold),
        "licence string, similarity double",
    )


def _directory_join_key(repo: Column, path_parts: Column) -> Column:
    """Build a null-safe join key, so that files with a null repository still match each other."""
    return struct(repo.alias("repo"), path_parts.alias("names"))


def _find_nearest_licence_files(files: DataFrame) -> DataFrame:
    """Return the nearest licence file at or above each ``directory``, if there is one, as ``inherited``."""
    sort_key = struct(
        -coalesce("own.similarity", lit(0.0)), "own.licence", "own.licence_path"
    )
    by_directory = files.filter("is_licence_file").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licences_df = by_directory.agg(min_by("own", sort_key).alias("stated"))
    path_parts = col("directory.names")
    ancestors_df = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(path_parts))))
        .withColumn(
            "ancestor",
            _directory_join_key(
                col("directory.repo"), F.slice(path_parts, 1, col("depth"))
            ),
        )
    )
    candidates_df = ancestors_df.join(stored(directory_licences_df), "ancestor")
    return candidates_df.groupBy("directory").agg(
        max_by("stated", "depth").alias("inherited")
    )


def scan_licences(
    files: DataFrame,
    *,
    doc_id: str = "doc_id",
    repo: str = "repo",
    path: str = "path",
    text: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Resolve the licence of each file.

    Returns ``doc_id``, ``repo``, ``path``, ``licence``, ``similarity``, ``licence_path`` and ``origin``.
    ``licence_path`` is the file that determined the result, and ``origin`` is one of:

    - ``own``: the file declares a licence itself;
    - ``inherited``: it comes from the nearest licence file in this or an ancestor directory of the ``repo``;
    - ``unrecognised``: the nearest licence file matches no template, and shadows any further up;
    - ``none``: there is no licence file.

    Texts are matched map-side and only paths are shuffled: each distinct directory is joined once
    with its ancestors. Paths are split on ``/``, ignoring empty and ``.`` components. Files without a
    path inherit nothing, and files with a null repository are treated as one repository. If a directory
    has several licence files, the closest match is used. Null or empty texts declare no licence, and
    long texts are not truncated. Duplicate rows are preserved, empty input gives empty output, and
    other columns are ignored.
    """
    input_df = files.select(*map(column, (doc_id, repo, path, text))).toDF(
        "doc_id", "repo", "path", "text"
    )
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = _directory_join_key(
        col("repo"), F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )
    matched_df = match_licences(input_df, "text", templates, threshold).select(
        "doc_id",
        "repo",
        "path",
        struct("licence", "similarity", col("path").alias("licence_path")).alias("own"),
        when(size(parts) > 0, directory).alias("directory"),
        try_element_at(parts, lit(-1))
        .rlike(LICENCE_FILE_PATTERN)
        .alias("is_licence_file"),
    )
    # Materialise both sides of the join so Spark can split partitions skewed by a large directory.
    matched_df = stored(matched_df)
    joined_df = matched_df.join(
        stored(_find_nearest_licence_files(matched_df)), "directory", "left"
    )

    has_own_licence = col("own.licence").isNotNull()
    origin = (
        when(has_own_licence, "own")
        .when(col("inherited.licence").isNotNull(), "inherited")
        .when(col("inherited").isNotNull(), "unrecognised")
        .otherwise("none")
    )
    resolved_df = joined_df.withColumn(
        "decided", when(has_own_licence, col("own")).otherwise(col("inherited"))
    )
    return resolved_df.select(
        "doc_id", "repo", "path", "decided.*", origin.alias("origin")
    )
