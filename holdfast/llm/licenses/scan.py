"""Detect each file's declared license, falling back to the nearest enclosing directory with a license file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import named
from holdfast.llm.licenses.matching import (
    Templates,
    match_templates,
    extract_legal_passages,
)
from holdfast.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.operators.skew import salted_join
from holdfast.session import materialize, releases_scratch

MIN_SIMILARITY = 0.7
UNKNOWN = "unknown"
LICENSE_FILE_NAME = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][a-z]+(?:-[\d.]*\d)?)?(?:\.(?:txt|md|rst|lesser))?$"
DIRECTORY_KEYS = ["repo", "directory"]


def _extract_file_metadata(files: DataFrame) -> DataFrame:
    """Replace each file's text with its legal passages, and add a surrogate key, directory and license file flag."""
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = (
        F.try_element_at(segments, F.lit(-1)).rlike(LICENSE_FILE_NAME).eqNullSafe(True)
    )
    return files.select(
        F.monotonically_increasing_id().alias("file_no"),
        "doc_id",
        "repo",
        "path",
        F.array_join(
            F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        extract_legal_passages(F.col("text"), is_license_file).alias("passages"),
    )


def _detect_declared_licenses(
    file_metadata: DataFrame, templates: Templates, min_similarity: float
) -> DataFrame:
    """Return the declared license with the most evidence for each file_no, as the ``stated`` column.

    Passages are deduplicated before matching. "All rights reserved" often precedes a license grant, so it is only
    selected when no grant is found.
    """
    passages = file_metadata.select("file_no", F.explode("passages").alias("passage"))
    passages = passages.withColumn("digest", F.unhex(F.md5("passage")))
    matches = match_templates(
        passages.drop("file_no").dropDuplicates(["digest"]), templates
    )
    matches = materialize(matches.where(F.col("similarity") >= min_similarity))
    joined = salted_join(passages.drop("passage"), matches, ["digest"], "file_no")
    is_grant = F.col("license") != ALL_RIGHTS_RESERVED
    return joined.groupBy("file_no").agg(
        F.max(F.struct(is_grant, "evidence", "license", "similarity")).alias("stated")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's ``inherited`` license from the nearest license files at or above it, if any."""
    names = F.array_join(
        F.sort_array(F.collect_set(F.coalesce("stated.license", F.lit(UNKNOWN)))),
        " AND ",
    )
    fields = {
        "license": names,
        "similarity": F.min("stated.similarity"),
        "path": F.min("path"),
    }
    dir_licenses = (
        files.where("is_license_file")
        .groupBy(DIRECTORY_KEYS)
        .agg(F.struct(*named(fields)).alias("inherited"))
    )

    dir_depth = F.when(F.col("directory") == "", 0).otherwise(
        F.size(F.split("directory", "/"))
    )
    ancestors = materialize(
        files.select(DIRECTORY_KEYS)
        .dropna()
        .distinct()
        .select(
            "repo",
            F.col("directory").alias("heir"),
            F.explode(F.sequence(F.lit(0), dir_depth)).alias("depth"),
        )
        .withColumn(
            "directory", F.array_join(F.slice(F.split("heir", "/"), 1, "depth"), "/")
        )
    )
    nearest_license = F.max_by("inherited", "depth").alias("inherited")
    ancestor_licenses = salted_join(ancestors, dir_licenses, DIRECTORY_KEYS, "heir")
    return ancestor_licenses.groupBy("repo", F.col("heir").alias("directory")).agg(
        nearest_license
    )


@releases_scratch
def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each (doc_id, repo, path, text) row. Paths are '/'-separated and relative to the repo.

    Returns doc_id, repo, path, license, similarity, origin and license_path (the file that declares the license).
    The origin is 'license file', 'header' for a notice anywhere in any other file, 'directory' if inherited, or
    'none', in which case the license columns are null. A license file that matches no template is reported as
    'unknown' and still overrides licenses in parent directories. Licenses from multiple license files in one
    directory are joined with ' AND '.

    Null or empty text declares no license. Rows with a null repo or path neither inherit nor propagate a license.
    Duplicate rows and rows with a null id are all reported, extra columns are ignored, and empty input returns no
    rows. Long texts are not truncated. If two licenses in a file have equal evidence, the name that sorts last wins.
    """
    file_metadata = materialize(_extract_file_metadata(files))
    declared_licenses = _detect_declared_licenses(
        file_metadata, templates, min_similarity
    )
    files = materialize(
        file_metadata.drop("passages").join(declared_licenses, "file_no", "left")
    )
    files = salted_join(
        files, _resolve_inherited_licenses(files), DIRECTORY_KEYS, "file_no", "left"
    )

    declares_license = F.col("is_license_file") | F.col("stated").isNotNull()
    declared = F.struct(
        F.coalesce("stated.license", F.lit(UNKNOWN)).alias("license"),
        "stated.similarity",
        "path",
    )
    resolved = F.when(declares_license, declared).otherwise(F.col("inherited"))
    origin = (
        F.when(F.col("is_license_file"), "license file")
        .when(declares_license, "header")
        .when(F.col("inherited").isNotNull(), "directory")
        .otherwise("none")
    )
    return files.select(
        "doc_id",
        "repo",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["path"].alias("license_path"),
    )
