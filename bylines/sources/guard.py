"""Pre-write validation run by every job: no target path may overlap a source or another target."""

import os.path
from collections.abc import Sequence
from itertools import combinations, product
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from bylines.errors import OverlapError
from bylines.sources import folders
from bylines.sources.locations import Location
from bylines.workspace import CHECKPOINT_DIR_KEY

LocationLike = Location | str | None


def require_no_overlap(
    spark: SparkSession,
    targets: Sequence[LocationLike],
    sources: Sequence[LocationLike | DataFrame],
) -> None:
    """Raise ``OverlapError`` if a target equals, contains or is nested under a source or another target.

    A target also must not contain the checkpoint directory or an input file of a source DataFrame. Paths are compared
    fully qualified, with local symlinks resolved. Locations without a path, such as databases, are skipped.
    """

    def resolve_uris(locations: Sequence[LocationLike]) -> list[str]:
        paths = (Location.of(location).path for location in locations)
        return [_normalize_uri(folders.uri(spark, path)) for path in paths if path]

    target_uris = resolve_uris(targets)
    source_uris = resolve_uris(
        [source for source in sources if not isinstance(source, DataFrame)]
    )
    for target, other in (
        *product(target_uris, source_uris),
        *combinations(target_uris, 2),
    ):
        if target.startswith(other) or other.startswith(target):
            raise OverlapError(f"writing {target} would delete or spoil {other}")

    input_files = [
        _normalize_uri(file)
        for source in sources
        if isinstance(source, DataFrame)
        for file in source.inputFiles()
    ]
    for target, protected_uri in product(
        target_uris,
        [*input_files, *resolve_uris([spark.conf.get(CHECKPOINT_DIR_KEY, None)])],
    ):
        if protected_uri.startswith(target):
            raise OverlapError(f"writing {target} would delete {protected_uri}")


def _normalize_uri(uri: str) -> str:
    scheme, host, path, *_ = urlsplit(uri)
    path = os.path.realpath(unquote(path)) if scheme == "file" else unquote(path)
    return f"{scheme}://{host}{path.rstrip('/')}/"
