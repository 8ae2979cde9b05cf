"""Author profiles and trust scores for news article collections, built on PySpark."""

from bylines.errors import (
    ConvergenceError,
    EmptySourceError,
    OverlapError,
    SchemaError,
    SourceError,
)
from bylines.operators.profile import DOCUMENTED_OUTPUT, METRICS, build_profiles
from bylines.operators.scoring import trust_scores
from bylines.plans.profile_job import run_profile_job
from bylines.plans.refresh import ProfileRefresh
from bylines.sources.locations import Location, mongodb_collection
from bylines.sources.readers import read_articles
from bylines.sources.schema import DOCUMENTED_INPUT, as_articles
from bylines.sources.sinks import DocumentCollection, save_profiles

__all__ = [
    "DOCUMENTED_INPUT",
    "DOCUMENTED_OUTPUT",
    "METRICS",
    "ConvergenceError",
    "DocumentCollection",
    "EmptySourceError",
    "Location",
    "OverlapError",
    "ProfileRefresh",
    "SchemaError",
    "SourceError",
    "as_articles",
    "build_profiles",
    "mongodb_collection",
    "read_articles",
    "run_profile_job",
    "save_profiles",
    "trust_scores",
]
