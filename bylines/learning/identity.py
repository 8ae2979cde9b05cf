"""Deciding which spellings mean the same writer, and uniting their profiles.

Differences in form, a lead-in such as "by" or "Dr." and "last, first" leave no doubt; such spellings share a *name*.
An initial, swapped words or a typo only make a name a candidate for a fuller or commoner one. It is accepted if its
articles appear where the other's do: on the same sites, in the same departments, with the same partners.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    regexp_replace,
    replace,
    struct,
    unhex,
)

from bylines.functions import ColumnOrName, as_count, distinct_values, fold_name
from bylines.operators.listings import listings
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.profile import METRICS, get_required_facets, profile_fields
from bylines.operators.ranking import top_n_per_group
from bylines.operators.scoring import trust_score, with_threshold
from bylines.operators.skew import Lookup, find_hot_keys, salted_join
from bylines.operators.tallies import merge, summarize_by_author, aggregate_by_facet
from bylines.reports.spellings import spelling_counts
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace

# What sites put before a name, in lower case.
NAME_PREFIXES = (
    "von",
    "by",
    "text:",
    "autor:",
    "autorin:",
    "dr.",
    "dr",
    "prof.",
    "prof",
)
_NAME_PREFIX_PATTERN = f"^(?:(?:{'|'.join(map(re.escape, NAME_PREFIXES))}) )+"
# Short names are alike by chance. At this length a typo has even odds, and each letter moves the log-odds by 1.
EVEN_ODDS_LENGTH = 5
# A misspelling that occurs more than once has at most this share of the right name's listings.
TYPO_SHARE = 1 / 3
# The log-odds that a candidate is right before its surroundings are looked at.
PRIOR_LOG_ODDS = 3.0
# How far, in log-odds, the best reading of an ambiguous name must lead the next.
MIN_LOG_ODDS_MARGIN = 1.0
# A writer is taken to have this many more articles in average surroundings, so that none are impossible.
_SMOOTHING = 2


def resolve_identities(articles: DataFrame) -> DataFrame:
    """For each non-null ``spelling``: its ``listings``, the ``author`` it means, and ``matched_by``.

    A writer is called by the commonest spelling of their main name. A doubtful name stays on its own.
    """
    with Workspace(articles.sparkSession, "candidates") as scratch:
        return Workspace(articles.sparkSession, "identities").keep(
            _resolve_spellings(articles, scratch)
        )


def _resolve_spellings(articles: DataFrame, workspace: Workspace) -> DataFrame:
    spellings = workspace.keep(
        spelling_counts(articles).withColumn("name", _normalise_name("folded"))
    )
    # A tie goes to a spelling that needed no repair.
    commonest = "min(struct(-listings, folded <> name, length(spelling), spelling)).spelling AS author"
    names = workspace.keep(
        spellings.groupBy("name").agg(
            F.sum("listings").alias("size"), count("*").alias("count"), expr(commonest)
        )
    )

    candidates = workspace.keep(
        _find_initials_candidates(names, workspace)
        .unionByName(_find_rewrite_candidates(names))
        .unionByName(_find_typo_candidates(names))
    )
    links = _select_best_matches(
        _score_candidates(candidates, workspace.keep(_count_context_features(articles)))
    )
    meant = (
        names.select("name", "count")
        .join(links, "name", "left")
        .withColumn("target", coalesce("target", "name"))
    )
    called = meant.join(names.selectExpr("name AS target", "author"), "target").drop(
        "target"
    )
    resolved = Lookup(workspace, called, "name").attach(
        spellings, "author", "rule", spread_by="spelling"
    )
    matched_by = "CASE WHEN spelling = author THEN 'same' ELSE coalesce(rule, 'form') END AS matched_by"
    return resolved.selectExpr("spelling", "listings", "author", matched_by)


def compute_merged_scores(articles: DataFrame, identities: DataFrame) -> DataFrame:
    """The ``identities``, each with its writer's ``articles``, ``avg_sources`` and ``score`` over all spellings."""
    apart = (
        listings(articles)
        .groupBy(col("author").alias("spelling"))
        .agg(count("*").alias("articles"), F.sum("sources").alias("sources"))
    )
    united = (
        apart.join(identities, "spelling", "left")
        .groupBy("author")
        .agg(
            F.sum("articles").alias("articles"),
            expr("sum(sources) / sum(articles) AS avg_sources"),
            count("*").alias("count"),
        )
    )
    writers = Lookup(Workspace(articles.sparkSession, "united"), united, "author")
    rated = with_threshold(
        writers.attach(identities, "articles", "avg_sources", spread_by="spelling"),
        writers.rows,
    )
    return rated.withColumns(
        {"score": trust_score(), "articles": as_count("articles")}
    ).drop("threshold")


def build_merged_profiles(
    articles: DataFrame,
    identities: DataFrame,
    metrics: Collection[str] = METRICS,
    last_n: int = DEFAULT_LAST_TEXTS,
) -> DataFrame:
    """The profiles that the job would build if every ``spelling`` were replaced by its ``author``.

    The spellings' tallies are renamed and merged, not their listings, so the join has no hot key.
    """
    facets = get_required_facets(metrics, last_n)
    apart = aggregate_by_facet(listings(articles), facets).withColumnRenamed(
        "author", "spelling"
    )
    renamed = apart.join(identities.select("spelling", "author"), "spelling", "left")
    united = merge(renamed.withColumn("author", coalesce("author", "spelling")), facets)
    summaries = Workspace(articles.sparkSession, "united").keep(
        summarize_by_author(united)
    )
    named = with_threshold(summaries.filter("author IS NOT NULL"), summaries)
    return named.select(*profile_fields(metrics, last_n))


def _normalise_name(folded: ColumnOrName) -> Column:
    """Drop lead-ins before two or more words, turn "last, first" back, and write initials and the sharp s one way."""
    bare = regexp_replace(folded, f"{_NAME_PREFIX_PATTERN}(?=.+[ .].)", "")
    turned = regexp_replace(bare, "^([^,]+), ?([^,]+)$", "$2 $1")
    dotted = regexp_replace(turned, r"(?<![^ .])(\p{L})(?:\. ?| )(?=\p{L})", "$1. ")
    return replace(dotted, lit("ß"), lit("ss"))


def _find_initials_candidates(names: DataFrame, workspace: Workspace) -> DataFrame:
    """Names like "a. berg" with each ``target`` that they may stand for. A target has one short form."""
    short = names.filter(col("name").rlike(r"^\p{L}\. ")).select("name")
    full = names.filter(col("name").rlike(r"^\p{L}[^ .]+ ")).select(
        regexp_replace("name", r"^(\p{L})[^ ]+", "$1.").alias("name"),
        col("name").alias("target"),
        col("size").alias("target_size"),
    )
    used = Lookup(workspace, full.groupBy("name").count().join(short, "name"), "name")
    return used.attach(full, "'initial' AS rule", spread_by="target")


def _find_rewrite_candidates(names: DataFrame) -> DataFrame:
    """Names that become a commoner ``target`` by a rewrite that may also be wrong: "von berg" can be a surname."""
    rewrites = {
        "lead-in": regexp_replace("name", f"{_NAME_PREFIX_PATTERN}(?=[^ ]+$)", ""),
        "turned": regexp_replace("name", "^([^ ]+) (.+)$", "$2 $1"),
        "middle initial": regexp_replace("name", r" \p{L}\.(?= )", ""),
    }
    options = array(
        *(
            struct(lit(rule).alias("rule"), name.alias("target"))
            for rule, name in rewrites.items()
        )
    )
    targets = names.selectExpr("name AS target", "size AS target_size")
    paired = (
        names.select("name", "size", inline(options))
        .filter("name <> target")
        .join(targets, "target")
    )
    return paired.filter(
        "size < target_size OR size = target_size AND rule = 'lead-in'"
    ).drop("size")


def _find_typo_candidates(names: DataFrame) -> DataFrame:
    """Rare names of any length with a commoner ``target`` that is one lost, added, changed or moved letter away.

    Two such names become equal when at most one letter is deleted from each. All names that share such a
    shortened form are compared with the commonest of them, so no pairs are formed. A form is one letter
    from each of its names, so the alphabet bounds their number. Forms and names travel as hashes.
    """
    spelt_out = names.filter(~col("name").rlike(r"^\p{L}\. ")).withColumn(
        "id", unhex(md5("name"))
    )
    cuts = spelt_out.selectExpr(
        "*", "length(name) AS letters", "explode(sequence(0, length(name))) AS cut"
    )
    forms = cuts.selectExpr(
        "id",
        "size",
        "letters",
        "unhex(md5(concat(left(name, cut), substr(name, cut + 2)))) form",
    )
    commonest = expr("max(struct(size, letters, id))").over(Window.partitionBy("form"))
    is_rare = f"size < main.size AND (size = 1 OR size <= main.size * {TYPO_SHARE}D)"
    pairs = (
        forms.withColumn("main", commonest)
        .filter(is_rare)
        .selectExpr("id", "main.id AS main")
        .distinct()
    )
    targets = spelt_out.selectExpr(
        "id AS main", "name AS target", "size AS target_size", "'typo' AS rule"
    )
    return (
        pairs.join(spelt_out.select("id", "name"), "id")
        .join(targets, "main")
        .drop("id", "main")
    )


def _count_context_features(articles: DataFrame) -> DataFrame:
    """How often each ``name`` is listed with each ``trait``: a site, a department or a neighbouring name."""
    signed = articles.withColumn("names", distinct_values(BYLINE_COLUMN)).select(
        "*", posexplode("names").alias("position", "spelling")
    )
    # Position 0 is the site, 1 and 2 are the neighbours in the byline, all further ones are departments.
    values = concat(
        expr("array(news_site, get(names, position - 1), get(names, position + 1))"),
        distinct_values("department"),
    )
    traits = signed.select(
        "spelling", posexplode(values).alias("slot", "value")
    ).filter("value IS NOT NULL")
    kind = expr(
        "CASE WHEN slot = 0 THEN 'site' WHEN slot < 3 THEN 'partner' ELSE 'department' END AS kind"
    )
    counts = traits.groupBy("spelling", kind, "value").count()
    folded = counts.select(
        "kind",
        "count",
        fold_name("spelling").alias("name"),
        fold_name("value").alias("value"),
    )
    return folded.groupBy(
        _normalise_name("name").alias("name"),
        concat_ws(":", "kind", "value").alias("trait"),
    ).agg(F.sum("count").alias("seen"))


def _score_candidates(candidates: DataFrame, surroundings: DataFrame) -> DataFrame:
    """Add ``log_odds``: how much likelier a name's traits are for its target than for an average writer."""
    all_listings = (
        surroundings.filter("trait LIKE 'site:%'").agg(F.sum("seen")).scalar()
    )
    traits = surroundings.groupBy("trait").agg(
        F.sum("seen").alias("everywhere"), count("*").alias("count")
    )
    usual = traits.select(
        "trait",
        (col("everywhere") / greatest(all_listings, "everywhere")).alias("usual"),
    )
    rated = salted_join(
        surroundings, usual, "trait", find_hot_keys(traits, "trait"), spread_by="name"
    )

    # A trait that the target lacks has the same ratio whatever it is, so only shared traits need a row. They are found
    # from the target's side, because a target has few candidates, while an initial may stand for very many targets.
    hot = find_hot_keys(candidates.groupBy("name").count(), "name")
    offered = candidates.join(
        surroundings.toDF("target", "trait", "target_seen"), "target"
    )
    shared = salted_join(
        offered, rated, "name", hot, spread_by="target", also_on=["trait"]
    )
    gain = expr(f"sum(seen * log1p(target_seen / usual / {_SMOOTHING})) AS gain")
    gains = shared.groupBy(*candidates.columns).agg(gain)
    totals = surroundings.groupBy("name").agg(F.sum("seen").alias("seen"))
    compared = salted_join(
        candidates.join(gains, candidates.columns, "left"),
        totals,
        "name",
        hot,
        "target",
        "left",
    )

    prior = f"least({PRIOR_LOG_ODDS}D, if(rule = 'typo', length(target) - {EVEN_ODDS_LENGTH}, NULL))"
    unshared = f"coalesce(seen, 0) * ln({_SMOOTHING} / (target_size + {_SMOOTHING}))"
    return compared.selectExpr(
        *candidates.columns, f"{prior} + {unshared} + coalesce(gain, 0) AS log_odds"
    )


def _select_best_matches(weighed: DataFrame) -> DataFrame:
    """At most one ``target`` per ``name``: a likely one, which is not itself a variant, and has no rival."""
    likely = weighed.filter("log_odds > 0")
    final = likely.join(likely.selectExpr("name AS target"), "target", "left_anti")
    # A writer who is listed more often is also abbreviated and misspelt more often.
    rated = final.withColumn("support", expr("log_odds + ln(target_size)"))
    best_two = top_n_per_group(rated, ["name"], [desc("support"), asc("target")], 2)
    lead = col("support") - F.lead("support").over(
        Window.partitionBy("name").orderBy("place")
    )
    clear = best_two.withColumn("lead", lead).filter(
        f"place = 1 AND (lead IS NULL OR lead >= {MIN_LOG_ODDS_MARGIN})"
    )
    return clear.select("name", "target", "rule")
