"""Mixing a corpus to target shares when documents belong to domains only in part.

Few documents have a known domain.  A naive Bayes classifier, counted from
those, gives every document a probability for each domain.  Least squares then
fits a sampling rate for every document, so that the expected tokens of each
domain meet their targets.  Rates are fitted by projected gradient steps: Spark
sums up the domains' totals, the few totals give the next step, and every
document's rate follows from the steps and its own probabilities.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import SPACES, broadcast_if_small, checkpointed, let, read_table

# Labelled documents that the classifier is counted from, at most (in expectation).
LABELLED_ROWS = 30_000
# A term tells domains apart if its count is so many standard deviations off.
MIN_DEVIATIONS = 6.0
MIN_RATIO = 2.0
MIN_TERM_DOCUMENTS = 8
LONG_TERM = 8
# Texts below so many words are short; others repeat themselves if a smaller share of their words differ.
SHORT_WORDS = 20
REPEATS_SHARE = 0.2
# Steps of the fit, at most, and the error in the totals that is small enough.
STEPS = 15
TOLERANCE = 0.001

# Shares of tokens in the mix: mostly sound text, little noise, hardly any abuse.
TARGETS = {"sound": 0.985, "noisy": 0.01, "toxic": 0.005}
# Domains that may fall short of their share: too little of them is no reason to drop sound text.
UNWANTED = frozenset({"noisy", "toxic"})


def word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")).cast("long")


def terms_of(text: Column) -> Column:
    """Distinct lower-case terms of a text; runs of symbols are one term ``#``.

    Two more terms, ``#short`` and ``#repeats``, stand for the text's shape.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[#*$%&|<>]+", " # ")
    words = F.filter(F.split(F.translate(plain, ".,;:!?\"()", " " * 9), SPACES), lambda w: w != "")
    return let(words, lambda own: let(F.array_distinct(own), lambda terms: F.concat(
        terms, F.when(F.size(own) < SHORT_WORDS, F.array(F.lit("#short")))
        .when(F.size(terms) < REPEATS_SHARE * F.size(own), F.array(F.lit("#repeats")))
        .otherwise(F.array().cast("array<string>")))))


def one_of_copies(labelled: DataFrame) -> DataFrame:
    """(domain, terms) of (id, text, domain) without most copies and near copies.

    Their shared rare words would pass for signs of a domain.  Copies are told by
    the smallest hash among their long terms, which different texts rarely share.
    """
    rows = labelled.select("id", "domain", F.inline(F.array(F.struct(terms_of(F.col("text")).alias("terms")))))
    long_terms = F.filter("terms", lambda t: F.length(t) >= LONG_TERM)
    kin = F.array_min(F.transform(long_terms, lambda t: F.xxhash64(t)))
    return (rows.withColumn("kin", F.coalesce(kin, F.xxhash64("id")))
            .groupBy("kin").agg(F.min_by(F.struct("domain", "terms"), "id").alias("row")).select("row.*"))


def term_weights(labelled: DataFrame, targets: Mapping[str, float]) -> tuple[DataFrame, list[float]]:
    """What telling terms (term, w0, w1, ...) add to the domains' log-odds, and where they start.

    ``labelled`` has (id, text, domain).  Both a term's presence and its absence
    count, each against the average document.  Ratios that are small or that
    chance could explain are left out.  The counts are partial aggregations.
    Without labels, domains are taken to be as frequent as their targets.
    """
    domains, whole = list(targets), sum(targets.values())
    labelled = checkpointed(one_of_copies(labelled))
    sizes = {row["domain"]: row["count"] for row in labelled.groupBy("domain").count().collect()}
    known = sum(sizes.values())
    total = max(1, known)
    shares = [max(1e-9, (sizes.get(d, 0) + 0.1 * len(domains) * targets[d] / whole)
                  / (known + 0.1 * len(domains))) for d in domains]
    counts = (labelled.select("domain", F.explode("terms").alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n"), *[
                  F.sum((F.col("domain") == d).cast("long")).alias(f"n{i}")
                  for i, d in enumerate(domains)])
              .filter(F.col("n") >= MIN_TERM_DOCUMENTS))
    average = F.col("n") / (total + 1)
    weights, telling = [], []
    for i, (domain, part) in enumerate(zip(domains, shares)):
        expected, found = F.col("n") * part, F.col(f"n{i}")
        own = (found + average) / (sizes.get(domain, 0) + 1)
        telling.append((found > MIN_RATIO * expected)
                       & (found - expected > MIN_DEVIATIONS * F.sqrt(expected * (1 - part))))
        absent = F.log((1 - own) / (1 - average))
        weights += [(F.log(own / average) - absent).alias(f"w{i}"), absent.alias(f"a{i}")]
    table = checkpointed(counts.filter(reduce(Column.__or__, telling)).select("term", *weights))
    absent = table.agg(*[F.sum(f"a{i}") for i in range(len(domains))]).first()
    return (table.select("term", *[f"w{i}" for i in range(len(domains))]),
            [float(np.log(share)) + (start or 0.0) for share, start in zip(shares, absent)])


def domain_posteriors(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """(id, tokens, p0, p1, ...) for every document of (id, text).  Tokens are words."""
    weights, starts = term_weights(labelled, targets)
    # Inlining first makes both values columns; else the count is taken anew for every term.
    terms = (documents.select("id", F.inline(F.array(F.struct(
        word_count(F.col("text")).alias("tokens"), terms_of(F.col("text")).alias("terms")))))
        .select("id", "tokens", F.explode_outer("terms").alias("term")))
    scores = (terms.join(broadcast_if_small(weights), "term", "left").groupBy("id")
              .agg(F.max("tokens").alias("tokens"), *[
                  (F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) + start).alias(f"s{i}")
                  for i, start in enumerate(starts)]))
    columns = [F.col(f"s{i}") for i in range(len(targets))]
    top = F.greatest(*columns) if len(columns) > 1 else columns[0]
    norm = reduce(Column.__add__, [F.exp(c - top) for c in columns])
    return scores.select("id", "tokens", *[
        (F.exp(c - top) / norm).alias(f"p{i}") for i, c in enumerate(columns)])


def wanted_totals(most: np.ndarray, share: np.ndarray, bounded: np.ndarray) -> np.ndarray:
    """Tokens wanted of each domain, given the most there can be and the shares in the mix.

    The mix is as large as the scarcest domain that isn't ``bounded`` allows.
    Bounded domains have at most their share of it, and less if there is less.
    """
    size = min((t / s for t, s, b in zip(most, share, bounded) if s > 0 and not b), default=0.0)
    wanted = np.where(bounded, 0.0, size * share)
    for _ in range(100):  # the bounded domains' share of the whole includes themselves
        wanted = np.where(bounded, np.minimum(most, share * wanted.sum()), wanted)
    return wanted


def fit_rates(members: DataFrame, targets: list[float], max_rate: float = 1.0,
              steps: int = STEPS, bounded: list[bool] | None = None) -> DataFrame:
    """Add ``rate`` to (id, tokens, p0, p1, ...), stored or cheap to compute.

    Minimises the squared distance between expected domain totals and targets
    over rates between 0 and ``max_rate``, starting from ``max_rate``.  For the
    total see :func:`wanted_totals`.  Distances are measured against the sum of
    the documents' own products, for which a full step never overshoots.  Only the totals, one number per domain, reach the driver.
    """
    k = len(targets)
    tokens = F.col("tokens").cast("double")
    part = [F.col(f"p{i}") for i in range(k)]
    share = np.array(targets) / sum(targets)
    found = members.agg(*[F.sum(tokens * part[i] * part[j]) for i in range(k) for j in range(k)]).first()
    products = np.array([x or 0.0 for x in found]).reshape(k, k)
    products += 1e-9 * max(1.0, float(np.trace(products))) * np.eye(k)
    members, wanted = members.withColumn("rate", F.lit(float(max_rate))), None
    before = np.full(k, np.inf)
    for _ in range(steps):
        totals = np.array([x or 0.0 for x in members.agg(
            *[F.sum(tokens * F.col("rate") * p) for p in part]).first()])
        if wanted is None:
            wanted = wanted_totals(totals, share, np.array(bounded or [False] * k))
        gap, size = totals - wanted, max(1.0, wanted.sum())
        # Targets can be out of reach, as where sound and noisy text look the same.
        if np.abs(gap).sum() <= TOLERANCE * size or np.abs(totals - before).sum() <= 0.1 * TOLERANCE * size:
            break
        before = totals
        move = np.linalg.solve(products, gap)
        moved = F.col("rate") - reduce(Column.__add__, [p * float(m) for p, m in zip(part, move)])
        members = checkpointed(members.withColumn("rate", F.least(
            F.greatest(moved, F.lit(0.0)), F.lit(float(max_rate)))))
    return members


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                  id_column: str = "doc_id", text_column: str = "text", max_rate: float = 1.0,
                  at_most: Collection[str] = ()) -> DataFrame:
    """(id, tokens, one probability per domain, rate, copies) of every document.

    ``labelled`` has (id, domain) for some documents; other domains than those of
    ``targets`` and null ones are ignored.  Targets of the domains in ``at_most``
    are upper bounds: if these are scarce, the others are kept all the same.  ``copies`` rounds the rate up or down
    by a hash of the id, so that expected totals hold and reruns agree.  Null and
    empty texts have no tokens.  Ids must be unique.
    """
    domains = list(targets)
    documents = documents.select(F.col(id_column).alias("id"),
                                 F.col(text_column).cast("string").alias("text"))
    known = labelled.select("id", "domain").filter(F.col("domain").isin(domains))
    kept = LABELLED_ROWS / max(LABELLED_ROWS, known.count())
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(kept * 1_000_000))
    sample = checkpointed(documents.join(F.broadcast(known), "id"))
    members = checkpointed(domain_posteriors(documents, sample, targets))
    rated = fit_rates(members, [targets[d] for d in domains], max_rate,
                      bounded=[d in at_most for d in domains])
    chance = F.pmod(F.xxhash64("id", F.lit("mix")), F.lit(1 << 32)) / float(1 << 32)
    return rated.select(
        F.col("id").alias(id_column), "tokens",
        *[F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(domains)], "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(id, domain) from labels of toxicity and quality; unlabelled rows have no domain."""
    return labels.select(F.col("doc_id").alias("id"), F.when(F.col("toxic") == 1, "toxic")
                         .when(F.col("quality") == 0, "noisy")
                         .when(F.col("quality") == 1, "sound").alias("domain"))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain probabilities and sampling rate of every document."""
    return mix_documents(read_table(spark, sf_dir, "documents"),
                         labelled_domains(read_table(spark, sf_dir, "labels")), TARGETS, at_most=UNWANTED)
